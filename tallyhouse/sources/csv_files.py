"""Read source CSV files with headers, and write CSV exports that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.csv_fields import (
    MISSING_WORDS,
    null_if_missing,
    parse_field_strict,
    parse_field,
    split_record,
    split_well_formed_record,
)
from tallyhouse.model import LINE_NO, TEXT
from tallyhouse.operators.screening import REJECT_REASON, first_violation
from tallyhouse.sources import files
from tallyhouse.sources.csv_lines import CsvLines

UNREADABLE, BAD_VALUE = "unreadable", "bad_value"
# Column holding the source file and raw text of a rejected record; null for all other records.
ORIGIN = "origin"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Spark reads a quoted empty string as null unless `nullValue` is set to a distinct sentinel.
_NULL_SENTINEL = "\x00null\x00"


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for source CSV files.

    With `multiline`, quoted fields may contain line breaks. With `by_name`, columns are matched by
    header name; otherwise the header is skipped and columns are read in their declared order. With
    `plain_numbers`, scientific notation, infinity and out-of-range numbers are bad values.
    """

    missing_words: tuple[str, ...] = MISSING_WORDS
    multiline: bool = True
    by_name: bool = True
    plain_numbers: bool = True


DELIVERED_CSV = CsvFormat()
# For files from `write_csv`, where only an unquoted empty field is null and "NA" is a value.
LOSSLESS_CSV = CsvFormat(missing_words=(), plain_numbers=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV part files with headers. File name order preserves sort order."""
    # A null in a single-column row would produce an empty line, which CSV readers skip.
    null_value = '""' if len(df.columns) == 1 else ""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = files.overwrite_writer(df).options(**_CSV_OPTIONS, **whitespace_options)
    writer.csv(path, lineSep="\n", nullValue=null_value)


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read `write_csv` output losslessly. Without a schema, all columns are strings."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.csv(path, schema, lineSep="\n", mode="FAILFAST")


def _read_header(lines: CsvLines, path: str) -> list[str]:
    grouped_headers = lines.headers().groupBy(
        split_record(F.col("text")).alias("names")
    )
    headers = grouped_headers.agg(F.min("file").alias("file")).take(2)
    if len(headers) > 1:
        raise ValueError(
            f"{headers[0].file} and {headers[1].file} have different headers"
        )
    if not headers or not any(headers[0].names or []):
        raise ValueError(f"{path} has no header")
    return headers[0].names


class CsvTable:
    """A source CSV file or directory, parsed into `records` with the column names in `names`.

    Every non-empty, non-header line either belongs to a record or is flagged as unreadable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_columns: Sequence[str] = (),
        csv_format: CsvFormat = DELIVERED_CSV,
    ):
        lines = CsvLines(spark, path)
        self.path, self.csv_format = path, csv_format
        self.names = (
            _read_header(lines, path) if csv_format.by_name else list(declared_columns)
        )
        records_df = lines.records(len(self.names), csv_format.multiline)
        fields = F.when(F.col("is_readable"), split_well_formed_record(F.col("text")))
        # Wrap the split in a generator so that it is not re-evaluated by each filter on the fields.
        self.records = records_df.withColumn("fields", F.explode_outer(F.array(fields)))

    def _field(self, index: int) -> Column:
        return null_if_missing(F.col("fields")[index], self.csv_format.missing_words)

    def _value(self, name: str, data_type: DataType) -> Column:
        field = self._field(self.names.index(name))
        strict = self.csv_format.plain_numbers
        return (
            parse_field_strict(name, field, data_type)
            if strict
            else parse_field(field, data_type)
        )

    def texts(self) -> DataFrame:
        """Return the well-formed records as string columns, with missing values as null."""
        fields = map(self._field, range(len(self.names)))
        return self.records.filter("is_readable").select(*fields).toDF(*self.names)

    def reason(self, schema: StructType) -> Column:
        """Return a record's reject reason: 'unreadable', 'bad_value:<first bad column>' or null."""
        missing_columns = [
            name for name in schema.names if name not in (*self.names, LINE_NO)
        ]
        if missing_columns:
            raise ValueError(
                f"{self.path} lacks the columns {', '.join(missing_columns)}"
            )
        violations = {UNREADABLE: ~F.col("is_readable")}
        for index, name in enumerate(self.names):
            if name in schema.names and schema[name].dataType != TEXT:
                parsed_is_null = self._value(name, schema[name].dataType).isNull()
                violations[f"{BAD_VALUE}:{name}"] = (
                    self._field(index).isNotNull() & parsed_is_null
                )
        return first_violation(violations)

    def typed(self, schema: StructType) -> DataFrame:
        """Cast all records to `schema`, adding a reject reason and origin to invalid ones.

        If the schema has a line number column that the files lack, the record's position is used.
        """
        reason = self.reason(schema)
        typed_columns = [
            (
                self._value(f.name, f.dataType).alias(f.name)
                if f.name in self.names
                else LINE_NO
            )
            for f in schema
        ]
        origin = F.when(F.col(REJECT_REASON).isNotNull(), F.struct("file", "text"))
        return self.records.withColumn(REJECT_REASON, reason).select(
            *typed_columns, REJECT_REASON, origin.alias(ORIGIN)
        )
