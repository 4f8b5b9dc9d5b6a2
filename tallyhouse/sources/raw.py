"""Read and write a directory of raw source tables, stored as Parquet or as CSV with headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import model
from tallyhouse.model import (
    LINE_NO,
    TEXT,
    LazyTableCache,
    Table,
    TableSet,
    build_schema,
)
from tallyhouse.operators.screening import REJECT_REASON
from tallyhouse.sources import files
from tallyhouse.sources.csv_files import (
    DELIVERED_CSV,
    ORIGIN,
    UNREADABLE,
    CsvFormat,
    CsvTable,
)
from tallyhouse.sources.scratch import materialize

_PARQUET, _CSV = ".parquet", ".csv"
_READ_ERROR_TYPES = {
    REJECT_REASON: TEXT,
    ORIGIN: build_schema({"file": TEXT, "text": TEXT}),
}
# Marker file for a Parquet table ingested from CSV, which has the two read error columns above.
_INGESTED_MARKER = "_ingested"

FileNames = Mapping[str, str] | None


def get_read_error(df: DataFrame) -> Column:
    """Return the reject reason column, or null for plain Parquet tables, which lack it."""
    return (
        F.col(REJECT_REASON) if REJECT_REASON in df.columns else F.lit(None).cast(TEXT)
    )


def filter_parsed_records(raw_df: DataFrame) -> DataFrame:
    """Drop malformed lines. Records with bad values are kept."""
    return raw_df.filter(~get_read_error(raw_df).eqNullSafe(UNREADABLE))


def select_malformed_lines(raw_df: DataFrame) -> DataFrame:
    """Return the `file` and `text` of each line that could not be parsed into a record."""
    origin = (
        F.col(ORIGIN)
        if ORIGIN in raw_df.columns
        else F.lit(None).cast(_READ_ERROR_TYPES[ORIGIN])
    )
    malformed_df = raw_df.filter(get_read_error(raw_df) == UNREADABLE)
    return malformed_df.select(
        origin["file"].alias("file"), origin["text"].alias("text")
    )


class RawFolder:
    """Raw tables stored like `raw_orders.parquet` or `raw_orders.csv`, each a file or a folder.

    `file_names` gives other names by table, such as {"orders": "orders_2018.csv"}.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        file_names: FileNames = None,
        csv_format: CsvFormat = DELIVERED_CSV,
    ):
        self.spark, self.folder = spark, raw_dir
        self.file_names = file_names or {}
        self.csv_format = csv_format
        self.csv = LazyTableCache(
            lambda t: CsvTable(spark, self.path(t), t.columns, csv_format)
        )

    def path(self, table: Table) -> str:
        """Return the table's path, or raise FileNotFoundError listing the expected file names."""
        default_names = [table.raw_name + _PARQUET, table.raw_name + _CSV]
        names = (
            [self.file_names[table.name]]
            if table.name in self.file_names
            else default_names
        )
        for name in names:
            if files.exists(self.spark, f"{self.folder}/{name}"):
                return f"{self.folder}/{name}"
        raise FileNotFoundError(
            f"input not found: {' or '.join(names)} in {self.folder}"
        )

    def require_all(self) -> None:
        """Fail fast if any of the nine tables is missing."""
        for table in model.TABLES:
            self.path(table)

    def is_csv(self, table: Table) -> bool:
        return not self.path(table).endswith(_PARQUET)

    def fingerprint(self, table: Table) -> str:
        """Return a fingerprint that changes whenever the table's files or CSV options change."""
        return f"{files.fingerprint(self.spark, self.path(table))} {self.csv_format}"

    def read_as_found(self, table: Table) -> DataFrame:
        """Read all records without applying the declared schema. CSV columns are strings."""
        if self.is_csv(table):
            return self.csv[table].texts()
        return self.spark.read.parquet(self.path(table)).drop(*_READ_ERROR_TYPES)

    def screen(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, flagging invalid rows (see `get_read_error`)."""
        if self.is_csv(table):
            return self.csv[table].typed(table.raw_schema)
        path, schema = self.path(table), table.raw_schema
        if files.exists(self.spark, f"{path}/{_INGESTED_MARKER}"):
            schema = StructType([*schema, *build_schema(_READ_ERROR_TYPES)])
        df = self.spark.read.schema(schema).parquet(path)
        if not table.key:
            return df
        missing_line_no_error = F.raise_error(f"{path} has rows without a {LINE_NO}")
        return df.withColumn(LINE_NO, F.coalesce(LINE_NO, missing_line_no_error))

    def stored(self, table: Table) -> DataFrame:
        """Like `screen`, but eagerly materialize CSV input so that it is parsed only once."""
        return (
            materialize(self.screen(table))
            if self.is_csv(table)
            else self.screen(table)
        )

    def read(self, table: Table) -> DataFrame:
        """Read with the declared schema. An invalid record fails the job, reporting its file."""
        df = self.screen(table)
        if REJECT_REASON not in df.columns:
            return df
        error_columns = REJECT_REASON, f"{ORIGIN}.file", f"{ORIGIN}.text"
        error_message = F.format_string("%s record in %s: %s", *error_columns)
        return df.filter(
            F.assert_true(F.isnull(REJECT_REASON), error_message).isNull()
        ).drop(*_READ_ERROR_TYPES)

    def tables(self) -> TableSet:
        return TableSet(self.read)

    def write(self, table: Table, records_df: DataFrame) -> None:
        """Overwrite a table with records parsed from CSV, keeping their read error columns."""
        path = f"{self.folder}/{table.raw_name}{_PARQUET}"
        files.overwrite_writer(records_df).parquet(path)
        files.write_text(self.spark, f"{path}/{_INGESTED_MARKER}", "")


def open_raw(spark: SparkSession, raw_dir: str) -> TableSet:
    """Return the nine raw tables in `raw_dir`, with their declared schemas."""
    return RawFolder(spark, raw_dir).tables()


def read_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the order change feed stored alongside the raw tables."""
    return _read_with_schema(spark, raw_dir, model.UPDATES_NAME, model.UPDATES_SCHEMA)


def read_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the unparsed CSV records stored alongside the raw tables."""
    return _read_with_schema(spark, raw_dir, model.RECORDS_NAME, model.RECORDS_SCHEMA)


def _read_with_schema(
    spark: SparkSession, raw_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        files.require_path(spark, f"{raw_dir}/{name}{_PARQUET}")
    )
