"""Parse, validate and cast raw CSV records that are stored one per row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.functions.csv_fields import (
    inferred_type,
    null_if_missing,
    parse_field_strict,
    parse_field,
    split_record,
)
from tallyhouse.model import LINE_NO, TEXT, Table
from tallyhouse.operators.reports import build_constant_rows

RECORD_TABLES = (model.REVIEWS, model.ITEMS, model.PRODUCTS, model.SELLERS)

OK = "ok"
HEADER = "header"
MALFORMED = "malformed"


def _case_by_table(
    tables: Sequence[Table], build_expr: Callable[[Table], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("table_name") == t.name, build_expr(t)) for t in tables)
    )


def _field_columns(table: Table) -> dict[str, Column]:
    return {
        name: F.get("fields", position) for position, name in enumerate(table.columns)
    }


def split_records(
    records: DataFrame, tables: Sequence[Table] = RECORD_TABLES
) -> DataFrame:
    """Split the given tables' records into `fields` and validate their structure.

    Missing values become null. `verdict` is 'malformed' (invalid quoting or wrong field count),
    'header' or 'ok'.
    """
    header = _case_by_table(tables, lambda table: F.lit(table.columns))
    fields = F.col("fields")
    status = (
        F.when(fields.isNull() | (F.size(fields) != F.size(header)), MALFORMED)
        .when(fields == header, HEADER)
        .otherwise(OK)
    )
    values = F.transform(fields, lambda field: null_if_missing(field))
    return (
        records.filter(F.col("table_name").isin([table.name for table in tables]))
        .withColumn("fields", split_record(F.col("csv_text")))
        .withColumns({"verdict": status, "fields": values})
    )


def _first_field_error(table: Table) -> Column:
    """Return a struct of `verdict` and `bad_column` for the first field that fails validation."""
    errors = []
    for name, field in _field_columns(table).items():
        if name in table.widths:
            status = "too_long"
            is_invalid = F.length(field) > table.widths[name]
        elif table.types[name] != TEXT:
            value = parse_field_strict(name, field, table.types[name])
            status = "bad_value"
            is_invalid = field.isNotNull() & value.isNull()
        else:
            continue
        error = F.struct(
            F.lit(status).alias("verdict"), F.lit(name).alias("bad_column")
        )
        errors.append(F.when(is_invalid, error))
    return F.coalesce(*errors)


def conform_to_schema(
    parsed: DataFrame, tables: Sequence[Table] = RECORD_TABLES
) -> DataFrame:
    """Validate well-formed records against their table's column types and length limits.

    For invalid records, `verdict` is set to 'too_long' or 'bad_value', and `bad_column` names
    the first invalid field.
    """
    error = F.when(F.col("verdict") == OK, _case_by_table(tables, _first_field_error))
    result_cols = {
        "verdict": F.coalesce("fault.verdict", "verdict"),
        "bad_column": F.col("fault.bad_column"),
    }
    return parsed.withColumn("fault", error).withColumns(result_cols).drop("fault")


def drop_redundant_payload(validated: DataFrame) -> DataFrame:
    """Null out `csv_text` for valid records and `fields` for the rest, to avoid storing both."""
    is_valid = F.col("verdict") == OK
    return validated.withColumns(
        {
            "fields": F.when(is_valid, F.col("fields")),
            "csv_text": F.when(~is_valid, F.col("csv_text")),
        }
    )


def cast_valid_records(validated: DataFrame, table: Table) -> DataFrame:
    """Cast the table's 'ok' records to its declared types. Unparseable fields become null."""
    typed_cols = [
        parse_field(f, table.types[name]).alias(name)
        for name, f in _field_columns(table).items()
    ]
    is_valid = (F.col("table_name") == table.name) & (F.col("verdict") == OK)
    return validated.filter(is_valid).select(LINE_NO, *typed_cols)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return invalid records, excluding headers, with their raw text and `verdict`."""
    return validated.filter(~F.col("verdict").isin(OK, HEADER)).drop("fields")


def infer_types(
    parsed: DataFrame, tables: Sequence[Table] = RECORD_TABLES
) -> DataFrame:
    """Return each column's record count, null count and inferred type over well-formed records."""
    field, record_count = F.col("field"), F.count("*")
    stats = (
        parsed.select(
            "table_name",
            F.posexplode(F.when(F.col("verdict") == OK, F.col("fields"))).alias(
                "place", "field"
            ),
        )
        .groupBy("table_name", "place")
        .agg(
            record_count.alias("record_count"),
            F.count_if(field.isNull()).alias("missing_count"),
            inferred_type(field, record_count).alias("inferred_type"),
        )
    )
    declared_cols = build_constant_rows(
        parsed.sparkSession,
        (
            {"table_name": table.name, "place": position, "column_name": name}
            for table in tables
            for position, name in enumerate(table.columns)
        ),
    )
    defaults = {"record_count": 0, "missing_count": 0, "inferred_type": "text"}
    return (
        declared_cols.join(stats, ["table_name", "place"], "left")
        .drop("place")
        .fillna(defaults)
    )
