"""Column expressions for CSV splitting, null handling, type casting and type inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.times import parse_time

# Strings that represent a missing value in the source files.
MISSING_WORDS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# A field is either fully quoted, with inner quotes doubled, or has no quotes, commas or line breaks.
# Possessive quantifiers keep matching linear and avoid stack overflows on long comment fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_NUMBER_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_INTEGER_PATTERN = r"\A-?\d++(?:\.0++)?\z"
_PLAIN_NUMBER_PATTERN = r"\A-?(?=\d)0*+\d{0,15}+(?:\.\d++)?\z"

# Sentinel larger than the separator count of any valid record.
_MALFORMED_SEPARATOR_COUNT = 1 << 20


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def count_separators(record: Column) -> Column:
    """Count the commas between fields, or return a large sentinel if the quoting is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\r"))
    is_well_formed = record.rlike(
        rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
    )
    outside_quotes = F.regexp_replace(record, '"[^"]*+"', "")
    return (
        F.when(is_plain, count_occurrences(record, ","))
        .when(is_well_formed, count_occurrences(outside_quotes, ","))
        .otherwise(_MALFORMED_SEPARATOR_COUNT)
    )


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_well_formed_record(record: Column) -> Column:
    """Split a well-formed record and unquote its fields. Empty unquoted fields become null."""
    fields = F.when(record.contains('"'), _extract_raw_fields(record)).otherwise(
        F.split(record, ",")
    )
    return F.transform(fields, lambda field: F.when(field != "", _unquote(field)))


def split_record(record: Column) -> Column:
    """Split a record and unquote its fields, or return null if the quoting is malformed.

    Spark's from_csv tolerates stray and unclosed quotes, so it cannot be used to detect them.
    """

    def unquote_if_well_formed(fields: Column) -> Column:
        # Matching stops at malformed quoting, so the rejoined fields no longer equal the record.
        return F.when(
            F.array_join(fields, ",") == record, F.transform(fields, _unquote)
        )

    # Wrap the fields in a one-element array so that the regex is evaluated only once.
    return F.transform(F.array(_extract_raw_fields(record)), unquote_if_well_formed)[0]


def null_if_missing(
    field: Column, null_values: Sequence[str] = MISSING_WORDS
) -> Column:
    """Replace the field with null if it exactly matches one of `null_values`."""
    return F.when(~field.isin(*null_values), field) if null_values else field


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the untrimmed field as `data_type`, or null if invalid. '40.0' is a valid integer."""
    if isinstance(data_type, IntegralType):
        return F.when(
            field.rlike(_INTEGER_PATTERN),
            F.substring_index(field, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, DecimalType):
        return F.when(field.rlike(_NUMBER_PATTERN), field.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_time(field)
    return field if isinstance(data_type, StringType) else field.try_cast(data_type)


def parse_field_strict(column_name: str, field: Column, data_type: DataType) -> Column:
    """Like `parse_field`, but range-check zip prefixes and require plain decimals below 10^15."""
    if column_name.endswith("_zip_code_prefix"):
        # Zip prefixes are stored as bigint, but a valid one must fit in 32 bits.
        return parse_field(field, IntegerType()).cast(data_type)
    if isinstance(data_type, FractionalType):
        return F.when(field.rlike(_PLAIN_NUMBER_PATTERN), field.try_cast(data_type))
    return parse_field(field, data_type)


def inferred_type(field: Column, row_count: Column) -> Column:
    """Return an aggregate that infers a column's type as 'integer', 'float' or 'text'.

    Missing values must already be null. As in pandas, they promote an integer column to 'float'.
    """
    is_text = (row_count == 0) | F.bool_or(~field.rlike(_NUMBER_PATTERN))
    is_float = (F.count(field) < row_count) | F.bool_or(field.contains("."))
    return F.when(is_text, "text").when(is_float, "float").otherwise("integer")
