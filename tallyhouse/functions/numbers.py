"""Ratio and rounding helpers. Monetary values remain exact decimals until output."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient; null if either operand is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage. Money is scaled to cents so equal amounts give exactly 100."""
    return ratio(part * 10_000, total * 100)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two exact numbers and round to two decimal places, with ties away from zero.

    Spark's decimal division rounds its own result, which can turn a value just below a tie into
    a tie. Integer division in units of 0.005 avoids this double rounding.
    """
    scaled = numerator * F.lit(Decimal(200))
    half_hundredths = F.call_function(
        "div", scaled, F.when(denominator != 0, denominator)
    )
    return F.round(half_hundredths * F.lit(Decimal("0.005")), 2)


def rounded_mean(value: Column | str) -> Column:
    """Aggregate the non-null values to their mean, rounded to two decimal places."""
    return rounded_ratio(F.sum(value), F.count(value))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the percentage, rounded to two decimal places."""
    return rounded_ratio(part * 100, total)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type that charting tools expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
