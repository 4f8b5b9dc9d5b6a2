"""Exact column quantiles without a global sort or collecting all values on one node.

Spark's exact `percentile` merges every distinct value into one task. Here each pass builds a
bounded-size histogram and keeps only the bins that contain a target position; the next pass
subdivides those bins, until each contains a single distinct value. Monetary amounts and day counts
take two passes regardless of row count, and each pass shuffles only per-bin aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.reports import build_report_rows

Number = int | float | Decimal

# Bounds are unknown on the first pass, so it uses log-scale bins: this many per factor of e.
_LOG_BINS = 32
_LINEAR_BINS = 4096


@dataclass(frozen=True)
class Quantile:
    """A quantile linearly interpolated at `fraction` between two adjacent sorted values.

    No value lies between the two, so a value exceeds the quantile if and only if it exceeds `lower`.
    """

    lower: Number
    upper: Number
    fraction: Fraction

    @property
    def value(self) -> Fraction:
        return Fraction(self.lower) + self.fraction * (
            Fraction(self.upper) - Fraction(self.lower)
        )


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of a column's values in [`low`, `high`], with their sorted `positions`."""

    column: str
    low: Number | None = None
    high: Number | None = None
    positions: range = range(0)

    def part(self) -> Column:
        """Return each row's sub-bin index, or null if its value is outside this bin."""
        value = F.col(self.column)
        if self.low is None:
            signed_log = F.signum(value) * F.log1p(F.abs(value.cast("double")))
            return F.when(~F.isnan(value), F.floor(signed_log * _LOG_BINS))
        low, high = F.lit(self.low), F.lit(self.high)
        normalized = (value - low).cast("double") / float(self.high - self.low)
        return F.when(value.between(low, high), F.floor(normalized * _LINEAR_BINS))


def _split_bins(df: DataFrame, bins: Sequence[_Bin]) -> list[_Bin]:
    """Split all bins in a single pass over the data and return the non-empty sub-bins."""
    columns = sorted({bin_.column for bin_ in bins})
    histogram_df = (
        df.select(
            F.posexplode(F.array(*map(_Bin.part, bins))).alias("_bin", "_part"),
            *columns,
        )
        .dropna(subset="_part")
        .groupBy("_bin", "_part")
        .agg(F.count("*"), *(F.array(F.min(name), F.max(name)) for name in columns))
    )
    sub_bins = []
    offsets = [bin_.positions.start for bin_ in bins]
    for index, _, count, *bounds in sorted(histogram_df.collect()):
        column, start = bins[index].column, offsets[index]
        sub_bins.append(
            _Bin(column, *bounds[columns.index(column)], range(start, start + count))
        )
        offsets[index] += count
    return sub_bins


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Quantile]]:
    """Return each column's quantiles, interpolated at position p * (n - 1) of its n sorted values.

    Nulls and NaNs are ignored, and a column with no values yields an empty list. The input is
    scanned once per pass, so materialize it first if it is expensive to recompute.
    """
    bins = _split_bins(df, [_Bin(column) for column in columns])
    counts = {bin_.column: bin_.positions.stop for bin_ in bins}
    fractional_ranks = {
        column: [Fraction(str(p)) * (count - 1) for p in probabilities]
        for column, count in counts.items()
    }
    target_positions = {
        column: {
            round_fn(rank)
            for rank in fractional_ranks[column]
            for round_fn in (math.floor, math.ceil)
        }
        for column in fractional_ranks
    }

    resolved_values: dict[tuple[str, int], Number] = {}
    while bins:
        bins_to_split = []
        for bin_ in bins:
            targets_in_bin = [
                position
                for position in target_positions[bin_.column]
                if position in bin_.positions
            ]
            if bin_.low == bin_.high:
                resolved_values.update(
                    {(bin_.column, position): bin_.low for position in targets_in_bin}
                )
            elif targets_in_bin:
                bins_to_split.append(bin_)
        bins = _split_bins(df, bins_to_split) if bins_to_split else []

    return {
        column: [
            Quantile(
                resolved_values[column, math.floor(rank)],
                resolved_values[column, math.ceil(rank)],
                rank % 1,
            )
            for rank in fractional_ranks.get(column, [])
        ]
        for column in columns
    }


def assign_bucket(value: Column, edges: Sequence[Number]) -> Column:
    """Return the bucket number: 1 plus the number of edges strictly below the value.

    Equal values always share a bucket.
    """
    return sum(((value > F.lit(edge)).cast("int") for edge in edges), F.lit(1))


def filter_at_or_below_quantile(
    df: DataFrame, column: str, probability: float
) -> DataFrame:
    """Keep rows whose value is at or below the column's exact quantile."""
    quantiles = exact_quantiles(df, [column], [probability])[column]
    return df.filter(F.col(column) <= F.lit(quantiles[0].lower if quantiles else None))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with count, mean, sample stddev, min, max and exact quartiles."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])

    def build_stats_row(column: str) -> dict[str, object]:
        values = [float(quartile.value) for quartile in quartiles[column]] or [None] * 3
        p25, p50, p75 = (F.lit(value).cast("double") for value in values)
        return {
            "metric": column,
            "value_count": F.count(column),
            "mean_value": ratio(F.sum(column), F.count(column)),
            "std_value": F.stddev_samp(column),
            "min_value": F.min(column).cast("double"),
            "p25": p25,
            "p50": p50,
            "p75": p75,
            "max_value": F.max(column).cast("double"),
        }

    return build_report_rows(df, map(build_stats_row, columns))
