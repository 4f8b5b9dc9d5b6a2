"""Running totals, ranks, medians and consecutive runs over groups too large for one task.

A window function sends a whole group to one task. These operators instead range-partition the
rows into similarly sized partitions, apply the window within each one, and adjust the result with
aggregates from the group's other partitions. Only groups that span a partition boundary need
adjusting, so there are at most two adjustments per boundary, regardless of row or group count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

_SLICE = "_slice"


def _materialize_slices(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_slice`.

    The result is materialized because recomputing it would sample different range boundaries.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order)
    return materialize(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(column: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(_preceding_rows(window)), F.lit(0))


def _with_corrections(
    partitioned_df: DataFrame,
    stats_df: DataFrame,
    group_cols: Sequence[str],
    corrections: Mapping[str, Column],
) -> DataFrame:
    """Evaluate the `corrections` window expressions over per-partition stats and join them back.

    The correction columns are null for groups contained in a single partition.
    """
    partition_count = F.count("*").over(Window.partitionBy(*group_cols))
    corrections_df = (
        stats_df.withColumns({**corrections, "_slice_count": partition_count})
        .filter(F.col("_slice_count") > 1)
        .select(*group_cols, _SLICE, *corrections)
    )
    # Safe to broadcast: the row count is at most twice the number of shuffle partitions.
    return skew_aware_join(
        partitioned_df,
        F.broadcast(corrections_df),
        [*group_cols, _SLICE],
        "left",
        match_nulls=True,
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_before` (sum of the group's preceding rows) and `<col>_total` (group sum).

    `order` must be unique within each group. If `group_cols` is empty, all rows form one group.
    """
    partitioned_df = _materialize_slices(df, group_cols, order)
    stats_df = partitioned_df.groupBy(*group_cols, _SLICE).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    partition_window = Window.partitionBy(*group_cols, _SLICE)
    offset_window = group_window.orderBy(_SLICE)
    running_window = partition_window.orderBy(*order)
    corrections, totals = {}, {}
    for name in sum_cols:
        offset_col = f"_{name}_earlier"
        other_partitions_col = f"_{name}_elsewhere"
        corrections[offset_col] = _sum_preceding(name, offset_window)
        corrections[other_partitions_col] = F.sum(name).over(group_window) - F.col(name)
        totals[f"{name}_before"] = F.zeroifnull(offset_col) + _sum_preceding(
            name, running_window
        )
        totals[f"{name}_total"] = F.zeroifnull(other_partitions_col) + F.sum(name).over(
            partition_window
        )
    corrected_df = _with_corrections(
        partitioned_df, stats_df, group_cols, corrections
    ).withColumns(totals)
    return corrected_df.select(*df.columns, *totals)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, rank_col: str
) -> DataFrame:
    """Add the SQL-style `RANK` within each group, by descending measure. Scans the input twice."""
    counts_df = df.groupBy(*group_cols, measure_col).agg(F.count("*").alias("_rows"))
    ranks_df = running_totals(
        counts_df, group_cols, [F.desc(measure_col)], ["_rows"]
    ).select(*group_cols, measure_col, (F.col("_rows_before") + 1).alias(rank_col))
    return skew_aware_join(df, ranks_df, [*group_cols, measure_col], match_nulls=True)


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `row_count` and the exact median of each column per group.

    Input rows must be distinct and contain no nulls.
    """
    exploded_df = df.select(
        *group_cols,
        *columns,
        F.posexplode(F.array(*columns)).alias("_column", "_value"),
        F.lit(1).alias("_rows"),
    )
    ranked_df = running_totals(
        exploded_df, [*group_cols, "_column"], ["_value", *columns], ["_rows"]
    )
    # Keep the middle row of an odd-sized group, or the two middle rows of an even-sized group.
    middle_df = ranked_df.filter(
        F.abs(2 * F.col("_rows_before") + 1 - F.col("_rows_total")) <= 1
    )
    return middle_df.groupBy(*group_cols).agg(
        F.max("_rows_total").alias("row_count"),
        *(
            F.avg(F.when(F.col("_column") == index, F.col("_value"))).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def find_consecutive_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    time_col: str,
    tiebreaker_col: str,
) -> DataFrame:
    """Return one row per run of consecutive equal values in a group, using null-safe equality.

    Rows are ordered by `time_col`, then `tiebreaker_col`; the pair must be unique within a group.
    Each run has a 1-based `run_no`, its first timestamp as `run_start`, and the next run's start
    as `run_end`.
    """
    partition_window = Window.partitionBy(*group_cols, _SLICE).orderBy(
        time_col, tiebreaker_col
    )
    # Wrap the value in a struct so that lag() distinguishes a null value from no previous row.
    value_struct = F.struct(value_col)
    run_starts_df = (
        _materialize_slices(df, group_cols, [time_col, tiebreaker_col])
        .withColumn(
            "_repeats",
            value_struct.eqNullSafe(F.lag(value_struct).over(partition_window)),
        )
        .filter(~F.col("_repeats"))
        .withColumn("_no", F.row_number().over(partition_window))
        .withColumn("_end", F.lead(time_col).over(partition_window))
    )
    stats_df = run_starts_df.groupBy(*group_cols, _SLICE).agg(
        F.count("*").alias("_runs"),
        F.min_by(value_struct, "_no").alias("_first"),
        F.max_by(value_struct, "_no").alias("_last"),
        F.min(time_col).alias("_first_start"),
        F.min("_end").alias("_second_start"),
    )

    # A partition's first run is not new if it continues the previous partition's last run.
    asc_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc(_SLICE))
    is_continuation = F.col("_first").eqNullSafe(F.lag("_last").over(asc_window))
    stats_df = stats_df.withColumn("_carried", is_continuation.cast("int"))
    continued_runs = F.zeroifnull("_carried")
    first_new_start = F.when(continued_runs > 0, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    corrections = {
        "_carried": continued_runs,
        "_runs_before": _sum_preceding(F.col("_runs") - continued_runs, asc_window),
        "_next_start": F.min(first_new_start).over(_preceding_rows(desc_window)),
    }
    return (
        _with_corrections(run_starts_df, stats_df, group_cols, corrections)
        .filter(F.col("_no") > continued_runs)
        .select(
            *group_cols,
            (F.zeroifnull("_runs_before") + F.col("_no") - continued_runs).alias(
                "run_no"
            ),
            value_col,
            F.col(time_col).alias("run_start"),
            F.coalesce("_end", "_next_start").alias("run_end"),
        )
    )
