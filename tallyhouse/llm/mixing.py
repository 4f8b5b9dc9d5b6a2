"""Mix sources to target weights using hash-based document sampling.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
documents whose hash is at or below a threshold. The threshold is found from histograms of word
counts by hash bucket: each pass refines only the bucket where the budget is reached, so documents
are never sorted. Samples are nested: a larger target includes everything a smaller one does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import lookup, text_or_empty, working_tables
from tallyhouse.operators.joins import broadcast_if_small, unique_column_name
from tallyhouse.operators.ordered import running_totals
from tallyhouse.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 63


def _sampling_hash(seed: int) -> Column:
    """Hash a document for sampling. Includes the text so null or duplicate ids do not cluster."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty("text")), 1
    )


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "left") -> DataFrame:
    return lookup(df, broadcast_if_small(sources), {"source": F.col("source")}, how)


def _num_copies(epochs: Column, threshold: Column, doc_hash: Column) -> Column:
    return F.zeroifnull(epochs + (doc_hash <= threshold).cast("long"))


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, word count (`size`) and sampling hash (`draw`).

    Null text counts as zero words.
    """
    word_count = F.regexp_count(text_or_empty("text"), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    columns = (
        "doc_id",
        "source",
        word_count.alias("size"),
        _sampling_hash(seed).alias("draw"),
    )
    return materialize(docs.select(*columns))


def assign_round_robin_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources = df.select("source").distinct().withColumn("sources", F.lit(1))
    ranked = running_totals(sources, [], [F.asc_nulls_last("source")], ["sources"])
    weight_idx = (F.col("sources_before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weights])[weight_idx].alias("weight")
    )


def compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `source_size` and `target`, its weighted share of the word budget.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight (water-filling). Sources reach their caps in order of size per unit weight, so the words
    per unit weight for uncapped sources is the maximum, over all prefixes of that order, of the
    remaining budget divided by the remaining weight.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        lookup(sizes, weights, {"source": F.col("source")}).withColumn(
            "most", F.col("source_size") * float(max_epochs)
        )
    )
    budget = budget_fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    saturation_order = [F.col("most") / F.col("weight"), "source"]
    cumulative = running_totals(
        sources.dropna(subset="weight"), [], saturation_order, ["most", "weight"]
    )
    remaining_per_weight = F.try_divide(
        budget - F.col("most_before"), F.expr("weight_total - weight_before")
    )
    words_per_weight = cumulative.agg(F.max(remaining_per_weight)).first()[0] or 0.0
    target = F.least("most", F.zeroifnull("weight") * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def _narrow_hash_range(
    doc_stats: DataFrame, hash_ranges: DataFrame, shift: int
) -> DataFrame:
    """Narrow each source's `low` to `high` hash range to the bucket that crosses `wanted` words."""
    joined = _join_on_source(
        doc_stats, hash_ranges.select("source", "low", "high", "wanted"), "inner"
    )
    histogram = (
        joined.filter(F.col("draw").between(F.col("low"), F.col("high")))
        .groupBy("source", "wanted", F.shiftright("draw", shift))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("low")
    ) - F.col("words")
    return histogram.select(
        "source",
        "low",
        "high",
        "words",
        (F.col("wanted") - preceding_words).alias("wanted"),
    ).filter("wanted >= 0 AND wanted < words")


def _find_sampling_thresholds(
    doc_stats: DataFrame, budgets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the hash threshold per source whose cumulative word count is closest to `wanted`."""
    hash_ranges = budgets.withColumns(
        {"low": F.lit(0), "high": F.lit(2**_HASH_BITS - 1)}
    )
    converged = []
    for shift in range(_HASH_BITS - bucket_bits, -bucket_bits, -bucket_bits):
        narrowed = materialize(
            _narrow_hash_range(doc_stats, hash_ranges, max(shift, 0))
        )
        converged.append(narrowed.filter("low = high"))
        hash_ranges = narrowed.filter("low < high")
        if hash_ranges.isEmpty():
            break
    exclude_boundary = (2 * F.col("wanted") < F.col("words")).cast("long")
    threshold = (F.col("low") - exclude_boundary).alias("threshold")
    return reduce(DataFrame.union, converged).select("source", threshold)


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: float = 3,
    bucket_bits: int = 12,
) -> DataFrame:
    """Return each source's `source_size`, `target`, full `epochs` and partial-epoch `threshold`.

    `weights` has `source` and `weight` columns, and the budget is a fraction of the total word
    count. Null is treated as its own source. Sources with no positive weight or no words are not
    sampled. Each source's sample is within half a document of its target. Duplicate rows all count
    toward the target, and are included or excluded together.
    """
    if budget_fraction < 0 or max_epochs <= 0 or not 1 <= bucket_bits <= 20:
        raise ValueError(
            "need budget_share >= 0, max_epochs > 0 and bucket_bits from 1 to 20"
        )
    with working_tables(doc_stats.sparkSession) as persist:
        budgets = (
            compute_source_targets(doc_stats, weights, budget_fraction, max_epochs)
            .withColumn(
                "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
            )
            .withColumn("wanted", F.expr("target - epochs * source_size"))
        )
        thresholds = _find_sampling_thresholds(
            doc_stats, budgets.filter("wanted > 0"), bucket_bits
        )
        plan = lookup(budgets.drop("wanted"), thresholds, {"source": F.col("source")})
        return persist(plan.fillna({"threshold": -1}))


def count_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Join document stats with their source's plan and add the number of `copies` to sample."""
    copies = _num_copies(F.col("epochs"), F.col("threshold"), F.col("draw"))
    return _join_on_source(doc_stats, plan).withColumn("copies", copies)


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents according to `plan`. `seed` must match the one in `measure_documents`."""
    rule_col = unique_column_name("_rule", docs)
    copy_col = unique_column_name("_copy", docs)
    rules = plan.select("source", F.struct("epochs", "threshold").alias(rule_col))
    copies = _num_copies(
        F.col(rule_col)["epochs"], F.col(rule_col)["threshold"], _sampling_hash(seed)
    )
    repeats = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    return (
        _join_on_source(docs, rules)
        .withColumn(copy_col, repeats)
        .drop(rule_col, copy_col)
    )
