"""Filter out documents with unusually high perplexity under a model trained on trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import content_digest, lookup, utf8, working_tables
from tallyhouse.llm.kneser_ney import NgramModel, compute_perplexities, train
from tallyhouse.operators.joins import broadcast_if_small, unique_column_name
from tallyhouse.sources.scratch import materialize

# Histogram bins per unit of log perplexity. Quantiles are exact after rounding up to a bin edge.
_STEPS = 1000
_HOLDOUT_MODULUS = 5
# Minimum sample size for a reliable estimate of a language's upper quantiles.
_MIN_HELD_OUT_TEXTS = 20
# Thresholds are capped at this fraction of the out-of-vocabulary perplexity.
_MAX_THRESHOLD_RATIO = 0.9


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select documents unanimously labeled high quality and never toxic. Null labels are ignored."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.zeroifnull(F.max("toxic")).alias("toxic")
    )
    trusted_ids = doc_labels.filter(
        "quality = 1 AND toxic = 0 AND doc_id IS NOT NULL"
    ).select("doc_id")
    return lookup(
        docs,
        broadcast_if_small(materialize(trusted_ids)),
        {"doc_id": F.col("doc_id")},
        "semi",
    )


def compute_language_thresholds(
    scores: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Compute each language's `threshold` as `tolerance` times the given perplexity quantile."""
    log_bin = F.ceil(F.log("perplexity") * _STEPS).alias("step")
    histogram = scores.dropna(subset="perplexity").groupBy("lang", log_bin).count()
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    return (
        histogram.withColumn("share", cdf)
        .filter(F.col("share") >= quantile)
        .groupBy("lang")
        .agg((tolerance * F.exp(F.min("step") / _STEPS)).alias("threshold"))
    )


def _text_key_columns() -> dict[str, Column]:
    return {"lang": F.col("lang"), "digest": content_digest(utf8("text"))}


def compute_held_out_scores(
    trusted_docs: DataFrame, order: int = 3, min_count: int = 3, loop_words: int = 4
) -> DataFrame:
    """Return `lang` and `perplexity` for a 20% holdout of trusted texts, training on the rest.

    Perplexity on training data is biased low, so a separate model is trained just to score unseen
    good text. Duplicate texts are held out together and yield one row per language they appear in.
    """
    is_held_out = F.xxhash64(F.lit("held out"), utf8("text")) % _HOLDOUT_MODULUS == 0
    with working_tables(trusted_docs.sparkSession) as persist:
        model = train(trusted_docs.filter(~is_held_out), order, min_count)
        # Skip scoring if the model is empty, since every text would get the same perplexity.
        should_score = is_held_out & F.lit(not model.weights.isEmpty())
        texts = materialize(trusted_docs.filter(should_score).select("lang", "text"))
        text_keys = (
            texts.withColumns(_text_key_columns()).select("lang", "digest").distinct()
        )
        perplexities = compute_perplexities(texts, model, loop_words=loop_words)
        return persist(
            lookup(text_keys, perplexities, {"digest": F.col("digest")}).drop("digest")
        )


def _calibrate_thresholds(
    held_out_scores: DataFrame, model: NgramModel, quantile: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the `threshold` of each language with enough held-out texts, and a fallback for others."""
    oov_perplexity = math.inf if model.weights.isEmpty() else model.unknown_perplexity
    baseline = F.col("threshold")
    max_threshold = _MAX_THRESHOLD_RATIO * oov_perplexity
    capped_threshold = F.least(
        tolerance * baseline, F.sqrt(baseline * oov_perplexity), F.lit(max_threshold)
    )
    thresholds = compute_language_thresholds(held_out_scores, quantile, tolerance=1)
    thresholds = materialize(thresholds.withColumn("threshold", capped_threshold))
    fallback_threshold = thresholds.agg(F.max("threshold")).first()[0] or max_threshold
    sample_sizes = held_out_scores.dropna(subset="perplexity").groupBy("lang").count()
    eligible_langs = sample_sizes.filter(F.col("count") >= _MIN_HELD_OUT_TEXTS)
    return (
        materialize(
            lookup(thresholds, eligible_langs, {"lang": F.col("lang")}, "semi")
        ),
        fallback_threshold,
    )


def classify_documents(
    docs: DataFrame,
    model: NgramModel,
    held_out_scores: DataFrame,
    quantile: float = 0.95,
    tolerance: float = 2.0,
    loop_words: int = 4,
) -> DataFrame:
    """Return `doc_id`, `lang`, text `digest`, `perplexity`, `threshold` and `kept` for each row.

    `held_out_scores` comes from `compute_held_out_scores`, run with the model's trusted texts and
    settings. A document is kept if its perplexity is at most `tolerance` times the held-out
    `quantile` for its language, so the result is independent of the other input rows, however many
    are low quality. Each threshold is capped at the geometric mean of that quantile and the
    out-of-vocabulary (OOV) perplexity, and always stays below the latter. Only an empty model
    accepts text made up entirely of OOV words.

    Null is treated as its own language. Languages with fewer than 20 held-out texts fall back to
    the highest threshold of any language, so a language outside the model's vocabulary needs
    trusted texts to be kept. Texts with no words have null perplexity and are rejected. A phrase of
    up to `loop_words` words that repeats in a loop is scored as OOV words; pass 0 to disable this
    repetition penalty.
    """
    if not 0 <= quantile <= 1 or tolerance <= 0 or loop_words < 0:
        raise ValueError("need quantile from 0 to 1, tolerance > 0 and loop_words >= 0")
    with working_tables(docs.sparkSession) as persist:
        thresholds, fallback_threshold = _calibrate_thresholds(
            held_out_scores, model, quantile, tolerance
        )
        doc_keys = docs.withColumns(_text_key_columns()).select(
            "doc_id", "lang", "digest"
        )
        perplexities = compute_perplexities(docs, model, loop_words=loop_words)
        scores = lookup(doc_keys, perplexities, {"digest": F.col("digest")})
        with_thresholds = lookup(
            scores, broadcast_if_small(thresholds), {"lang": F.col("lang")}
        )
        with_thresholds = with_thresholds.withColumn(
            "threshold", F.coalesce("threshold", F.lit(fallback_threshold))
        )
        return persist(
            with_thresholds.withColumn(
                "kept", F.expr("(perplexity <= threshold) IS TRUE")
            )
        )


def drop_rejected(docs: DataFrame, classifications: DataFrame) -> DataFrame:
    """Drop the documents rejected by `classify_documents`, preserving the input schema."""
    flag_col = unique_column_name("_rejected", docs)
    rejected = classifications.filter("NOT kept").select(
        "lang", "digest", F.lit(True).alias(flag_col)
    )
    flagged = lookup(
        docs, broadcast_if_small(materialize(rejected.distinct())), _text_key_columns()
    )
    return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)
