"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), stored as a DataFrame.

Texts are tokenized on whitespace, ASCII-lowercased, and padded with `order - 1` boundary tokens,
which are predicted like words. Each n-gram is keyed by a 64-bit hash of its prefix and suffix.

The model has one additive weight per n-gram: its gain over backing off, plus the cost of backing
off from it (Heafield, Koehn and Lavie, 2012). A text's log probability is then the sum of its
n-gram weights, so scoring reduces to joining the text's n-gram counts with the model.

N-grams take several times the space of their text. Both counting and scoring therefore shuffle
them in packed rows over a few sequential passes (waves), releasing each wave's shuffle data before
the next is written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import content_digest, utf8, working_tables
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are fixed-point integers with this many units per nat, so sums are order-independent.
_FIXED_POINT_SCALE = 2**24
_BOUNDARY_TOKEN_HASH = np.uint64(0xB0DA_B0DA_B0DA_B0DA)
_BYTES_PER_WORD = 6
_BYTES_PER_NGRAM = 16
# A partial score for one text. `n_keys` is the number of packed n-grams still to be looked up.
_PARTIAL_SCORE_DTYPE = np.dtype(
    [("digest", "u8", 2), ("n_keys", "i8"), ("n_tokens", "i8"), ("weight", "i8")]
)
_PARTIAL_SCORE_SCHEMA = "shard long, tallies binary"
_SCORE_SCHEMA = "digest binary, perplexity double"


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing for training and scoring. These settings do not affect results."""

    task_ngrams: int = 1_000_000
    shard_ngrams: int = 1 << 17
    replicated_ngrams: int = 1 << 18
    wave_bytes: int = 384 << 20
    max_waves: int = 6

    def waves(self, n_ngrams: int) -> int:
        return max(
            1,
            min(
                self.max_waves, math.ceil(n_ngrams * _BYTES_PER_NGRAM / self.wave_bytes)
            ),
        )


@dataclass(frozen=True)
class NgramModel:
    """`weights` holds each n-gram's `key`, `count` and `weight`; `base` is added for every token."""

    order: int
    base: int
    weights: DataFrame

    @property
    def unknown_perplexity(self) -> float:
        """The asymptotic perplexity of a text containing only out-of-vocabulary words."""
        return math.exp(-self.base / _FIXED_POINT_SCALE)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Return per-text token counts and, by length, the (key, prefix, suffix) ending at each token."""
    words = arrays.split_words(texts)
    n_padding = order - 1
    n_words = np.diff(words.firsts)
    n_tokens = np.where(n_words > 0, n_words + n_padding, 0)
    tokens = np.full(n_padding + n_tokens.sum(), _BOUNDARY_TOKEN_HASH)
    tokens[
        arrays.concat_ranges(
            n_padding + arrays.lengths_to_offsets(n_tokens)[:-1], n_words
        )
    ] = words.hashes()
    prefixes = np.zeros_like(tokens)
    suffixes = tokens
    by_length = []
    for offset in range(n_padding, -1, -1):
        keys = arrays.pair_hash(prefixes, suffixes)
        by_length.append((keys[offset:], prefixes[offset:], suffixes[offset:]))
        prefixes, suffixes = keys[:-1], keys[1:]
    return n_tokens, by_length


def _estimate_ngram_count(texts: DataFrame, order: int) -> int:
    """Estimate the number of n-grams of two or more words in the texts."""
    return (
        (texts.agg(F.sum(F.length("text"))).first()[0] or 0)
        * (order - 1)
        // _BYTES_PER_WORD
    )


def _count_chunk_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, wave: int, waves: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        for length, (keys, prefixes, suffixes) in enumerate(
            _extract_ngrams(chunk["text"], order)[1], 1
        ):
            idx = np.flatnonzero(
                arrays.hash_to_bucket(keys << np.uint64(32), waves) == wave
            )
            idx = idx[np.argsort(keys[idx])]
            bounds = arrays.run_bounds(keys[idx])
            idx = idx[bounds[:-1]]
            blocks = arrays.pack_by_shard(
                arrays.hash_to_bucket(keys[idx], shards),
                prefixes=prefixes[idx],
                suffixes=suffixes[idx],
                counts=np.diff(bounds).astype(np.uint32),
            )
            yield pa.record_batch(
                {"length": np.full(len(blocks["shard"]), length), **blocks}
            )


def _count_shard(blocks: pa.Table, min_count: int) -> pa.Table:
    """Return n-grams seen at least `min_count` times, plus a null-key row counting the rest."""
    prefixes, suffixes = (
        arrays.unpack(blocks[c], np.uint64)[0] for c in ("prefixes", "suffixes")
    )
    keys = arrays.pair_hash(prefixes, suffixes)
    sort_idx = np.argsort(keys)
    bounds = arrays.run_bounds(keys[sort_idx])
    partial_counts = arrays.unpack(blocks["counts"], np.uint32)[0]
    counts = arrays.segment_sums(partial_counts[sort_idx].astype(np.int64), bounds)
    is_retained = counts >= min_count
    idx = np.append(sort_idx[bounds[:-1][is_retained]], 0)
    is_summary_row = np.arange(len(idx)) == len(idx) - 1
    hash_columns = {"key": keys, "prefix": prefixes, "suffix": suffixes}
    return pa.table(
        {
            "length": np.full(len(idx), blocks["length"][0].as_py()),
            **{
                name: pa.array(col[idx].view(np.int64), mask=is_summary_row)
                for name, col in hash_columns.items()
            },
            "count": np.append(counts[is_retained], np.count_nonzero(~is_retained)),
        }
    )


def _count_ngrams(
    trusted_docs: DataFrame, order: int, min_count: int, config: PartitionConfig
) -> DataFrame:
    """Count n-grams, pre-aggregating within each chunk so frequent n-grams do not skew a shard."""
    with working_tables(trusted_docs.sparkSession) as persist:
        # Materialize the texts: every wave reads them, and selecting them may have required a shuffle.
        texts = materialize(trusted_docs.select(utf8("text").alias("text")))
        estimated_ngrams = _estimate_ngram_count(texts, order)
        waves = config.waves(estimated_ngrams)
        shards = 1 + estimated_ngrams // ((order - 1) * waves * config.task_ngrams // 2)

        def count_wave(wave: int) -> DataFrame:
            blocks = texts.mapInArrow(
                partial(
                    _count_chunk_ngrams,
                    order=order,
                    shards=shards,
                    wave=wave,
                    waves=waves,
                ),
                "length long, shard long, prefixes binary, suffixes binary, counts binary",
            )
            return blocks.groupBy("length", "shard").applyInArrow(
                lambda shard: arrays.release_memory_and_return(
                    _count_shard(shard, min_count)
                ),
                "length long, key long, prefix long, suffix long, count long",
            )

        return reduce(
            DataFrame.union, [persist(count_wave(wave)) for wave in range(waves)]
        )


def _adjusted_counts(counts: DataFrame, length: int, order: int) -> DataFrame:
    """Add `adjusted`: the raw count at the highest order, and the continuation count below it.

    The continuation count is the number of distinct preceding words. It equals the raw count minus
    the repeat occurrences of the n-gram's left extensions, so singletons need not be stored.
    """
    ngrams = counts.filter(F.col("length") == length).drop("length")
    if length == order:
        return ngrams.withColumn("adjusted", F.col("count"))
    repeats = (
        counts.filter((F.col("length") == length + 1) & F.col("key").isNotNull())
        .groupBy(F.col("suffix").alias("key"))
        .agg(F.sum(F.col("count") - 1).alias("repeats"))
    )
    adjusted = (F.col("count") - F.zeroifnull("repeats")).alias("adjusted")
    joined = skew_aware_join(ngrams, repeats, "key", "left")
    return materialize(joined.select(*ngrams.columns, adjusted))


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts 1, 2, 3 and 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _apply_discounts(ngrams: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Return stored n-grams with their discounted count (`claim`), and the total distinct count."""
    is_summary_row = F.col("key").isNull()
    count_bucket = F.when(is_summary_row, 1).otherwise(F.least("adjusted", F.lit(5)))
    n_ngrams = F.sum(F.when(is_summary_row, F.col("count")).otherwise(1))
    count_of_counts = dict(ngrams.groupBy(count_bucket).agg(n_ngrams).collect())
    discounts = F.lit(
        list(estimate_discounts(*(count_of_counts.get(n, 0) for n in (1, 2, 3, 4))))
    )
    discounted_count = F.col("adjusted") - discounts[F.least("adjusted", F.lit(3)) - 1]
    discounted = ngrams.filter(~is_summary_row).withColumn(
        "claim", F.when(F.col("count") >= min_count, discounted_count)
    )
    return discounted, sum(count_of_counts.values())


def _compute_context_stats(discounted: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Compute each context's `total` adjusted count and `backoff` probability mass."""
    sums = discounted.groupBy("prefix").agg(
        F.sum(F.col("count") - F.col("adjusted")).alias("repeats"),
        F.sum("claim").alias("claimed"),
    )
    context_counts = lower_order.selectExpr("key AS prefix", "count")
    return skew_aware_join(
        sums.dropna(subset="claimed"), context_counts, "prefix"
    ).selectExpr(
        "prefix",
        "count - repeats AS total",
        "1 - claimed / (count - repeats) AS backoff",
    )


def _interpolate_probabilities(discounted: DataFrame) -> DataFrame:
    return discounted.dropna(subset="claim").selectExpr(
        "key",
        "count",
        "claim / total + backoff * lower AS probability",
        "log1p(claim / total / (backoff * lower)) AS weight",
    )


def train(
    trusted_docs: DataFrame,
    order: int = 3,
    min_count: int = 3,
    config: PartitionConfig = PartitionConfig(),
) -> NgramModel:
    """Train a model on the `text` column. Rows are not deduplicated.

    All n-grams contribute to the counts and discounts. Those seen fewer than `min_count` times are
    then pruned and their probability mass goes to lower orders, which also stops the model from
    memorizing its training data. Out-of-vocabulary words back off to a uniform distribution over
    the vocabulary plus one unknown token. With no training text, every token has probability 1.
    """
    if order < 2 or min_count < 1:
        raise ValueError("order must be at least 2, and min_count at least 1")
    with working_tables(trusted_docs.sparkSession) as persist:
        counts = _count_ngrams(trusted_docs, order, min(min_count, 2), config)

        unigrams = _adjusted_counts(counts, 1, order)
        discounted, vocab_size = _apply_discounts(unigrams, min_count)
        total = unigrams.agg(F.sum("adjusted")).first()[0] or 1
        backoff = 1 - (discounted.agg(F.sum("claim")).first()[0] or 0) / total
        empty_context = {
            "total": total,
            "backoff": backoff,
            "lower": 1 / (vocab_size + 1),
        }
        discounted = discounted.withColumns(
            {name: F.lit(value) for name, value in empty_context.items()}
        )
        lower_order = materialize(_interpolate_probabilities(discounted))

        weight_terms = [lower_order.drop("probability")]
        for length in range(2, order + 1):
            discounted, _ = _apply_discounts(
                _adjusted_counts(counts, length, order), min_count
            )
            contexts = materialize(_compute_context_stats(discounted, lower_order))
            suffix_probs = lower_order.selectExpr(
                "key AS suffix", "probability AS lower"
            )
            joined = skew_aware_join(
                skew_aware_join(discounted, contexts, "prefix"), suffix_probs, "suffix"
            )
            lower_order = materialize(_interpolate_probabilities(joined))
            weight_terms.append(lower_order.drop("probability"))
            weight_terms.append(
                contexts.selectExpr("prefix AS key", "0 AS count", "ln(backoff)")
            )

        terms_by_key = reduce(DataFrame.union, weight_terms).groupBy("key")
        weight = (
            F.round(F.sum("weight") * _FIXED_POINT_SCALE).cast("long").alias("weight")
        )
        base = round(math.log(backoff / (vocab_size + 1)) * _FIXED_POINT_SCALE)
        return NgramModel(
            order,
            base,
            persist(terms_by_key.agg(F.max("count").alias("count"), weight)),
        )


def _build_frequent_ngram_cache(
    model: NgramModel, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a fixed-size hash table of weights, keeping the most frequent n-gram in each slot."""
    slot = F.shiftright(F.shiftrightunsigned("key", 32) * n_slots, 32).alias("slot")
    most_frequent = model.weights.groupBy(slot).agg(
        F.max(F.struct("count", "key", "weight")).alias("best")
    )
    entries = most_frequent.select("slot", "best.key", "best.weight").toArrow()
    keys, weights = np.zeros((2, n_slots), np.int64)
    idx = entries["slot"].to_numpy()
    keys[idx], weights[idx] = entries["key"].to_numpy(), entries["weight"].to_numpy()
    return keys.view(np.uint64), weights


def _shard_model(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        weights = batch["weight"].to_numpy()
        shard_ids = arrays.hash_to_bucket(keys, shards)
        yield pa.record_batch(
            arrays.pack_by_shard(shard_ids, keys=keys, weights=weights)
        )


def _build_partial_scores(digests: np.ndarray, **fields: np.ndarray) -> np.ndarray:
    partial_scores = np.zeros(len(digests), _PARTIAL_SCORE_DTYPE)
    for name, values in {"digest": digests, **fields}.items():
        partial_scores[name] = values
    return partial_scores


def _counts_by_shard(
    keys: np.ndarray, text_ids: np.ndarray, digests: np.ndarray, shards: int
) -> dict:
    """Pack one row per shard, holding each text's distinct keys in that shard and their counts."""
    group_ids = arrays.hash_to_bucket(keys, shards) * len(digests) + text_ids
    key_bits = max(
        0, 62 - (len(digests) * shards).bit_length() - len(keys).bit_length()
    )
    sort_idx = arrays.stable_argsort(
        group_ids << key_bits | keys.view(np.int64) & ((1 << key_bits) - 1)
    )
    group_ids = group_ids[sort_idx]
    keys = keys[sort_idx]
    key_bounds = arrays.run_bounds(group_ids, keys)
    group_ids = group_ids[key_bounds[:-1]]
    keys = keys[key_bounds[:-1]]

    group_bounds = arrays.run_bounds(group_ids)
    shard_ids, text_ids = np.divmod(group_ids[group_bounds[:-1]], len(digests))
    shard_bounds = arrays.run_bounds(shard_ids)
    return {
        "shard": shard_ids[shard_bounds[:-1]],
        "tallies": arrays.pack(
            _build_partial_scores(digests[text_ids], n_keys=np.diff(group_bounds)),
            shard_bounds,
        ),
        "keys": arrays.pack(keys, group_bounds[shard_bounds]),
        "counts": arrays.pack(
            np.diff(key_bounds).astype(np.uint32), group_bounds[shard_bounds]
        ),
    }


def _detect_repetition_loops(
    ngrams: np.ndarray, text_ids: np.ndarray, loop_words: int
) -> np.ndarray:
    """Flag the third and later n-gram occurrences in a text at a fixed period up to `loop_words`."""
    in_loop = np.zeros(len(ngrams), bool)
    for period in range(1, loop_words + 1):
        is_repeat = (ngrams[period:] == ngrams[:-period]) & (
            text_ids[period:] == text_ids[:-period]
        )
        in_loop[2 * period :] |= is_repeat[period:] & is_repeat[:-period]
    return in_loop


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    order: int,
    loop_words: int,
    shards: int,
    lanes: int,
    frequent: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Score each chunk's n-grams from the broadcast cache, and route misses to their shards."""
    cached_keys, cached_weights = frequent.value
    for chunk in arrays.iter_chunks(batches):
        digests, unique_idx = np.unique(
            arrays.unpack(chunk["digest"], "V16")[0], return_index=True
        )
        digests = digests.view(np.uint64).reshape(-1, 2)
        n_tokens, by_length = _extract_ngrams(chunk["text"].take(unique_idx), order)
        keys = np.stack([keys for keys, _, _ in by_length])
        text_ids = arrays.lengths_to_segment_ids(n_tokens)
        outside_loop = ~_detect_repetition_loops(keys[-1], text_ids, loop_words)
        slots = arrays.hash_to_bucket(keys, len(cached_keys))
        is_cached = cached_keys.take(slots) == keys
        token_weights = (cached_weights.take(slots) * is_cached).sum(
            axis=0
        ) * outside_loop

        text_weights = arrays.segment_sums(
            token_weights, arrays.lengths_to_offsets(n_tokens)
        )
        cached_scores = arrays.pack_by_shard(
            arrays.hash_to_bucket(digests[:, 0], shards),
            tallies=_build_partial_scores(
                digests, n_tokens=n_tokens, weight=text_weights
            ),
        )
        cached_scores |= dict.fromkeys(
            ["keys", "counts"], pa.repeat(b"", len(cached_scores["shard"]))
        )
        miss_idx = np.flatnonzero(~is_cached & outside_loop)
        miss_text_ids = np.tile(text_ids, order)[miss_idx]
        lane = int(digests[:, 1].sum()) % lanes
        for blocks in cached_scores, _counts_by_shard(
            keys.take(miss_idx), miss_text_ids, digests, shards
        ):
            yield pa.record_batch(
                {"lane": np.full(len(blocks["shard"]), lane), **blocks}
            )


def _sort_by_digest(partial_scores: np.ndarray) -> np.ndarray:
    return partial_scores[
        np.lexsort((partial_scores["n_keys"], *partial_scores["digest"].T))
    ]


def _lookup_shard_weights(
    requests: pa.Table, shard: pa.Table, n_buckets: int
) -> pa.Table:
    """Join lookup requests with one model shard, deduplicating the results for identical texts."""
    partial_scores = arrays.unpack(requests["tallies"], _PARTIAL_SCORE_DTYPE)[0].copy()
    if len(shard):
        model_keys, model_weights = (
            arrays.unpack(shard[c], "i8")[0] for c in ("keys", "weights")
        )
        sort_idx = np.argsort(model_keys)
        keys = arrays.unpack(requests["keys"], "i8")[0]
        # Most keys are not in the model, and a bitmap rules them out faster than a binary search.
        bitmap = np.zeros(8 << len(sort_idx).bit_length(), bool)
        bitmap[model_keys & (len(bitmap) - 1)] = True
        candidate_idx = np.flatnonzero(bitmap[keys & (len(bitmap) - 1)])
        model_idx = sort_idx.take(
            np.searchsorted(model_keys[sort_idx], keys[candidate_idx]), mode="clip"
        )
        counts = arrays.unpack(requests["counts"], np.uint32)[0][candidate_idx]
        weights = (
            model_weights[model_idx]
            * counts
            * (model_keys[model_idx] == keys[candidate_idx])
        )
        bounds = np.searchsorted(
            candidate_idx, arrays.lengths_to_offsets(partial_scores["n_keys"])
        )
        partial_scores["weight"] += arrays.segment_sums(weights, bounds)
    partial_scores = _sort_by_digest(partial_scores)
    partial_scores = partial_scores[
        arrays.run_bounds(partial_scores["n_keys"], *partial_scores["digest"].T)[:-1]
    ]
    bucket_ids = arrays.hash_to_bucket(partial_scores["digest"][:, 1], n_buckets)
    return pa.table(arrays.pack_by_shard(bucket_ids, tallies=partial_scores))


def _aggregate_perplexities(lookup_results: pa.Table, base: int) -> pa.Table:
    """Aggregate partial scores into one perplexity per text.

    A text duplicated across lanes has its weight and token count scaled equally, which cancels out.
    """
    partial_scores = _sort_by_digest(
        arrays.unpack(lookup_results["tallies"], _PARTIAL_SCORE_DTYPE)[0]
    )
    text_bounds = arrays.run_bounds(*partial_scores["digest"].T)
    weight, n_tokens = (
        arrays.segment_sums(partial_scores[c], text_bounds)
        for c in ("weight", "n_tokens")
    )
    perplexity = np.exp(-(base + weight / np.maximum(n_tokens, 1)) / _FIXED_POINT_SCALE)
    digests = arrays.pack(
        partial_scores["digest"][text_bounds[:-1]].ravel(),
        2 * np.arange(len(text_bounds)),
    )
    return pa.table(
        {"digest": digests, "perplexity": pa.array(perplexity, mask=n_tokens == 0)}
    )


def compute_perplexities(
    docs: DataFrame,
    model: NgramModel,
    config: PartitionConfig = PartitionConfig(),
    loop_words: int = 0,
) -> DataFrame:
    """Compute per-token `perplexity` for each distinct text, by `digest`; null if it has no words.

    The model's context is too short to detect repetition loops. A repeating phrase of at most
    `loop_words` words therefore gets no n-gram weights from its third occurrence on, and is scored
    as out-of-vocabulary words.

    The model's most frequent n-grams are broadcast, and the rest are joined shard by shard. The
    join is salted by `lane`, with every shard replicated to each lane. A text requests each n-gram
    once, so even a hot key shared by all texts adds at most one lookup per text in a task's lane.
    """
    spark, base = docs.sparkSession, model.base
    with working_tables(spark) as persist:
        texts = docs.select(utf8("text").alias("text"))
        n_texts = texts.count()
        estimated_ngrams = _estimate_ngram_count(texts, model.order)
        waves = config.waves(estimated_ngrams)
        shards = 1 + model.weights.count() // config.shard_ngrams
        lanes = 1 + max(estimated_ngrams // shards, n_texts) // (
            waves * config.task_ngrams
        )
        n_partial_scores = n_texts + min(n_texts * shards, estimated_ngrams)
        n_buckets = 1 + n_partial_scores // (waves * config.task_ngrams // 8)

        ngram_cache = spark.sparkContext.broadcast(
            _build_frequent_ngram_cache(model, config.replicated_ngrams)
        )
        lookup_kwargs = {"shards": shards, "lanes": lanes, "frequent": ngram_cache}
        build_requests = partial(
            _build_lookup_requests,
            order=model.order,
            loop_words=loop_words,
            **lookup_kwargs,
        )
        replicas = materialize(
            model.weights.select("key", "weight").mapInArrow(
                partial(_shard_model, shards=shards),
                "shard long, keys binary, weights binary",
            )
        ).withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1)))
        )

        def lookup_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
            return arrays.release_memory_and_return(
                _lookup_shard_weights(requests, shard, n_buckets)
            )

        def score_wave(wave: int) -> DataFrame:
            return (
                texts.filter(F.pmod(F.xxhash64("text"), F.lit(waves)) == wave)
                .withColumn("digest", content_digest(F.col("text")))
                .mapInArrow(
                    build_requests,
                    f"lane long, {_PARTIAL_SCORE_SCHEMA}, keys binary, counts binary",
                )
                .groupBy("lane", "shard")
                .cogroup(replicas.groupBy("lane", "shard"))
                .applyInArrow(lookup_weights, _PARTIAL_SCORE_SCHEMA)
                .groupBy("shard")
                .applyInArrow(
                    lambda results: _aggregate_perplexities(results, base),
                    _SCORE_SCHEMA,
                )
            )

        scores = reduce(
            DataFrame.union, [persist(score_wave(wave)) for wave in range(waves)]
        )
        ngram_cache.destroy()
        return scores
