"""Find and remove the passages of training documents that also occur in a benchmark.

A hash index of the benchmark's word n-grams is broadcast. Every document n-gram is looked up in it,
and each match is verified word for word, so hash collisions cause no false positives. The documents
are never shuffled. A benchmark too large for one broadcast is split into parts, with one pass over
the documents per part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import SMALL_ARROW_BATCH_CONF, remove_byte_spans, utf8
from tallyhouse.operators.joins import unique_column_name
from tallyhouse.operators.ordered import running_totals
from tallyhouse.session import apply_defaults
from tallyhouse.sources.scratch import materialize

# Text size of one broadcast part; its index is about six times as large.
BENCHMARK_CHUNK_BYTES = 16 << 20

_WORD_BYTE_TABLE = arrays.build_word_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


class _BenchmarkWindows(NamedTuple):
    """A benchmark's distinct n-grams of one length, sorted by hash."""

    occupied: np.ndarray
    hashes: np.ndarray
    first_words: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray


class _BenchmarkIndex(NamedTuple):
    item_ids: list[str | None]
    vocabulary: pa.Array
    word_ids: np.ndarray
    by_length: dict[int, tuple]


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _build_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words = arrays.split_words(items["text"], _WORD_BYTE_TABLE)
    encoded = words.spelled(np.arange(len(words.starts))).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_counts = np.diff(words.firsts)
    by_length = {}
    for length, hashes in enumerate(
        arrays.window_hashes(words.hashes(), window), start=1
    ):
        ngram_counts = np.where(
            np.minimum(word_counts, window) == length, word_counts - length + 1, 0
        )
        starts = arrays.concat_ranges(words.firsts[:-1], ngram_counts)
        if len(starts):
            order = np.argsort(hashes[starts])
            starts, item_idx = starts[order], arrays.lengths_to_segment_ids(
                ngram_counts
            )[order].astype(np.int32)
            bounds = arrays.run_bounds(
                *(word_ids[starts + offset] for offset in range(length))
            )
            starts = starts[bounds[:-1]]
            occupied = np.zeros(8 << len(starts).bit_length(), bool)
            occupied[_hash_slots(hashes[starts], occupied)] = True
            by_length[length] = occupied, hashes[starts], starts, bounds, item_idx
    return _BenchmarkIndex(
        items["item_id"].to_pylist(), encoded.dictionary, word_ids, by_length
    )


def _find_verified_matches(
    words: arrays.TokenizedTexts,
    hashes: np.ndarray,
    length: int,
    index: _BenchmarkIndex,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word and benchmark n-gram index of each exact match of `length` words."""
    ngrams = _BenchmarkWindows(*index.by_length[length])
    starts = np.flatnonzero(ngrams.occupied[_hash_slots(hashes, ngrams.occupied)])
    starts = starts[
        starts + length <= words.firsts[np.searchsorted(words.firsts, starts, "right")]
    ]
    low, high = (
        np.searchsorted(ngrams.hashes, hashes[starts], side)
        for side in ("left", "right")
    )
    starts, ngram_idx = np.repeat(starts, high - low), arrays.concat_ranges(
        low, high - low
    )

    span_starts, span_ends = arrays.merge_spans(starts, starts + length)
    covered = arrays.concat_ranges(span_starts, span_ends - span_starts)
    word_ids = np.full(len(words.starts), -1, np.int32)
    if len(covered):
        word_ids[covered] = pc.index_in(
            words.spelled(covered), index.vocabulary
        ).fill_null(-1)
    is_match = np.ones(len(starts), bool)
    for offset in range(length):
        is_match &= (
            word_ids[starts + offset]
            == index.word_ids[ngrams.first_words[ngram_idx] + offset]
        )
    return starts[is_match], ngram_idx[is_match]


def _scan(
    texts: pa.Array, prior_matches: pa.StructArray, index: _BenchmarkIndex
) -> pa.StructArray:
    """Match texts against one benchmark part and merge in the matches from previous parts."""
    words = arrays.split_words(texts, _WORD_BYTE_TABLE)
    word_to_text = arrays.lengths_to_segment_ids(np.diff(words.firsts))
    is_hit = np.zeros(len(word_to_text), bool)
    matched_ids = [set() for _ in range(len(texts))]
    for text_idx in np.flatnonzero(
        pc.struct_field(prior_matches, "n_hit").fill_null(0)
    ):
        matches = prior_matches[text_idx].as_py()
        matched_ids[text_idx].update(matches["item_ids"])
        for span in matches["spans"]:
            is_hit[words.firsts[text_idx] + span["first_word"] :][
                : span["n_words"]
            ] = True

    all_hashes = arrays.window_hashes(words.hashes(), max(index.by_length, default=1))
    for length, hashes in enumerate(all_hashes, start=1):
        if length in index.by_length:
            starts, ngram_idx = _find_verified_matches(words, hashes, length, index)
            for offset in range(length):
                is_hit[starts + offset] = True
            ngrams = _BenchmarkWindows(*index.by_length[length])
            text_idx, ngram_idx = np.divmod(
                np.unique(word_to_text[starts] << 32 | ngram_idx), 1 << 32
            )
            item_starts = ngrams.item_offsets[ngram_idx]
            n_items = ngrams.item_offsets[ngram_idx + 1] - item_starts
            pairs = (
                np.repeat(text_idx, n_items) << 32
                | ngrams.items[arrays.concat_ranges(item_starts, n_items)]
            )
            for text_idx, item_idx in zip(*np.divmod(np.unique(pairs), 1 << 32)):
                matched_ids[text_idx].add(index.item_ids[item_idx])

    hit_idx = np.flatnonzero(is_hit)
    bounds = arrays.run_bounds(hit_idx - np.arange(len(hit_idx)), word_to_text[hit_idx])
    item_starts = hit_idx[bounds[:-1]]
    last_words = hit_idx[bounds[1:] - 1]
    base_offsets = words.text_offsets[word_to_text[item_starts]]
    spans = [
        item_starts - words.firsts[word_to_text[item_starts]],
        last_words - item_starts + 1,
        words.starts[item_starts] - base_offsets,
        words.ends[last_words] - base_offsets,
    ]
    columns = [
        np.diff(words.firsts),
        np.diff(np.searchsorted(hit_idx, words.firsts)),
        pa.array([sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())),
        pa.ListArray.from_arrays(
            np.searchsorted(item_starts, words.firsts),
            pa.StructArray.from_arrays(spans, type=_SPAN_TYPE),
        ),
    ]
    return pa.StructArray.from_arrays(columns, type=_MATCHES_TYPE)


def _match_benchmark(prior_matches: Column, broadcast_index: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def find_benchmark_windows(texts: pa.Array, matches: pa.Array) -> pa.Array:
        index = _BenchmarkIndex(*broadcast_index.value)
        bounds = arrays.chunk_bounds(texts)
        return pa.concat_arrays(
            [_scan(texts.slice(*b), matches.slice(*b), index) for b in bounds]
        )

    return find_benchmark_windows(utf8("text"), prior_matches)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into parts that exceed `part_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8("text").alias("text")
    )
    items = items.withColumn(
        "size", F.length("text") + F.zeroifnull(F.length("item_id")) + 16
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize(
        running_totals(items.distinct(), [], ["item_id", "text"], ["size"])
    )
    for start in range(
        0, with_offsets.agg(F.max("size_before")).first()[0] + 1, part_bytes
    ):
        yield with_offsets.where(
            F.col("size_before").between(start, start + part_bytes - 1)
        ).toArrow()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted matching `item_ids`, and the `spans` of matched words.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lower-cased. A
    word matches if it is part of a `window`-word n-gram of a benchmark item, or of a full match of
    a shorter item. Each span has `first_word`, `n_words`, and UTF-8 byte offsets `start` and `end`.
    Null texts and items have no words. Rows with the same `item_id` count as one item. An item with
    a null id still produces matches but is omitted from `item_ids`.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    apply_defaults(docs.sparkSession, SMALL_ARROW_BATCH_CONF)
    matches_col = unique_column_name("_findings", docs)
    annotated = docs.withColumn(
        matches_col, F.lit(None).cast(from_arrow_type(_MATCHES_TYPE))
    )
    broadcast_index = None
    for part in _split_benchmark(benchmark, part_bytes):
        if broadcast_index is not None:
            annotated = materialize(annotated)
            broadcast_index.destroy()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_index(part, window))
        )
        annotated = annotated.withColumn(
            matches_col, _match_benchmark(F.col(matches_col), broadcast_index)
        )
    return annotated.withColumns(
        {field: F.col(matches_col)[field] for field in _MATCHES_TYPE.names}
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    window: int = 10,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop documents with over `max_hit_share` of their words matched; strip matches from the rest.

    A threshold of 0 drops every contaminated document, and 1 only removes the matched spans. The
    columns are preserved, and clean rows, including those with null text, are unchanged.
    """
    nested = docs.select(F.struct("*").alias("doc"), "text")
    annotated = find_contamination(nested, benchmark, window, part_bytes)
    within_threshold = F.col("n_hit") <= max_hit_share * F.col("n_words")
    if not max_hit_share:
        return annotated.where(within_threshold).select("doc.*")
    text = F.when(
        F.col("n_hit") > 0,
        remove_byte_spans(utf8("text"), F.col("spans")).cast("string"),
    )
    doc = F.col("doc").withField("text", text.otherwise(F.col("text")))
    # Filter with a generator, since `where` would make Spark scan the texts a second time.
    return annotated.select(F.inline(F.when(within_threshold, F.array(doc))))
