"""Remove long duplicate byte substrings from a corpus using suffix arrays.

A global suffix array would have to fit on one machine, so the corpus is sharded by content. The
anchor of a window of bytes is its minimizer: the shorter substring with the smallest hash (Roberts
et al., 2004). Equal windows have equal anchors, and adjacent windows usually share one, so a text
splits into overlapping segments with one anchor each. All occurrences of a window therefore land
in the same shard, where suffix sorting finds them. Anchor hashes are used only for partitioning;
matches are determined by comparing bytes.

To minimize sorting, segments whose anchor occurs only once are skipped, as they cannot contain a
duplicate, and identical segments are deduplicated before sharding. If a hot anchor has too many
distinct segments for one task, those segments are resharded using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    remove_byte_spans,
    content_digest,
    let,
    lookup,
    shuffle_partitions,
    utf8,
    working_tables,
)
from tallyhouse.llm.induced_sorting import MAX_LCP, sorted_suffixes
from tallyhouse.llm.spill import SpillableArray, Workspace
from tallyhouse.operators.joins import broadcast_if_small, skew_aware_join
from tallyhouse.sources.scratch import materialize

_WINDOWS_PER_CHUNK = 1 << 15
_WINDOWS_PER_SEGMENT = 1024
_POSITION_MASK = np.uint64((1 << 21) - 1)
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
# Maximum bytes per UTF-8 character, and the value range of continuation bytes.
_CHARACTER_BYTES = 4
_CONTINUATION = (b"\x80", b"\xbf")


@dataclass(frozen=True)
class ShardingConfig:
    """Target shard size (`shard_bytes`) and the most one anchor may contribute (`anchor_bytes`)."""

    shard_bytes: int = 2 << 20
    anchor_bytes: int = 32 << 20
    workspace: Workspace = Workspace()


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    words = arrays.sliding_uint64(data)[:-7] if length >= 8 else data.astype(np.uint64)
    hashes = arrays.mix64(words + arrays.GOLDEN_RATIO_64)
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * arrays.GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _find_anchor_runs(
    data: np.ndarray, length: int, choices: int
) -> Iterator[np.ndarray]:
    """Yield stacked starts, anchor positions and anchor hashes for runs of windows sharing an anchor."""
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1]
        hashes = _hash_substrings(chunk, length - choices + 1)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < choices:
            step = min(width, choices - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        run_starts = arrays.run_bounds(minimizers)[:-1]
        positions = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        yield np.stack(
            [
                chunk_start + run_starts,
                chunk_start + positions,
                hashes[positions].view(np.int64),
            ]
        )


def _find_segments(
    batches: Iterator[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments. `recurs` flags those containing their anchor more than once."""
    for chunk in arrays.iter_chunks(batches):
        data, offsets = arrays.unpack(chunk["text"])
        if len(data) < length:
            continue
        runs = np.hstack(list(_find_anchor_runs(data, length, choices)))
        first_starts, positions, anchors = runs[:, arrays.run_bounds(runs[1])[:-1]]
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        last_starts = np.minimum(
            np.append(first_starts[1:], len(data)) - 1, offsets[text_idx + 1] - length
        )
        first_starts = np.maximum(first_starts - offsets[text_idx], 0)
        last_starts = last_starts - offsets[text_idx]
        text_idx, first_starts, last_starts, anchors = np.stack(
            [text_idx, first_starts, last_starts, anchors]
        )[:, first_starts <= last_starts]

        anchor_bounds = arrays.run_bounds(text_idx, anchors)
        relative_starts = first_starts - np.repeat(
            first_starts[anchor_bounds[:-1]], np.diff(anchor_bounds)
        )
        bounds = arrays.run_bounds(
            text_idx, anchors, relative_starts // _WINDOWS_PER_SEGMENT
        )
        yield pa.record_batch(
            {
                "digest": chunk["digest"].take(text_idx[bounds[:-1]]),
                "start": first_starts[bounds[:-1]],
                "end": last_starts[bounds[1:] - 1] + length,
                "anchor": anchors[bounds[:-1]],
                "recurs": np.diff(bounds) > 1,
            }
        )


def find_duplicate_spans_in_shard(
    segments: Iterator[pa.RecordBatch], length: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans, keyed by `digest`, covered by substrings duplicated within the shard."""
    buffers = (
        SpillableArray(workspace, np.uint16),
        SpillableArray(workspace, np.int64),
        SpillableArray(workspace, "V16"),
    )
    for chunk in arrays.iter_chunks(segments):
        data, offsets = arrays.unpack(chunk["text"])
        buffers[1].append(
            len(buffers[0].values()) + offsets[:-1] + np.arange(len(chunk))
        )
        buffers[0].append(
            np.insert(data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR)
        )
        buffers[2].append(arrays.unpack(chunk["digest"], "V16")[0])
    buffers[1].append([len(buffers[0].values())])
    buffers[0].append([_END])
    text, segment_offsets, digests = (buffer.values() for buffer in buffers)

    is_duplicate = workspace.zeros(len(text), bool)
    prev_start = 0
    for starts, lcp in sorted_suffixes(text, length, workspace):
        is_duplicate[starts[lcp >= length]] = True
        is_duplicate[np.append(prev_start, starts[:-1])[lcp >= length]] = True
        prev_start = starts[-1]

    for block in workspace.slices(len(text)):
        positions = block.start + np.flatnonzero(is_duplicate[block])
        positions = positions[
            positions + length
            < segment_offsets[np.searchsorted(segment_offsets, positions, "right")]
        ]
        starts, ends = arrays.merge_spans(positions, positions + length)
        segment_idx = np.searchsorted(segment_offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "digest": arrays.pack(
                    digests[segment_idx], np.arange(len(segment_idx) + 1)
                ),
                "start": starts - segment_offsets[segment_idx],
                "end": ends - segment_offsets[segment_idx],
            }
        )


def _find_duplicates_by_shard(
    segments: DataFrame, total_bytes: int, length: int, config: ShardingConfig
) -> DataFrame:
    num_shards = 1 + total_bytes // config.shard_bytes
    workspace = config.workspace

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_duplicate_spans_in_shard(batches, length, workspace)

    # Suffix sorting costs much more per byte than Spark assumes when coalescing small partitions.
    num_partitions = min(2 * num_shards, 4 * shuffle_partitions(segments.sparkSession))
    return (
        segments.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards)))
        .repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, "digest binary, start long, end long")
    )


def _select_candidate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return segments, with their bytes, whose anchor occurs more than once in the distinct texts."""
    location_hash = F.xxhash64("digest", "start")
    is_shared = F.bool_or("recurs") | (F.min(location_hash) < F.max(location_hash))
    anchors = segments.groupBy("anchor").agg(is_shared.alias("shared")).filter("shared")
    candidates = materialize(
        skew_aware_join(
            segments,
            broadcast_if_small(materialize(anchors.select("anchor"))),
            "anchor",
        )
        .groupBy("digest")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "anchor", "recurs"))
            ).alias("all")
        )
    )

    def extract_segments(text: Column) -> Column:
        return F.transform(
            "all",
            lambda s: s.withField(
                "text", text.substr(s["start"] + 1, s["end"] - s["start"])
            ),
        )

    return (
        skew_aware_join(
            texts, broadcast_if_small(candidates.select("digest")), "digest"
        )
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select(
            F.col("digest").alias("owner"),
            F.inline(let(F.col("text"), extract_segments)),
        )
        .withColumn("digest", content_digest(F.col("text")))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    text_window = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("gap").over(text_window))
        .groupBy("digest", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, choices: int, config: ShardingConfig
) -> DataFrame:
    """Return duplicate spans as rows of `digest`, `start` and `end`.

    Each window's anchor is selected from `choices` candidate substrings.
    """
    with working_tables(texts.sparkSession) as persist_result:
        segments = materialize(
            texts.mapInArrow(
                partial(_find_segments, length=length, choices=choices),
                "digest binary, start long, end long, anchor long, recurs boolean",
            )
        )
        duplicate_texts = (
            segments.groupBy("digest")
            .agg(
                F.count_if(F.col("start") == 0).alias("copies"),
                F.max("end").alias("size"),
            )
            .filter("copies > 1")
        )
        candidates = materialize(_select_candidate_segments(texts, segments))
        segment_stats = candidates.groupBy(
            "anchor", "digest", F.expr("end - start AS size")
        ).agg(F.count("*").alias("copies"), F.bool_or("recurs").alias("recurs"))
        needs_sorting = F.bool_or("recurs") | (F.count("*") > 1)
        is_hot = (F.sum("size") > config.anchor_bytes) & F.lit(choices > 1)
        anchors = materialize(
            segment_stats.groupBy("anchor")
            .agg(
                F.sum("size").alias("size"),
                is_hot.alias("hot"),
                needs_sorting.alias("open"),
            )
            .filter("open")
        )

        segment_spans = segment_stats.filter("copies > 1").selectExpr(
            "digest", "0L AS start", "size AS end"
        )
        for hot, total_bytes in anchors.groupBy("hot").agg(F.sum("size")).collect():
            selected_anchors = broadcast_if_small(
                anchors.filter(F.col("hot") == hot).select("anchor")
            )
            pending_segments = skew_aware_join(
                candidates, selected_anchors, "anchor"
            ).select("anchor", "digest", "text")
            distinct_segments = pending_segments.dropDuplicates(["digest"])
            if hot:
                hot_segments = materialize(distinct_segments.drop("anchor"))
                reduced_choices = 1 + (choices - 1) // 4
                segment_spans = segment_spans.union(
                    _find_duplicate_spans(hot_segments, length, reduced_choices, config)
                )
            else:
                segment_spans = segment_spans.union(
                    _find_duplicates_by_shard(
                        distinct_segments, total_bytes, length, config
                    )
                )

        segment_offsets = candidates.selectExpr("digest", "owner", "start AS origin")
        text_spans = skew_aware_join(
            segment_offsets, segment_spans, "digest"
        ).selectExpr(
            "owner AS digest", "origin + start AS start", "origin + end AS end"
        )
        return persist_result(
            _merge_spans(
                text_spans.union(duplicate_texts.selectExpr("digest", "0L", "size"))
            )
        )


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add each text's duplicate spans as `repeats` and its deduplicated content as `remaining`.

    Spans have `start` and `end` offsets in UTF-8 bytes. A byte is removed if it is part of a
    `length`-byte substring that also occurs at another position, in the same text or another.
    All occurrences are removed. They may overlap but never cross text boundaries. Duplicate rows
    therefore become empty unless they are shorter than `length`. Null is treated as empty.
    `remaining` is binary because a span boundary may split a multibyte character.
    """
    if not 1 <= length <= MAX_LCP:
        raise ValueError(f"length must be from 1 to {MAX_LCP}")
    content = utf8("text")
    digest = content_digest(utf8("text"))
    # A longer anchor is shared by fewer unrelated texts, but produces more overlapping segments.
    anchor_length = max(1, length * 8 // 25)
    with working_tables(docs.sparkSession) as persist_result:
        texts = docs.select(digest.alias("digest"), content.alias("text"))
        spans = _find_duplicate_spans(texts, length, length - anchor_length + 1, config)
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "repeats"
        )
        spans_by_digest = persist_result(spans.groupBy("digest").agg(sorted_spans))
    return (
        lookup(docs, broadcast_if_small(spans_by_digest), {"digest": digest})
        .withColumn("repeats", F.coalesce("repeats", F.array()))
        .withColumn("remaining", remove_byte_spans(content, F.col("repeats")))
    )


def _expand_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Expand byte spans outward to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        positions = [offset + direction * step for step in range(_CHARACTER_BYTES)]
        continuation_flags = [
            content.substr(pos + 1, F.lit(1)).between(*_CONTINUATION)
            for pos in positions
        ]
        return F.coalesce(
            *(
                F.when(~is_continuation, pos)
                for pos, is_continuation in zip(positions, continuation_flags)
            )
        )

    def expand_span(span: Column) -> Column:
        start = find_boundary(span["start"], -1)
        end = find_boundary(span["end"], 1)
        return F.struct(start.alias("start"), end.alias("end"))

    return F.transform(spans, expand_span)


def to_deduplicated_documents(annotated_docs: DataFrame) -> DataFrame:
    """Convert the output of `remove_duplicate_substrings` to documents with deduplicated `text`.

    A character split by a span boundary is removed entirely, so the text stays valid UTF-8. Texts
    without duplicates, including nulls, are unchanged. Fully duplicated texts become empty.
    """

    def remove_duplicates(content: Column) -> Column:
        return remove_byte_spans(
            content, _expand_to_char_boundaries(content, F.col("repeats"))
        ).cast("string")

    text = F.when(
        F.size("repeats") > 0, let(utf8("text"), remove_duplicates)
    ).otherwise(F.col("text"))
    return annotated_docs.withColumn("text", text).drop("repeats", "remaining")
