"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute PartEnum signatures for each distinct text and drop those unique to one text.
2. Prune as many of each text's most frequent signatures as possible without losing a match.
3. Group texts that share a signature under a pivot, the smallest text id with that signature.
4. Compare each group's texts in tiles of bounded size, without materializing candidate pairs.

A group too large for one tile is first compared in random tiles, which connects a large cluster of
near-duplicates in linear time. Only the residual texts, those outside the group's largest
component, are then compared with the whole group. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import content_digest, lookup, utf8, working_tables
from tallyhouse.llm.partenum import HashSets, shingle_sets, compute_signatures
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    unique_column_name,
)
from tallyhouse.sources.scratch import materialize

_KEYS_PER_TASK = 1_000_000
_EDGES_PER_TASK = 500_000
_MAX_MATRIX_CELLS = 1 << 22
_EDGE_SCHEMA = "one binary, other binary"


@dataclass(frozen=True)
class Similarity:
    """Join settings. Texts match if their shingle Jaccard similarity is at least `threshold`.

    Words are split on whitespace, with A to Z lowercased. A text with fewer than `width` words is
    one shingle; a text without words has no shingles and never matches. A task compares at most
    two blocks, each of about `block_texts` texts or `block_shingles` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    block_texts: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def _text_ids(piece: pa.RecordBatch) -> np.ndarray:
    """Derive an even id from each text's digest. `id + 1` identifies it in the next lower band."""
    return arrays.unpack(piece["digest"], np.int64)[0][::2] & -2


def _compute_text_stats(
    batches: Iterator[pa.RecordBatch], rule: Similarity
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        shingles = shingle_sets(chunk["text"], rule.width)
        (own_band, n_prunable), (lower_band, n_prunable_lower) = (
            compute_signatures(shingles, rule.ratio, b) for b in (0, 1)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": chunk["digest"],
                "text_id": _text_ids(chunk),
                "n_shingles": shingles.sizes,
                "n_signatures": own_band.sizes + lower_band.sizes,
                "spare": n_prunable,
                "spare_below": n_prunable_lower,
            }
        )


def _signature_postings(
    piece: pa.RecordBatch, rule: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    shingles = shingle_sets(piece["text"], rule.width)
    ids = _text_ids(piece)
    own_band, lower_band = (
        compute_signatures(shingles, rule.ratio, band_below)[0]
        for band_below in (False, True)
    )
    posting_ids = np.append(
        np.repeat(ids, own_band.sizes), np.repeat(ids + 1, lower_band.sizes)
    )
    return np.append(own_band.values, lower_band.values), posting_ids


def _shingle_postings(
    piece: pa.RecordBatch, rule: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    shingles = shingle_sets(piece["text"], rule.width)
    return shingles.values, np.repeat(_text_ids(piece), shingles.sizes)


def _partition_keys(
    batches: Iterator[pa.RecordBatch], held: Callable, shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition the (key, text id) postings that `held` returns for each chunk into shards.

    Two postings prove that a key is shared, so only its first two in a chunk are partitioned by
    key. The rest are partitioned by text id to avoid skew from hot keys.
    """
    for chunk in arrays.iter_chunks(batches):
        keys, text_ids = held(
            chunk.take(np.unique(_text_ids(chunk), return_index=True)[1])
        )
        order = np.argsort(keys)
        is_known_shared = np.zeros(len(keys), bool)
        is_known_shared[order[2:][keys[order[2:]] == keys[order[:-2]]]] = True
        for known_shared, partition_keys in (
            (False, keys),
            (True, text_ids.view(np.uint64)),
        ):
            mask = is_known_shared == known_shared
            shard_ids = arrays.hash_to_bucket(partition_keys[mask], shards)
            blocks = arrays.pack_by_shard(
                shard_ids, keys=keys[mask], holders=text_ids[mask]
            )
            yield pa.record_batch(
                {"proven": np.full(len(blocks["shard"]), known_shared), **blocks}
            )


def _filter_shared_keys(blocks: pa.Table) -> pa.Table:
    keys, text_ids = (
        arrays.unpack(blocks[name], np.int64)[0] for name in ("keys", "holders")
    )
    if not blocks["proven"][0].as_py():
        order = np.argsort(keys)
        keys, text_ids = keys[order], text_ids[order]
        shared_keys = np.unique(
            keys[1:][(keys[1:] == keys[:-1]) & (text_ids[1:] != text_ids[:-1])]
        )
        starts, ends = (
            np.searchsorted(keys, shared_keys, side) for side in ("left", "right")
        )
        idx = arrays.concat_ranges(starts, ends - starts)
        keys, text_ids = keys[idx], text_ids[idx]
    postings = pa.table({"key": keys, "holder": text_ids})
    return postings.group_by(postings.column_names, use_threads=False).aggregate([])


def _find_shared_keys(texts: DataFrame, held: Callable, n_keys: int) -> DataFrame:
    """Return (`key`, `holder`) postings for keys that occur in more than one distinct text.

    The postings of a text with exact duplicates may appear more than once.
    """
    blocks = texts.select("digest", "text").mapInArrow(
        partial(_partition_keys, held=held, shards=1 + n_keys // _KEYS_PER_TASK),
        "proven boolean, shard long, keys binary, holders binary",
    )
    return blocks.groupBy("proven", "shard").applyInArrow(
        lambda shard: arrays.release_memory_and_return(_filter_shared_keys(shard)),
        "key long, holder long",
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _build_candidate_groups(
    texts: DataFrame, doc_stats: DataFrame, rule: Similarity
) -> DataFrame:
    """Assign texts to groups keyed by `pivot`, so that any two similar texts share a group."""
    with working_tables(texts.sparkSession) as persist_result:
        text_stats = doc_stats.drop("doc_id").distinct()
        postings_fn = partial(_signature_postings, rule=rule)
        shared_postings = materialize(
            _find_shared_keys(
                texts, postings_fn, _sum_column(doc_stats, "n_signatures")
            )
        )

        prune_limits = text_stats.selectExpr(
            "stack(2, text_id, spare, text_id + 1, spare_below) AS (holder, spare)"
        )
        with_counts = skew_aware_join(
            shared_postings, shared_postings.groupBy("key").count(), "key"
        )
        frequency_rank = F.dense_rank().over(
            Window.partitionBy("holder").orderBy(F.desc("count"), "key")
        )
        ranked = with_counts.withColumn("place", frequency_rank).join(
            prune_limits, "holder"
        )
        retained = ranked.filter("place > spare")
        rare_postings = materialize(
            retained.selectExpr("key", "holder & -2 AS text_id")
        )

        buckets = rare_postings.groupBy("key").agg(
            F.min("text_id").alias("pivot"), F.count("*").alias("n")
        )
        members = skew_aware_join(rare_postings, buckets.filter("n > 1"), "key").select(
            "pivot", "text_id"
        )
        sizes = text_stats.select("text_id", "digest", "n_shingles")
        return persist_result(skew_aware_join(members.distinct(), sizes, "text_id"))


def _intersection_sizes(sets: HashSets) -> np.ndarray:
    """Compute intersection sizes between different sets as a product of membership matrices."""
    order = np.argsort(sets.values)
    frequencies = np.diff(arrays.run_bounds(sets.values[order]))
    row = arrays.lengths_to_segment_ids(sets.sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    column = arrays.lengths_to_segment_ids(frequencies[frequencies > 1])
    n_sets = len(sets.sizes)
    n_columns = np.count_nonzero(frequencies > 1)
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    step = 1 + _MAX_MATRIX_CELLS // n_sets
    for start in range(0, n_columns, step):
        cells = slice(*np.searchsorted(column, [start, start + step]))
        matrix = np.zeros((n_sets, min(step, n_columns - start)), np.float32)
        matrix[row[cells], column[cells] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def _to_star_edges(nodes: pa.Array, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce each connected component to a star centered on its lowest-indexed node."""
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"one": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
    )


def _compare_tile(tile: pa.Table, rule: Similarity, every_link: bool) -> pa.Table:
    digests = tile["digest"]
    shingles = shingle_sets(tile["text"], rule.width)
    intersection = _intersection_sizes(shingles)
    union = shingles.sizes[:, None] + shingles.sizes - intersection
    numerator, denominator = rule.ratio.as_integer_ratio()
    src, dst = np.nonzero(np.triu(intersection * denominator >= union * numerator, 1))
    if not every_link:
        return _to_star_edges(digests, src, dst)
    similarity = intersection[src, dst] / union[src, dst]
    return pa.table(
        {"one": digests.take(src), "other": digests.take(dst), "jaccard": similarity}
    )


def _compare_candidates(
    tiled: DataFrame, texts: DataFrame, rule: Similarity, every_link: bool = False
) -> DataFrame:
    """Compare the texts that share a `pivot` and one of their `tiles`."""
    return (
        skew_aware_join(tiled.select("pivot", "digest", "tiles"), texts, "digest")
        .select("pivot", F.explode("tiles").alias("tile"), "digest", "text")
        .groupBy("pivot", "tile")
        .applyInArrow(
            lambda tile: _compare_tile(tile, rule, every_link),
            _EDGE_SCHEMA + ", jaccard double" * every_link,
        )
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes = (
        pa.chunked_array(links["one"].chunks + links["other"].chunks).unique().sort()
    )
    return _to_star_edges(
        nodes,
        *(pc.index_in(endpoint, nodes).to_numpy() for endpoint in links.columns[:2]),
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Map each non-root `digest` to its `root`, the smallest digest in its connected component.

    Contracting a bounded partition of the edges in each task avoids most passes over the full
    graph. Edges point from `one` to a star's center, so partitioning by `one` avoids skew.
    """
    partition_id = F.pmod(
        F.xxhash64("one"), F.lit(1 + links.count() // _EDGES_PER_TASK)
    )
    contracted = (
        links.withColumn("share", partition_id)
        .groupBy("share")
        .applyInArrow(_contract_edges, _EDGE_SCHEMA)
    )
    return find_connected_components(contracted).toDF("digest", "root")


def _with_component_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_aware_join(df, components, "digest", "left")
    return joined.withColumn("root", F.coalesce("root", "digest"))


def _with_block_count(
    members: DataFrame, output_col: str, rule: Similarity, condition: Column
) -> DataFrame:
    """Add the number of blocks each group needs for its texts that satisfy `condition`."""
    block_fraction = F.greatest(
        F.col("n_shingles") / rule.block_shingles, F.lit(1 / rule.block_texts)
    )
    block_counts = (
        members.filter(condition)
        .groupBy("pivot")
        .agg(F.ceil(F.sum(block_fraction)).alias(output_col))
    )
    return skew_aware_join(members, block_counts, "pivot")


def _assign_block(count_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("digest", "pivot", F.lit(seed)), count_col)


def _cross_block_tiles(is_residual: Column) -> Column:
    """Return tile ids that pair each block of residual texts with each block of the full group."""

    def build_tile_ids(
        count_col: str, tile_id_fn: Callable[[Column], Column]
    ) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count_col) - 1), tile_id_fn)

    member_tiles = build_tile_ids(
        "stray_blocks", lambda row: row * F.col("blocks") + _assign_block("blocks")
    )
    residual_tiles = build_tile_ids(
        "blocks",
        lambda column: _assign_block("stray_blocks") * F.col("blocks") + column,
    )
    return F.when(is_residual, F.array_union(member_tiles, residual_tiles)).otherwise(
        member_tiles
    )


def _find_residual_edges(
    large_groups: DataFrame, components: DataFrame, texts: DataFrame, rule: Similarity
) -> DataFrame:
    """Find edges for texts in large groups that are outside their group's largest component.

    Texts that only quote the same long passage can inflate a group without being similar. They
    have too many unique shingles to match anything, so they are filtered out first.
    """
    sizes = large_groups.select("text_id", "digest", "n_shingles").distinct()
    shared_postings = _find_shared_keys(
        skew_aware_join(texts, sizes, "digest", "semi"),
        partial(_shingle_postings, rule=rule),
        _sum_column(sizes, "n_shingles"),
    )
    numerator, denominator = rule.ratio.as_integer_ratio()
    with_counts = skew_aware_join(
        large_groups,
        shared_postings.groupBy(F.expr("holder AS text_id")).count(),
        "text_id",
    )
    candidates = with_counts.filter(
        F.col("count") * denominator >= F.col("n_shingles") * numerator
    )
    members = materialize(
        _with_component_roots(
            candidates.select("pivot", "digest", "n_shingles"), components
        )
    )

    largest_component = F.max(F.struct("count", "root"))["root"].alias("main")
    largest_by_group = (
        members.groupBy("pivot", "root").count().groupBy("pivot").agg(largest_component)
    )
    members = materialize(
        skew_aware_join(
            _with_block_count(members, "blocks", rule, F.lit(True)),
            largest_by_group,
            "pivot",
        )
    )
    is_residual = F.col("root") != F.col("main")
    members = _with_block_count(members, "stray_blocks", rule, is_residual)
    return _compare_candidates(
        members.withColumn("tiles", _cross_block_tiles(is_residual)), texts, rule
    )


def _generate_candidates(
    docs: DataFrame, rule: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document stats, candidate group members, and the members' distinct texts."""
    texts = docs.select("doc_id", content_digest(utf8("text")), utf8("text"))
    texts = texts.toDF("doc_id", "digest", "text")
    schema = StructType(texts.schema.fields[:2])
    for name in ("text_id", "n_shingles", "n_signatures", "spare", "spare_below"):
        schema.add(name, "long")
    doc_stats = materialize(
        texts.mapInArrow(partial(_compute_text_stats, rule=rule), schema)
    )
    members = materialize(
        _with_block_count(
            _build_candidate_groups(texts, doc_stats, rule), "blocks", rule, F.lit(True)
        )
    )
    member_digests = broadcast_if_small(members.select("digest").distinct())
    member_texts = skew_aware_join(
        texts.drop("doc_id"), member_digests, "digest"
    ).dropDuplicates(["digest"])
    return doc_stats, members, materialize(member_texts)


def find_similar_pairs(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Return all similar pairs of distinct texts: `doc_id`, a larger `other_id`, and `jaccard`.

    Exact duplicates are represented by their smallest id. A large near-duplicate cluster has very
    many pairs; `cluster_near_duplicates` finds the same components without enumerating them.
    """
    with working_tables(docs.sparkSession) as persist_result:
        doc_stats, members, texts = _generate_candidates(docs, rule)
        members = members.withColumn("stray_blocks", F.col("blocks"))
        tiled = members.withColumn("tiles", _cross_block_tiles(F.lit(True)))
        edges = _compare_candidates(tiled, texts, rule, every_link=True)
        canonical_ids = doc_stats.groupBy("digest").agg(F.min("doc_id"))
        for endpoint in ("one", "other"):
            edges = skew_aware_join(
                edges, canonical_ids.toDF(endpoint, f"{endpoint}_doc"), endpoint
            )
        sorted_ids = F.sort_array(F.array("one_doc", "other_doc"))
        pairs = edges.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )
        return persist_result(pairs.distinct())


def cluster_near_duplicates(
    docs: DataFrame, rule: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id`, `component_size`, `is_first` and `digest`.
    The component id is the smallest `doc_id` in the component, and is null only if all its ids are
    null. A row without shingles forms its own component. `is_first` marks the row with that id,
    breaking ties by lowest digest; duplicates of that row are also marked.
    """
    with working_tables(docs.sparkSession) as persist_result:
        doc_stats, members, texts = _generate_candidates(docs, rule)
        random_tiles = F.array_distinct(
            F.array(_assign_block("blocks", 1), _assign_block("blocks", 2))
        )
        edges = materialize(
            _compare_candidates(members.withColumn("tiles", random_tiles), texts, rule)
        )
        components, large_groups = _find_components(edges), members.filter("blocks > 1")
        if not large_groups.isEmpty():
            residual_edges = materialize(
                _find_residual_edges(large_groups, components, texts, rule)
            )
            components = _find_components(residual_edges.union(components))

        doc_stats = _with_component_roots(
            doc_stats.select("doc_id", "n_shingles", "digest"), components
        )
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
        component_stats = doc_stats.filter("n_shingles > 0").groupBy("root")
        component_stats = component_stats.agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
        canonical_key = F.coalesce("first", sort_key)
        return persist_result(
            skew_aware_join(doc_stats, component_stats, "root", "left").select(
                "doc_id",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                F.coalesce("size", F.lit(1)).alias("component_size"),
                (canonical_key == sort_key).alias("is_first"),
                "digest",
            )
        )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Keep the row with the smallest id in each component, with its columns unchanged.

    Repeated rows are also deduplicated. Rows without words never match, so they are all kept.
    """
    keep_col = unique_column_name("_stays", docs)
    with working_tables(docs.sparkSession) as persist_result:
        dedup_flags = persist_result(
            cluster_near_duplicates(docs, rule)
            .filter("component_size > 1")
            .groupBy("doc_id", "digest", F.col("is_first").alias(keep_col))
            .count()
            .filter(~F.col(keep_col) | (F.col("count") > 1))
            .drop("count")
        )
    join_keys = {"doc_id": F.col("doc_id"), "digest": content_digest(utf8("text"))}
    flagged = lookup(docs, broadcast_if_small(dedup_flags), join_keys)
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if not dedup_flags.filter(F.col(keep_col)).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(F.col(keep_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_col)
