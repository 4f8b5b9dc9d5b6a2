"""Find member pairs that co-occur in at least two baskets, without a full self-join.

Uses prefix filtering from set-similarity joins, with an overlap threshold of two. Baskets are
ordered by size, and each member's prefix is all of its baskets except the largest. Two members
that share k baskets still share at least k - 1 in their prefixes, so no qualifying pair is lost,
and one lookup checks the excluded basket. Within a basket, pairs are thus generated only among
members that also occur in a larger one: a single huge basket yields no candidate pairs, and
neither does a member that occurs only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize

# Filtered baskets are self-joined in tiles of about this many members, each with its own join key.
TILE_SIZE = 256


def count_cooccurring_pairs(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count co-occurring pairs in materialized, distinct, non-null (basket, member) rows.

    Returns `member_a` < `member_b`, the number of `shared` baskets (at least two), and each
    member's total basket count, `baskets_a` and `baskets_b`.
    """
    basket_sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    members = (
        skew_aware_join(memberships, basket_sizes, "basket")
        .groupBy("member")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("largest"),
        )
        .filter(F.col("baskets") > 1)
    )
    prefixes = skew_aware_join(memberships, members, "member").filter(
        "basket != largest.basket"
    )

    # Only the smaller of the two excluded baskets can contain both members.
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")
    lookup_keys = [
        F.least("largest_a", "largest_b")["basket"].alias("basket"),
        F.when(a_is_smaller, F.col("member_b"))
        .otherwise(F.col("member_a"))
        .alias("member"),
    ]
    candidates = (
        _generate_pairs(materialize(prefixes), tile_size)
        .groupBy("member_a", "member_b", "baskets_a", "baskets_b", *lookup_keys)
        .agg(F.count("*").alias("meetings"))
    )
    membership_flags = memberships.withColumn("present", F.lit(1))
    shared_count = F.col("meetings") + F.zeroifnull("present")
    return (
        skew_aware_join(candidates, membership_flags, ["basket", "member"], "left")
        .select(
            "member_a",
            "member_b",
            shared_count.alias("shared"),
            "baskets_a",
            "baskets_b",
        )
        .filter(F.col("shared") > 1)
    )


def _generate_pairs(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per co-occurrence of two members in a prefix-filtered basket."""
    tile_counts = (
        prefixes.groupBy("basket")
        .count()
        .filter(F.col("count") > 1)
        .select("basket", F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    tiled = skew_aware_join(prefixes, tile_counts, "basket")

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        columns = [
            F.col(name).alias(name + suffix)
            for name in ("member", "baskets", "largest")
        ]
        return tiled.select("basket", tile.alias("tile"), *columns)

    replicated = build_join_side(
        "_a", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    salted = build_join_side("_b", F.pmod(F.xxhash64("member"), F.col("tiles")))
    return skew_aware_join(replicated, salted, ["basket", "tile"]).filter(
        "member_a < member_b"
    )
