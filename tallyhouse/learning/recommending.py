"""Product recommendations based on the sellers a customer has bought from.

Products are ranked by popularity within each seller and across the whole catalogue; the `shelf`
column identifies the ranking. A product's score for a customer is its share of the ranking's buyers
times the customer's affinity weight (`pull`): the number of that seller's products they own or,
for the catalogue, a constant.

The top n is exact, but does not require scoring every customer-product pair. If a customer owns k
products in a ranking, their n best unowned products are within its top k + n, so the work scales
only with the purchase history. Ownership of the top-ranked products is stored in a bitmask, so
those candidates are filtered without a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.enrichment import with_person
from tallyhouse.functions.times import time_literal
from tallyhouse.model import ITEMS, CUSTOMER_UNIQUE_ID, PURCHASED_AT, TableSet
from tallyhouse.operators.joins import broadcast_if_small, skew_aware_join
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.reports import union_all
from tallyhouse.scope import Scope
from tallyhouse.sources.scratch import materialize

# Affinity weight of the catalogue ranking, as if the customer owned this many of its products.
CATALOGUE_PRIOR_WEIGHT = 3

# Nearly all candidates come from this many top ranks. Each rank takes one bit of a long.
_FRONT_PLACES = 64
_PLACES_PER_BLOCK = 4096
_OWNERSHIP_KEYS = [CUSTOMER_UNIQUE_ID, "product_id"]


def purchases(tables: TableSet, scope: Scope, cutoff: date) -> DataFrame:
    """Return each customer's distinct products. `is_past` flags those bought before the cutoff.

    `last_sale` holds the timestamp and seller of the latest purchase before the cutoff.
    """
    is_past = F.col(PURCHASED_AT) < time_literal(cutoff)
    past_sale = F.when(
        is_past & F.isnotnull("seller_id"), F.struct(PURCHASED_AT, "seller_id")
    )
    items = tables[ITEMS].dropna(subset="product_id")
    return (
        skew_aware_join(items, with_person(scope.orders(tables), tables), "order_id")
        .groupBy(*_OWNERSHIP_KEYS)
        .agg(F.bool_or(is_past).alias("is_past"), F.max(past_sale).alias("last_sale"))
    )


@dataclass(frozen=True)
class Recommender:
    """Product ownership, plus product rank and buyer share per seller (null: the catalogue)."""

    owned: DataFrame
    shelves: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> Recommender:
        """Fit on materialized `purchases`, assigning each product to its latest seller."""
        products = history.groupBy("product_id").agg(
            F.count("*").alias("buyers"),
            F.max("last_sale")["seller_id"].alias("seller_id"),
        )
        ranking_key = F.explode(
            F.array_distinct(F.array("seller_id", F.lit(None)))
        ).alias("shelf")
        entries = products.select(
            ranking_key, "product_id", "buyers", F.lit(1).alias("products")
        )
        sort_keys = [F.desc("buyers"), "product_id"]
        rankings = running_totals(
            entries, ["shelf"], sort_keys, ["products", "buyers"]
        ).select(
            "shelf",
            "product_id",
            (F.col("products_before") + 1).alias("place"),
            (F.col("buyers") / F.col("buyers_total")).alias("share"),
        )
        return cls(history.select(_OWNERSHIP_KEYS), materialize(rankings))

    def best_sellers_for(self, customers: DataFrame) -> Recommender:
        """Return a popularity baseline for `customers` that uses only the catalogue ranking."""
        owned = skew_aware_join(self.owned, customers, CUSTOMER_UNIQUE_ID, "left_semi")
        return Recommender(owned, self.shelves.filter(F.isnull("shelf")))

    def _visits(self, count: int) -> DataFrame:
        """Return one row per customer and ranking in which they own a product.

        Rows hold the affinity weight (`pull`), search `depth` and owned top-rank bitmask (`taken`).
        """
        rank, n_owned = F.col("place"), F.count("*")
        bit = F.when(
            rank <= _FRONT_PLACES, F.expr("shiftleft(1L, int(place) - 1)")
        ).otherwise(0)
        return (
            skew_aware_join(self.owned, self.shelves, "product_id")
            .groupBy(CUSTOMER_UNIQUE_ID, "shelf")
            .agg(
                F.when(F.isnull("shelf"), CATALOGUE_PRIOR_WEIGHT)
                .otherwise(n_owned)
                .alias("pull"),
                (n_owned + count).alias("depth"),
                F.bit_or(bit).alias("taken"),
            )
        )

    def _front_offers(self, affinities: DataFrame, count: int) -> DataFrame:
        """Return the best candidates from the top ranks. Every task gets the catalogue's list."""
        top_products = (
            self.shelves.filter(F.col("place") <= _FRONT_PLACES)
            .groupBy("shelf")
            .agg(F.sort_array(F.collect_list(F.struct("place", "product_id", "share"))))
            .toDF("shelf", "front")
        )
        is_catalogue = F.isnull("shelf")
        best_sellers = top_products.filter(is_catalogue).select("front").scalar()
        catalogue_df = affinities.filter(is_catalogue).withColumn("front", best_sellers)
        seller_df = skew_aware_join(affinities, top_products, "shelf")
        within_depth = F.slice(
            "front", 1, F.least("depth", F.lit(_FRONT_PLACES)).cast("int")
        )
        unowned = F.filter(within_depth, lambda _, i: F.getbit("taken", i) == 0)
        candidates = F.inline(F.slice(unowned, 1, count))
        return union_all([catalogue_df, seller_df]).select(
            CUSTOMER_UNIQUE_ID, "pull", candidates
        )

    def _other_offers(self, affinities: DataFrame) -> DataFrame:
        """Return lower-ranked candidates, built in blocks to spread heavy buyers across tasks."""
        rank, depth = F.col("place"), F.col("depth")
        block_starts = F.sequence(
            F.lit(_FRONT_PLACES + 1), depth, F.lit(_PLACES_PER_BLOCK)
        )
        block_end = F.least(rank + _PLACES_PER_BLOCK - 1, depth)
        deep_searches = affinities.filter(depth > _FRONT_PLACES)
        ranks_df = (
            deep_searches.withColumn("place", F.explode(block_starts))
            .repartition(CUSTOMER_UNIQUE_ID, "shelf", "place")
            .withColumn("place", F.explode(F.sequence(rank, block_end)))
        )
        candidates = skew_aware_join(
            ranks_df, self.shelves, ["shelf", "place"], match_nulls=True
        )
        customers = broadcast_if_small(deep_searches.select(CUSTOMER_UNIQUE_ID))
        owned = skew_aware_join(self.owned, customers, CUSTOMER_UNIQUE_ID, "left_semi")
        return skew_aware_join(candidates, owned, _OWNERSHIP_KEYS, "left_anti")

    def recommend(self, count: int) -> DataFrame:
        """Return each customer's top `count` unowned products, or all of them if fewer exist."""
        score = (F.col("pull") * F.col("share")).alias("score")
        affinities = materialize(self._visits(count))
        candidate_dfs = self._front_offers(affinities, count), self._other_offers(
            affinities
        )
        rank_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(
            F.desc("score"), "product_id"
        )
        position = F.row_number().over(rank_window).alias("position")
        return (
            union_all(df.select(*_OWNERSHIP_KEYS, score) for df in candidate_dfs)
            # A product appears at most twice: in its seller's ranking and in the catalogue's.
            .select("*", position)
            .filter(F.col("position") <= 2 * count)
            .groupBy(*_OWNERSHIP_KEYS)
            .agg(F.max("score").alias("score"))
            .select(CUSTOMER_UNIQUE_ID, position, "product_id", "score")
            .filter(F.col("position") <= count)
        )


def evaluate_hit_rate(
    recommended: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row counting the `holdout` customers who bought a product from each list."""
    lists = {"hits": recommended, "baseline_hits": baseline, "test_people": holdout}
    labelled = union_all(
        lists[name].select(*_OWNERSHIP_KEYS, F.lit(name).alias("list"))
        for name in lists
    )
    hits = (
        labelled.join(holdout, _OWNERSHIP_KEYS, "left_semi")
        .select(CUSTOMER_UNIQUE_ID, "list")
        .distinct()
    )
    return hits.agg(*(F.count_if(F.col("list") == name).alias(name) for name in lists))
