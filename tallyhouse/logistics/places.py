"""Customer and seller geolocation, and shipping distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.enrichment import with_customer
from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.orders import is_late, delivery_seconds
from tallyhouse.functions.times import SECONDS_PER_DAY
from tallyhouse.model import GEOLOCATION, ITEMS, SELLERS, TableSet
from tallyhouse.operators.joins import broadcast_if_small, skew_aware_join
from tallyhouse.operators.ordered import exact_medians
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.scratch import materialize


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the median coordinates of each zip prefix's distinct points (robust to outliers)."""
    points = (
        geolocation.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
        .toDF("zip_code_prefix", "lat", "lng")
        .filter(F.col("zip_code_prefix").isNotNull())
        .filter(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
        .distinct()
    )
    medians = exact_medians(points, ["zip_code_prefix"], ["lat", "lng"])
    return medians.withColumnRenamed("row_count", "point_count")


def _with_coordinates(df: DataFrame, locations: DataFrame, entity: str) -> DataFrame:
    columns = [
        F.col(name).alias(f"{entity}_{name}")
        for name in ("zip_code_prefix", "lat", "lng")
    ]
    return skew_aware_join(
        df, locations.select(*columns), f"{entity}_zip_code_prefix", "left"
    )


def build_shipments(tables: TableSet, orders: DataFrame) -> DataFrame:
    """Join orders to their items and sellers, and add `distance_km`.

    `orders` must already include the customer columns. The distance is null if the seller, the
    customer or the coordinates of either are missing.
    """
    locations = materialize(zip_locations(tables[GEOLOCATION]))
    sellers = broadcast_if_small(
        materialize(_with_coordinates(tables[SELLERS], locations, "seller"))
    )
    items = skew_aware_join(tables[ITEMS], sellers, "seller_id", "left")
    coordinates = map(
        F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )
    shipments = skew_aware_join(
        items, _with_coordinates(orders, locations, "customer"), "order_id"
    )
    return shipments.withColumn("distance_km", great_circle_km(*coordinates))


def delivery_by_distance(
    tables: TableSet, scope: Scope = REPORTING_PERIOD, band_km: int = 250
) -> DataFrame:
    """Compute item and late item counts, average freight and delivery time per distance band."""
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    return (
        build_shipments(tables, with_customer(scope.orders(tables), tables, "left"))
        .groupBy(band.alias("band_km"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(is_late()).alias("late_items"),
            ratio(F.sum("freight_value"), F.count("freight_value")).alias(
                "avg_freight"
            ),
            (F.avg(delivery_seconds()) / SECONDS_PER_DAY).alias("avg_delivery_days"),
        )
    )
