"""Identity resolution: group the unique customer IDs that belong to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import CUSTOMER_UNIQUE_ID
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import skew_aware_join


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Map each unique customer ID to its group's canonical (smallest) ID and size.

    Two IDs are linked when they share a `customer_id`, and links are transitive. Edges connect a
    record's IDs only to its smallest ID, and unlinked IDs skip the connected components search.
    """
    id_pairs = raw_customers.select("customer_id", CUSTOMER_UNIQUE_ID).dropna(
        subset=CUSTOMER_UNIQUE_ID
    )
    conflicting_records = (
        id_pairs.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.min(CUSTOMER_UNIQUE_ID).alias("smallest"),
            F.max(CUSTOMER_UNIQUE_ID).alias("largest"),
        )
        .filter(F.col("smallest") != F.col("largest"))
    )
    edges = skew_aware_join(id_pairs, conflicting_records, "customer_id").select(
        CUSTOMER_UNIQUE_ID, "smallest"
    )
    components = find_connected_components(edges).toDF(
        CUSTOMER_UNIQUE_ID, "canonical_id"
    )

    group_sizes = components.groupBy("canonical_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = skew_aware_join(components, group_sizes, "canonical_id").unionByName(
        group_sizes.withColumn(CUSTOMER_UNIQUE_ID, F.col("canonical_id"))
    )
    return (
        id_pairs.select(CUSTOMER_UNIQUE_ID)
        .distinct()
        .join(members, CUSTOMER_UNIQUE_ID, "left")
        .select(
            CUSTOMER_UNIQUE_ID,
            F.coalesce("canonical_id", CUSTOMER_UNIQUE_ID).alias("canonical_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
