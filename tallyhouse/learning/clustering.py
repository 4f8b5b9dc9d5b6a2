"""K-means clustering of customers by recency, frequency and monetary value (RFM).

Customers are binned into a fine grid, and Spark ML's k-means runs on the weighted cells instead of
on individual rows. One or two passes over the full dataset then move each centre to the true mean
of its cluster. All sums are exact, so the result does not depend on partitioning.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files

log = logging.getLogger(__name__)

CELLS_PER_STDDEV = 10
# Clustering has converged once at most this fraction of customers is closer to another centre.
CONVERGENCE_TOLERANCE = 0.01

# Fixed for reproducibility, because k-means samples its initial centres per partition.
_GRID_PARTITIONS = 4

Point = Sequence[float]


def _unscaled_features() -> list[Column]:
    return [F.col("recency").cast("double"), F.log("frequency"), F.log1p("monetary")]


def _exact_mean(value: Column) -> Column:
    return F.avg(value.cast("decimal(24, 12)")).cast("double")


def _squared_distance(point: Sequence[Column], centre: Point) -> Column:
    return sum(
        (value - centre_value) * (value - centre_value)
        for value, centre_value in zip(point, centre)
    )


def _nearest_centre_index(point: Sequence[Column], centres: Sequence[Point]) -> Column:
    distances = F.array(*(_squared_distance(point, centre) for centre in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class ClusteringModel:
    """Standardises features with `means` and `spreads`, then assigns rows to the nearest anchor.

    `centres` are the means of the resulting clusters, and lie very close to the `anchors`.
    """

    means: Point
    spreads: Point
    anchors: Sequence[Point] = ((0.0, 0.0, 0.0),)
    centres: Sequence[Point] = ((0.0, 0.0, 0.0),)

    def points(self, metrics: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Add the three standardised feature columns; return the DataFrame and those columns."""
        feature_stats = zip(_unscaled_features(), self.means, self.spreads)
        scaled = {
            f"axis_{i}": (value - mean) / stddev if stddev else F.lit(0.0)
            for i, (value, mean, stddev) in enumerate(feature_stats)
        }
        return metrics.withColumns(scaled), [F.col(name) for name in scaled]

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Add each customer's `cluster_id` and `distance` from the cluster centre."""
        scaled_df, point = self.points(metrics)
        cluster_id = _nearest_centre_index(point, self.anchors)
        squared_distances = F.array(
            *(_squared_distance(point, centre) for centre in self.centres)
        )
        distance = F.sqrt(F.get(squared_distances, cluster_id)).alias("distance")
        return scaled_df.select(
            *metrics.columns, cluster_id.alias("cluster_id"), distance
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusteringModel:
        return cls(
            **json.loads(files.read_text(spark, files.require_path(spark, path)))
        )


def _fit_scaler(metrics: DataFrame) -> ClusteringModel:
    """Return a single-cluster model with each feature's mean and population standard deviation."""
    moments = [
        F.struct(
            _exact_mean(value), _exact_mean(value * value), F.min(value) < F.max(value)
        )
        for value in _unscaled_features()
    ]
    stats = metrics.agg(*moments).first()
    variances = [
        max(mean_square - mean**2, 0) if varies else 0
        for mean, mean_square, varies in stats
    ]
    return ClusteringModel(
        [mean or 0.0 for mean, _, _ in stats], list(map(math.sqrt, variances))
    )


def _fit_grid_centres(
    scaled_df: DataFrame, point: Sequence[Column], k: int, seed: int
) -> list[Point]:
    cell = F.array(*(F.rint(value * CELLS_PER_STDDEV) for value in point)).alias("cell")
    cells = (
        scaled_df.groupBy(cell)
        .count()
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(F.col("cell")).alias("features"), "count")
    )
    # The default solver fails when there are fewer cells than clusters.
    k_means = KMeans(
        k=k, seed=seed, weightCol="count", maxIter=50, tol=0.05, solver="row"
    )
    model = k_means.fit(cells)
    return [(centre / CELLS_PER_STDDEV).tolist() for centre in model.clusterCenters()]


def fit_clusters(metrics: DataFrame, k: int = 5, seed: int = 0) -> ClusteringModel:
    """Fit `k` non-empty clusters to materialized metrics, or one per distinct point if fewer."""
    scaler = _fit_scaler(metrics)
    if not any(scaler.spreads):
        return scaler
    scaled_df, point = scaler.points(metrics)
    anchors = _fit_grid_centres(scaled_df, point, k, seed)
    seen_anchors = []
    while anchors not in seen_anchors:
        seen_anchors.append(anchors)
        log.info("clustering pass %d, with %d centres", len(seen_anchors), len(anchors))
        cluster_id = _nearest_centre_index(point, anchors)
        coords = F.array(*point)
        cluster_stats = sorted(
            scaled_df.groupBy(cluster_id)
            .agg(
                F.array(*map(_exact_mean, point)).alias("centre"),
                F.min(coords),
                F.max(coords),
            )
            .collect()
        )
        centres = [row.centre for row in cluster_stats]
        splittable_bounds = [
            (low, high) for _, _, low, high in cluster_stats if low != high
        ]
        if len(centres) < k and splittable_bounds:
            # Seed a new cluster with the candidate point farthest from its nearest centre.
            candidates = (
                candidate for bounds in splittable_bounds for candidate in bounds
            )
            farthest_point = max(
                candidates, key=lambda p: min(math.dist(p, c) for c in centres)
            )
            anchors = [*centres, farthest_point]
            continue
        reassignment_rate = F.avg(
            (_nearest_centre_index(point, centres) != cluster_id).cast("int")
        )
        if (
            len(centres) == len(anchors)
            and scaled_df.agg(reassignment_rate).first()[0] <= CONVERGENCE_TOLERANCE
        ):
            return replace(scaler, anchors=anchors, centres=centres)
        anchors = centres
    raise RuntimeError(
        f"the clusters stopped improving, unsettled, after {len(seen_anchors)} passes"
    )
