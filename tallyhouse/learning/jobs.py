"""ML jobs. Models and quality reports are written to `output_dir` or a new shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.changes.feed import latest_updates
from tallyhouse.concurrency import run_concurrently
from tallyhouse.customers import rfm
from tallyhouse.functions.orders import is_late, delivery_seconds
from tallyhouse.functions.times import SECONDS_PER_DAY
from tallyhouse.learning import features, models
from tallyhouse.learning.clustering import fit_clusters
from tallyhouse.learning.recommending import Recommender, evaluate_hit_rate, purchases
from tallyhouse.model import CUSTOMERS, ITEMS, ORDERS, CUSTOMER_UNIQUE_ID
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.files import overwrite_writer
from tallyhouse.sources.raw import read_updates
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.tables import open_tables

# Models train on data available before this date, four months before the reporting period ends.
CUTOFF = date(2018, 5, 1)


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or new_scratch_path(spark, 'learning')}/{name}"


def _fit_and_predict_probabilities(
    dataset: models.Examples, folder: str, key_col: str, output_col: str
) -> DataFrame:
    model = models.fit_probability(dataset)
    scored = models.score_and_save(model, dataset, models.ranking_quality, folder)
    return scored.select(key_col, dataset.label, F.col("prediction").alias(output_col))


def _load_order_features(
    spark: SparkSession, data_dir: str, scope: Scope, cutoff: date
) -> features.OrderFeatures:
    return features.build_order_features(
        open_tables(spark, data_dir, in_place=[ITEMS]), scope, cutoff
    )


def _train_late_delivery_model(
    orders: features.OrderFeatures, folder: str
) -> DataFrame:
    dataset = features.build_delivery_dataset(orders, "is_late", is_late())
    return _fit_and_predict_probabilities(
        dataset, folder, "order_id", "late_probability"
    )


def _train_delivery_days_model(
    orders: features.OrderFeatures, folder: str
) -> DataFrame:
    dataset = features.build_delivery_dataset(
        orders, "actual_days", delivery_seconds() / SECONDS_PER_DAY
    )
    model = models.fit_duration(dataset)
    scored = models.score_and_save(model, dataset, models.error_quality, folder)
    return scored.select(
        "order_id", "actual_days", F.col("prediction").alias("predicted_days")
    )


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each order's probability of late delivery from purchase-time features."""
    orders = _load_order_features(spark, data_dir, scope, cutoff)
    return _train_late_delivery_model(
        orders, _resolve_output_path(spark, output_dir, "late_delivery")
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each order's delivery time in days from purchase-time features."""
    orders = _load_order_features(spark, data_dir, scope, cutoff)
    return _train_delivery_days_model(
        orders, _resolve_output_path(spark, output_dir, "delivery_days")
    )


def score_open_orders(
    spark: SparkSession,
    data_dir: str,
    late_model_dir: str | None = None,
    days_model_dir: str | None = None,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Score open orders with the saved late-delivery and delivery-time models.

    `scope` and `cutoff` must match those used in training. If a model's directory is omitted, it is
    trained and saved first. Outcomes already in the change feed are used only for evaluation.
    """
    folder = output_dir or new_scratch_path(spark, "learning")
    order_features = _load_order_features(spark, data_dir, scope, cutoff)

    def train_and_save(train_fn: Callable[..., DataFrame], name: str) -> str:
        train_fn(order_features, f"{folder}/{name}")
        return f"{folder}/{name}/model"

    late_model_path, days_model_path = run_concurrently(
        spark,
        lambda: late_model_dir
        or train_and_save(_train_late_delivery_model, "late_delivery"),
        lambda: days_model_dir
        or train_and_save(_train_delivery_days_model, "delivery_days"),
    )
    orders = features.open_order_features(order_features)
    orders = models.with_prediction(orders, late_model_path, "late_probability")
    orders = models.with_prediction(orders, days_model_path, "predicted_days")
    outcomes = latest_updates(read_updates(spark, data_dir)).select(
        "order_id",
        is_late().alias("is_late"),
        (delivery_seconds() / SECONDS_PER_DAY).alias("actual_days"),
    )
    predictions = orders.select("order_id", "late_probability", "predicted_days")
    scored = materialize(predictions.join(outcomes, "order_id", "left"))

    mae = scored.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days")))
    ).scalar()
    metrics = models.area_under_roc(scored, "late_probability", "is_late")
    write_csv(
        metrics.withColumn("mean_absolute_error", mae), f"{folder}/open_orders/quality"
    )
    return scored


def predict_low_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each delivered order's probability of a low review score, for proactive support."""
    dataset = features.build_review_dataset(open_tables(spark, data_dir), scope, cutoff)
    folder = _resolve_output_path(spark, output_dir, "low_review")
    return _fit_and_predict_probabilities(
        dataset, folder, "order_id", "low_probability"
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each customer's probability of buying again in the four months from the cutoff."""
    dataset = features.build_repeat_purchase_dataset(
        open_tables(spark, data_dir), scope, cutoff
    )
    folder = _resolve_output_path(spark, output_dir, "repeat_purchase")
    return _fit_and_predict_probabilities(
        dataset, folder, CUSTOMER_UNIQUE_ID, "repeat_probability"
    )


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    seed: int = 0,
) -> DataFrame:
    """Fit five clusters and return each customer's cluster alongside their rule-based segment."""
    metrics = rfm.rfm_metrics(rfm.order_values(open_tables(spark, data_dir), scope))
    model, segments = run_concurrently(
        spark,
        lambda: fit_clusters(metrics, seed=seed),
        lambda: rfm.with_segments(metrics),
    )
    model.save(spark, _resolve_output_path(spark, output_dir, "clusters.json"))
    return model.assign(segments).select(
        CUSTOMER_UNIQUE_ID, "segment", "cluster_id", "distance"
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    cutoff: date = CUTOFF,
    top: int = 5,
) -> DataFrame:
    """Recommend new products to each customer and compare the hit rate to a best-seller baseline."""
    folder = _resolve_output_path(spark, output_dir, "recommendations")
    tables = open_tables(spark, data_dir, in_place=[ORDERS, CUSTOMERS, ITEMS])
    purchases_df = materialize(purchases(tables, scope, cutoff))
    recommender = Recommender.fit(purchases_df.filter("is_past"))
    recommendations = recommender.recommend(top)
    overwrite_writer(recommendations).parquet(f"{folder}/lists")
    recommendations = spark.read.schema(recommendations.schema).parquet(
        f"{folder}/lists"
    )

    customers = recommender.owned.select(CUSTOMER_UNIQUE_ID).distinct()
    test_df = materialize(
        skew_aware_join(
            purchases_df.filter("NOT is_past"),
            customers,
            CUSTOMER_UNIQUE_ID,
            "left_semi",
        )
    )
    baseline = recommender.best_sellers_for(
        test_df.select(CUSTOMER_UNIQUE_ID).distinct()
    ).recommend(top)
    write_csv(
        evaluate_hit_rate(recommendations, baseline, test_df), f"{folder}/quality"
    )
    return recommendations
