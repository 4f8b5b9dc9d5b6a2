"""Tests for the ML models, using holdout months and brute-force reference results."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyhouse import Scope, model
from tallyhouse.concurrency import map_concurrently
from tallyhouse.definitions import sql_definition
from tallyhouse.learning import jobs, models, recommending
from tallyhouse.learning.clustering import fit_clusters
from tallyhouse.model import CUSTOMER_UNIQUE_ID
from tallyhouse.sources.scratch import materialize
from tests.support import (
    SCHEMAS,
    assert_rows_equal,
    read_csv_rows,
    expected_rows,
    collect_rows,
    run_sql,
)

# Maps each prediction job to the query for its holdout rows and their true labels.
HOLDOUT_OUTPUTS = {
    jobs.predict_late_delivery: "held_out_lateness",
    jobs.predict_delivery_days: "held_out_waits",
    jobs.predict_low_review: "held_out_reviews",
    jobs.predict_repeat_purchase: "held_out_returns",
}


def copy_data_with_order_changes(data_dir, order_ids, changes, output_dir):
    """Copy the dataset, applying `changes` ({table: {column: SQL value}}) to the given orders."""
    order_filter = f"order_id IN {tuple(order_ids)}"
    for name in SCHEMAS:
        columns = {column: column for column in SCHEMAS[name].names}
        columns |= {
            c: f"if({order_filter}, {new}, {c})"
            for c, new in changes.get(name, {}).items()
        }
        select_list = ", ".join(
            f"{value} AS {column}" for column, value in columns.items()
        )
        run_sql(data_dir, f"SELECT {select_list} FROM {name}").write_parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {job: tmp_path_factory.mktemp(job.__name__) for job in HOLDOUT_OUTPUTS}


@pytest.fixture(scope="module")
def predictions(spark, sample, folders):
    """Return the scored rows and reported evaluation metrics for each prediction job."""

    def run_job(job):
        rows = collect_rows(job(spark, sample, str(folders[job])))
        (report,) = read_csv_rows(next(folders[job].glob("*/quality")))
        return rows, {name: float(value) for name, value in report.items()}

    return dict(zip(HOLDOUT_OUTPUTS, map_concurrently(spark, run_job, HOLDOUT_OUTPUTS)))


@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        (jobs.predict_late_delivery, 0.65),
        (jobs.predict_low_review, 0.62),
        (jobs.predict_repeat_purchase, 0.72),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(predictions, sample, job, least_area):
    rows, report = predictions[job]
    assert_rows_equal(
        [row[:2] for row in rows], expected_rows(sample, HOLDOUT_OUTPUTS[job])
    )

    positives, negatives = (
        [p for _, label, p in rows if label is target] for target in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert auc >= least_area
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_delivery_days_mae_beats_median_baseline(predictions, sample):
    job = jobs.predict_delivery_days
    rows, report = predictions[job]
    assert_rows_equal(
        [row[:2] for row in rows], expected_rows(sample, HOLDOUT_OUTPUTS[job])
    )

    ((median,),) = expected_rows(sample, "training_median_wait")
    mae = statistics.mean(abs(actual - predicted) for _, actual, predicted in rows)
    baseline_mae = statistics.mean(abs(actual - median) for _, actual, _ in rows)
    assert mae <= 0.9 * baseline_mae
    assert report["mean_absolute_error"] == pytest.approx(mae)
    assert report["baseline_error"] == pytest.approx(baseline_mae, rel=0.01)


_FUTURE_TIMESTAMP = "'2019-06-01 00:00:00'"
DELIVERY_OVERRIDES = {
    "raw_orders": dict.fromkeys(model.ORDERS.time_columns[1:4], _FUTURE_TIMESTAMP),
    "raw_order_items": {"shipping_limit_date": _FUTURE_TIMESTAMP},
}
REVIEW_OVERRIDES = {
    "raw_order_reviews": {
        "review_score": "1",
        "review_answer_timestamp": _FUTURE_TIMESTAMP,
    }
}


@pytest.mark.parametrize(
    ("changes", "unaffected"),
    [
        (DELIVERY_OVERRIDES, [jobs.predict_late_delivery, jobs.predict_delivery_days]),
        (REVIEW_OVERRIDES, [jobs.predict_low_review]),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, predictions, sample, tmp_path, changes, unaffected
):
    holdout_ids = {
        key
        for job in unaffected
        for key, _ in expected_rows(sample, HOLDOUT_OUTPUTS[job])
    }
    data_dir = copy_data_with_order_changes(sample, holdout_ids, changes, tmp_path)

    reruns = map_concurrently(
        spark, lambda job: collect_rows(job(spark, data_dir)), unaffected
    )

    for job, rerun in zip(unaffected, reruns):
        rescored = {key: prediction for key, _, prediction in rerun}
        assert all(
            rescored[key] == pytest.approx(original)
            for key, _, original in predictions[job][0]
        )


def test_repeat_purchase_probabilities_do_not_depend_on_orders_after_cutoff(
    spark, predictions, sample
):
    history_only_df = jobs.predict_repeat_purchase(
        spark, sample, scope=Scope(end=jobs.CUTOFF)
    )
    rows, _ = predictions[jobs.predict_repeat_purchase]
    probabilities = {
        customer: prob for customer, _, prob in collect_rows(history_only_df)
    }
    assert probabilities == pytest.approx(
        {customer: prob for customer, _, prob in rows}
    )


@pytest.mark.parametrize("data", ["messy", "empty"])
def test_scores_every_row_despite_missing_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    results = map_concurrently(
        spark, lambda job: collect_rows(job(spark, data_dir)), HOLDOUT_OUTPUTS
    )
    for job, rows in zip(HOLDOUT_OUTPUTS, results):
        assert_rows_equal(
            [row[:2] for row in rows], expected_rows(data_dir, HOLDOUT_OUTPUTS[job])
        )
        upper_bound = 365 if job is jobs.predict_delivery_days else 1
        assert all(0 <= prediction <= upper_bound for _, _, prediction in rows)


def test_saved_model_scores_new_rows(spark, tmp_path):
    schema = "size double, blank double, label boolean"
    train_rows = [(float(size), None, size + size % 7 > 25) for size in range(50)]
    train_df = spark.createDataFrame(train_rows, schema).coalesce(1)
    dataset = models.Examples(train_df, train_df, ["size", "blank"], "label")
    model = models.fit_probability(dataset)
    models.score_and_save(model, dataset, models.ranking_quality, str(tmp_path))

    new_df = spark.createDataFrame(
        [(-1e9, 1.0, None), (None, None, None), (45.0, None, None)], schema
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        new_df.drop("label")
    )
    small_prob, null_prob, large_prob = (row.prediction for row in scored_df.collect())
    assert 0 <= small_prob < 0.1 < null_prob < 0.9 < large_prob <= 1


def test_open_order_scores_match_holdout_scores(
    spark, folders, predictions, sample, tmp_path
):
    job = jobs.predict_late_delivery
    holdout_scores = {order_id: prob for order_id, _, prob in predictions[job][0]}
    reopen_changes = {
        "raw_orders": {"order_status": "'shipped'", model.DELIVERED_AT: "NULL"}
    }
    data_dir = copy_data_with_order_changes(
        sample, holdout_scores, reopen_changes, tmp_path
    )

    late_model_path = folders[job] / "late_delivery/model"
    days_model_path = folders[jobs.predict_delivery_days] / "delivery_days/model"
    scored_df = jobs.score_open_orders(
        spark, data_dir, str(late_model_path), str(days_model_path), str(tmp_path)
    )

    outcomes_sql = f"""
        SELECT order_id, now.{model.DELIVERED_AT} > now.{model.ESTIMATED_DELIVERY_AT},
               epoch(now.{model.DELIVERED_AT} - now.{model.PURCHASED_AT}) / 86400
        FROM ({sql_definition("clean_orders")}) AS open
        JOIN ({sql_definition("upsert_orders")}) AS now USING (order_id)
        WHERE open.{model.DELIVERED_AT} IS NULL
          AND open.order_status NOT IN ('delivered', 'canceled', 'unavailable')"""
    expected = run_sql(data_dir, outcomes_sql).fetchall()
    assert_rows_equal(
        collect_rows(scored_df, "order_id", "is_late", "actual_days"), expected
    )
    assert all(days >= 0 for (days,) in collect_rows(scored_df, "predicted_days"))
    assert (
        float(read_csv_rows(tmp_path / "open_orders/quality")[0]["mean_absolute_error"])
        > 0
    )
    open_scores = dict(collect_rows(scored_df, "order_id", "late_probability"))
    assert {
        order_id: open_scores[order_id] for order_id in holdout_scores
    } == pytest.approx(holdout_scores)
    assert all(0 <= prob <= 1 for prob in open_scores.values())


def test_auc_is_exact_for_tiny_probabilities_and_ties(scattered):
    scores = [(1e-9, False), (2e-9, False), (2e-9, True), (3e-9, True), (4e-9, None)]
    scored_df = scattered.createDataFrame(scores, "risk double, label boolean")
    assert collect_rows(models.area_under_roc(scored_df, "risk", "label")) == [
        (4, 2, 3.5 / 4)
    ]


def test_single_class_training_data_gives_constant_prediction(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True)], "size double, label boolean")
    model = models.fit_probability(models.Examples(df, df, ["size"], "label"))
    assert collect_rows(model.transform(df), "prediction") == [(1.0,), (1.0,)]


class TestClusters:

    @pytest.mark.parametrize(
        ("amounts", "clusters"),
        [
            ([5.0] * 4, 1),
            ([1.0, 1.0, 9.0, 80.0], 3),
            ([0.0, *np.arange(900, 900.065, 0.01)], 5),
        ],
    )
    def test_no_empty_clusters_with_few_or_near_identical_points(
        self, spark, amounts, clusters
    ):
        rows = [(3, 1, float(amount)) for amount in amounts]
        metrics_df = spark.createDataFrame(
            rows, "recency int, frequency bigint, monetary double"
        )
        metrics_df = materialize(metrics_df)
        assignments = collect_rows(
            fit_clusters(metrics_df).assign(metrics_df), "monetary", "cluster_id"
        )
        assert {cluster for _, cluster in assignments} == set(range(clusters))
        assert len(set(assignments)) == len(set(amounts))


class TestRecommendations:
    def test_top_k_matches_brute_force(self, scattered, monkeypatch):
        monkeypatch.setattr(recommending, "_PLACES_PER_BLOCK", 4)
        monkeypatch.setattr(recommending, "_FRONT_PLACES", 8)
        rng = np.random.default_rng(9)
        products = [f"p{number:02}" for number in range(40)]
        sellers = {
            name: [None, "s1", "s2", "s2", "s3"][n % 5]
            for n, name in enumerate(products)
        }
        purchases = {
            f"u{n}": set(rng.choice(products, n % 6 + 1).tolist()) for n in range(60)
        }
        purchases |= {"reseller": set(products[3:]), "collector": set(products)}
        buyer_counts = Counter(
            product for basket in purchases.values() for product in basket
        )

        def score(basket, product):
            seller_products = [
                other for other in products if sellers[other] == sellers[product]
            ]
            affinity = (
                len(basket.intersection(seller_products)) if sellers[product] else 0
            )
            seller_score = affinity * (
                buyer_counts[product]
                / sum(buyer_counts[other] for other in seller_products)
            )
            return max(
                seller_score,
                recommending.CATALOGUE_PRIOR_WEIGHT
                * (buyer_counts[product] / buyer_counts.total()),
            )

        expected = []
        for customer, basket in purchases.items():
            top_k = sorted(
                (-score(basket, name), name) for name in set(products) - basket
            )[:5]
            expected += [
                (customer, rank, name, -value)
                for rank, (value, name) in enumerate(top_k, start=1)
            ]

        history_df = scattered.createDataFrame(
            [
                (customer, name, (sellers[name],))
                for customer in purchases
                for name in purchases[customer]
            ],
            f"{CUSTOMER_UNIQUE_ID} string, product_id string, last_sale struct<seller_id: string>",
        )
        assert_rows_equal(
            collect_rows(recommending.Recommender.fit(history_df).recommend(5)),
            expected,
        )

    def test_beats_popularity_baseline_on_holdout(self, spark, sample, tmp_path):
        history = defaultdict(set)
        holdout = defaultdict(set)
        recommendations = defaultdict(set)
        for is_past, customer, product in expected_rows(sample, "products_bought"):
            (history if is_past else holdout)[customer].add(product)
        for customer, _, product, _ in collect_rows(
            jobs.recommend_products(spark, sample, str(tmp_path))
        ):
            recommendations[customer].add(product)
        buyer_counts = Counter(
            product for basket in history.values() for product in basket
        )
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )

        assert recommendations.keys() == history.keys()
        counts = Counter()
        for customer, basket in history.items():
            assert len((recommendations[customer] & buyer_counts.keys()) - basket) == 5
            baseline = [product for product in best_sellers if product not in basket][
                :5
            ]
            counts["hits"] += bool(holdout[customer] & recommendations[customer])
            counts["baseline_hits"] += bool(holdout[customer].intersection(baseline))
            counts["test_people"] += bool(holdout[customer] - basket)
        assert counts["hits"] > counts["baseline_hits"]
        (report,) = read_csv_rows(tmp_path / "recommendations/quality")
        assert {name: int(count) for name, count in report.items()} == counts


@pytest.mark.parametrize("job", [jobs.cluster_customers, jobs.recommend_products])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
