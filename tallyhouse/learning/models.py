"""Model training, persistence and evaluation.

Each model is a Spark ML pipeline that computes a `prediction` column from numeric features, so
`PipelineModel.load(path).transform(df)` scores new data. All are generalised linear models, which
converge in a few passes, each summing small matrices over all training rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.ordered import running_totals
from tallyhouse.sources.csv_files import write_csv

RIDGE_PENALTY = 0.001


@dataclass(frozen=True)
class Examples:
    """Materialized training and test (`scored`) sets. Features are nullable doubles."""

    training: DataFrame
    scored: DataFrame
    features: Sequence[str]
    label: str


def _add_columns_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def _compute_training_stats(examples: Examples) -> Row:
    label = F.col(examples.label).cast("double")
    return examples.training.agg(
        F.min(label).alias("lowest"),
        F.max(label).alias("highest"),
        F.array(*map(F.avg, examples.features)).alias("means"),
        F.array(*map(F.stddev_pop, examples.features)).alias("spreads"),
    ).first()


def _fit(
    examples: Examples, family: str, target_sql: str, prediction_sql: str
) -> PipelineModel:
    """Fit a GLM pipeline to `target_sql`; `prediction_sql` maps `fitted` to `prediction`."""
    stats = _compute_training_stats(examples)
    if stats.lowest == stats.highest:
        return PipelineModel(
            [_add_columns_transformer(f"{stats.lowest or 0.0!r}D AS prediction")]
        )

    # Standardise the features and impute nulls with the mean (0 after scaling).
    scaling_exprs = [
        f"coalesce(({name} - {mean or 0.0!r}D) / {stddev or 1.0!r}D, 0) AS {name}_scaled"
        for name, mean, stddev in zip(examples.features, stats.means, stats.spreads)
    ]
    scaled_cols = [f"{name}_scaled" for name in examples.features]
    stages = [
        _add_columns_transformer(*scaling_exprs),
        VectorAssembler(inputCols=scaled_cols, outputCol="features"),
    ]
    train_df = (
        PipelineModel(stages)
        .transform(examples.training)
        .withColumn("target", F.expr(target_sql))
    )
    regression = GeneralizedLinearRegression(
        family=family,
        labelCol="target",
        predictionCol="fitted",
        regParam=RIDGE_PENALTY,
        tol=1e-3,
    )
    return PipelineModel(
        [
            *stages,
            regression.fit(train_df),
            _add_columns_transformer(f"{prediction_sql} AS prediction"),
        ]
    )


def fit_probability(examples: Examples) -> PipelineModel:
    """Fit a logistic regression on a boolean label, or a constant model if a class is absent."""
    return _fit(examples, "binomial", f"double({examples.label})", "fitted")


def fit_duration(examples: Examples) -> PipelineModel:
    """Fit a regression on log duration, which approximates the median despite a long tail."""
    return _fit(
        examples, "gaussian", f"log1p({examples.label})", "greatest(expm1(fitted), 0)"
    )


def area_under_roc(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the labelled row count, positive row count and exact ROC AUC."""
    counts_by_score = scored.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    # Mann-Whitney U statistic: a tied pair counts as half.
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_before") + F.col("negatives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return running_totals(counts_by_score, [], [score_col], ["negatives"]).agg(
        F.zeroifnull(positives + negatives).alias("scored_rows"),
        F.zeroifnull(positives).alias("positive_rows"),
        ratio(u_statistic, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )


def ranking_quality(scored: DataFrame, examples: Examples) -> DataFrame:
    return area_under_roc(scored, "prediction", examples.label)


def error_quality(scored: DataFrame, examples: Examples) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a training-median baseline."""
    label = F.col(examples.label)
    median = examples.training.agg(F.percentile_approx(label, 0.5)).scalar()
    return scored.withColumn("median", median).agg(
        F.count("*").alias("scored_rows"),
        F.avg(F.abs(F.col("prediction") - label)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("median") - label)).alias("baseline_error"),
    )


def with_prediction(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Load a saved model and add its predictions as `output_col`."""
    scored = PipelineModel.load(model_dir).transform(df)
    return scored.select(*df.columns, F.col("prediction").alias(output_col))


def score_and_save(
    model: PipelineModel,
    examples: Examples,
    evaluate_fn: Callable[[DataFrame, Examples], DataFrame],
    folder: str,
) -> DataFrame:
    """Write `<folder>/model` and `<folder>/quality`, and return the test set with predictions."""
    scored = model.transform(examples.scored)
    run_concurrently(
        scored.sparkSession,
        lambda: model.write().overwrite().save(f"{folder}/model"),
        lambda: write_csv(evaluate_fn(scored, examples), f"{folder}/quality"),
    )
    return scored
