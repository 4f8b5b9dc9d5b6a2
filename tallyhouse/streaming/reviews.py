"""Views of the review stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.cleaning.rules import (
    repair_orders,
    review_dedup_key,
    standardise,
    rejection_reason,
)
from tallyhouse.functions.numbers import rounded_percent
from tallyhouse.functions.orders import is_late, is_low_score
from tallyhouse.functions.times import month_start
from tallyhouse.model import (
    BIGINT,
    BOOLEAN,
    DELIVERED_AT,
    INTEGER,
    REVIEWS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tallyhouse.operators.screening import (
    REJECT_REASON,
    filter_accepted,
    filter_rejected,
)
from tallyhouse.sources.files import overwrite_writer
from tallyhouse.streaming.view import KeyedView, StreamView

MATCH_DAYS = 14
# Reviews are salted to spread an order's join state; its delivery is replicated to every salt.
REVIEW_SALTS = 8

_ANSWERED = "review_answer_timestamp"


def _validate_reviews(raw_reviews_df: DataFrame) -> DataFrame:
    return standardise(REVIEWS, raw_reviews_df).withColumn(
        REJECT_REASON, rejection_reason(REVIEWS)
    )


def _deduplicate_reviews(validated_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each accepted review, without storing long comments in state."""
    keyed_df = filter_accepted(validated_df).withColumn(
        "identity", F.struct(*review_dedup_key())
    )
    return keyed_df.dropDuplicates(["identity"]).drop("identity")


class ReviewScores(KeyedView):
    """Monthly score distribution. Writes each batch's reviews to `accepted/` or `quarantine/`."""

    key = {"review_month": TIMESTAMP, "review_score": INTEGER}
    values = {"review_count": BIGINT}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = _validate_reviews(stream_df)
        return _deduplicate_reviews(validated_df).unionByName(
            filter_rejected(validated_df), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_path = f"{self.folder}/accepted/batch={batch_id}"
        batch_df.persist()
        try:
            overwrite_writer(filter_accepted(batch_df)).parquet(accepted_path)
            overwrite_writer(filter_rejected(batch_df)).parquet(
                f"{self.folder}/quarantine/batch={batch_id}"
            )
        finally:
            batch_df.unpersist()
        counts_df = (
            self.spark.read.schema(REVIEWS.schema)
            .parquet(accepted_path)
            .groupBy(
                month_start("review_creation_date").alias("review_month"),
                "review_score",
            )
            .agg(F.count("*").alias("review_count"))
        )
        self.table.accumulate(batch_id, counts_df)

    def read(self) -> DataFrame:
        review_count = F.col("review_count")
        monthly_total = F.sum(review_count).over(Window.partitionBy("review_month"))
        return self.table.read().withColumn(
            "pct_of_month", rounded_percent(review_count, monthly_total)
        )


class DeliveryReviews(StreamView):
    """Deliveries joined to reviews answered within 14 days, flagging low scores on late orders."""

    schema = build_schema(
        {
            "update_id": BIGINT,
            "order_id": TEXT,
            DELIVERED_AT: TIMESTAMP,
            "review_id": TEXT,
            "review_score": INTEGER,
            _ANSWERED: TIMESTAMP,
            "is_alert": BOOLEAN,
        }
    )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream-stream join's writer. Expects order updates first, then raw reviews."""
        updates_df, raw_reviews_df = streams

        def time_bucket(timestamp_col: str) -> Column:
            return F.floor(F.unix_date(F.to_date(timestamp_col)) / MATCH_DAYS)

        # A matching review falls in the delivery's time bucket or the next. Adding the bucket to
        # the join key splits a hot key's state by time and avoids comparing rows far apart in time.
        candidate_buckets = F.explode(
            F.array(time_bucket(DELIVERED_AT), time_bucket(DELIVERED_AT) + 1)
        )
        deliveries_df = (
            repair_orders(updates_df)
            .filter((F.col("order_status") == "delivered") & F.isnotnull(DELIVERED_AT))
            .select("update_id", "order_id", DELIVERED_AT, is_late().alias("is_late"))
            .dropDuplicates(["update_id"])
            .withColumn("fortnight", candidate_buckets)
            .withColumn("salt", F.explode(F.lit(list(range(REVIEW_SALTS)))))
        )
        salt = F.pmod(F.hash(*REVIEWS.columns), F.lit(REVIEW_SALTS)).alias("salt")
        reviews_df = (
            _deduplicate_reviews(
                _validate_reviews(raw_reviews_df).dropna(subset=_ANSWERED)
            )
            .select("order_id", "review_id", "review_score", _ANSWERED, salt)
            .withColumn("fortnight", time_bucket(_ANSWERED))
        )
        window_end = F.col(DELIVERED_AT) + F.make_dt_interval(F.lit(MATCH_DAYS))
        is_alert = F.col("is_late").eqNullSafe(True) & is_low_score("review_score")
        matches_df = (
            deliveries_df.join(reviews_df, ["order_id", "fortnight", "salt"])
            .filter(F.col(_ANSWERED).between(F.col(DELIVERED_AT), window_end))
            .withColumn("is_alert", is_alert)
            .select(self.schema.names)
        )
        # The file sink logs each batch's files, so a replayed batch is not appended twice.
        return matches_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/matches")
