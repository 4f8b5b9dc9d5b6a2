"""Jobs that run the corpus operators with production settings on full tables in a data directory.

When an operator produces texts, spans or files, its job reports their sizes and digests so that
two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import kneser_ney, mixing, quality, warc
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.frames import utf8, working_tables
from tallyhouse.llm.jaccard_join import Similarity, cluster_near_duplicates
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallyhouse.llm.sharding import assign_shards, rendezvous_shard
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tallyhouse.sources.scratch import materialize, new_scratch_path

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read each payload back through the index."""
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archives(
        pages, output_dir or new_scratch_path(spark, "web-archive")
    )
    return warc.read_records(warc.resolve_revisits(index, index)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def classify_document_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify documents with a model trained on all documents labeled good in `data_dir`."""
    spark = docs.sparkSession
    with working_tables(spark) as persist_result:
        corpus, labels = (
            read_table(spark, data_dir, name) for name in ("documents", "labels")
        )
        trusted_docs = quality.select_trusted_documents(corpus, labels)
        held_out_scores = quality.compute_held_out_scores(trusted_docs)
        return persist_result(
            quality.classify_documents(
                docs, kneser_ney.train(trusted_docs), held_out_scores
            )
        )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it is typical for its language."""
    return classify_document_quality(
        read_table(spark, data_dir, "documents"), data_dir
    ).drop("digest")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of each document's secrets and count the matches of each known pattern.

    A known pattern's span covers the whole match, so an assignment's span starts at the name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, Similarity(width=4, threshold=0.85)).drop(
        "is_first", "digest"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if one more shard were added."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + 16).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(
        materialize(doc_stats), shards, tie_break=["text_crc32", "size"]
    )
    return assignments.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), shards + 1)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, with the largest id as the canonical one."""
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix the size of the corpus."""
    doc_sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.count_copies(doc_sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once and summarize what remains."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(utf8("text")).cast("long").alias("n_bytes"),
        (F.length(utf8("text")) - F.length("remaining"))
        .cast("long")
        .alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


JOBS = (
    archive_pages,
    benchmark_overlap,
    document_quality,
    secret_findings,
    near_duplicates,
    shard_documents,
    exact_copies,
    source_mix,
    repeated_passages,
)
