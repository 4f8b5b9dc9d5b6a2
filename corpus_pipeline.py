"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. Every stage except the last preserves its input columns, including
any extra ones. All stages return an empty DataFrame for empty input.

Run `python corpus_pipeline.py <data_dir> <output_dir>` to write the shards.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import build_session
from tallyhouse.llm import mixing, quality
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.frames import working_tables
from tallyhouse.llm.jaccard_join import Similarity, drop_near_duplicates
from tallyhouse.llm.jobs import (
    SHARDS,
    SOURCE_WEIGHTS,
    classify_document_quality,
    read_table,
)
from tallyhouse.llm.sharding import assign_shards, write_shards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or unusually high perplexity for their language."""
    return quality.drop_rejected(docs, classify_document_quality(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources above their weighted share, and upsample those below it by up to 3x."""
    doc_stats = mixing.measure_documents(docs)
    plan = mixing.plan_mix(
        doc_stats, mixing.assign_round_robin_weights(doc_stats, SOURCE_WEIGHTS)
    )
    return mixing.apply_mix(docs, plan)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Each copy of a repeated document gets its own slot."""
    return assign_shards(docs, SHARDS, tie_break=["text"])


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data_dir), options.output_dir)


if __name__ == "__main__":
    main()
