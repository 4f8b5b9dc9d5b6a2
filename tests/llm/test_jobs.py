"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.definitions import sql_definition
from tallyhouse.llm import jobs
from tallyhouse.llm.jaccard_join import Similarity
from tallyhouse.sources.scratch import materialize
from tests.llm.brute_force import all_links, find_benchmark_hits, find_duplicate_spans
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    with_clashing_columns,
    tokenize,
)
from tests.support import assert_rows_equal, collect_rows, smallest_in_component

TABLES = ("documents", "pages", "benchmark", "labels")


def run_jobs(spark, data_dir, job_funcs):
    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(
            zip(
                job_funcs,
                pool.map(lambda job: job(spark, data_dir).collect(), job_funcs),
            )
        )


def read_id_text_pairs(data_dir, table_name):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def results(spark, sample):
    return run_jobs(spark, sample, jobs.JOBS)


@pytest.fixture(scope="module")
def texts(sample):
    return read_id_text_pairs(sample, "documents")


def test_empty_tables_give_empty_results(spark, sample, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert not any(
        run_jobs(spark, str(tmp_path), [corpus_pipeline.run, *jobs.JOBS]).values()
    )


@pytest.mark.parametrize("job", [jobs.archive_pages, jobs.exact_copies])
def test_job_matches_sql_definition(results, sample, job):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
    expected = connection.sql(sql_definition(job.__name__))
    assert list(results[job][0].asDict()) == expected.columns
    assert_rows_equal(results[job], expected.fetchall())


def test_benchmark_overlap_matches_brute_force(results, texts, sample):
    hits = find_benchmark_hits(texts, read_id_text_pairs(sample, "benchmark"), 10)
    expected = [
        (doc_id, n_words, n_hit, len(ids), sha256(",".join(ids).encode()), n_hit > 0)
        for doc_id, n_words, n_hit, ids in hits
    ]
    assert_rows_equal(results[jobs.benchmark_overlap], expected)


def test_near_duplicates_match_brute_force(results, texts):
    pairs = all_links(texts, Similarity(4, 0.85))
    roots = smallest_in_component(pair[:2] for pair in pairs)
    actual = [(row.doc_id, row.component_id) for row in results[jobs.near_duplicates]]
    assert_rows_equal(
        actual, [(doc_id, roots.get(doc_id, doc_id)) for doc_id, _ in texts]
    )


def test_repeated_passages_match_brute_force(results, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for doc_id, spans, remaining in find_duplicate_spans(texts, 400)
    ]
    assert_rows_equal(results[jobs.repeated_passages], expected)


def test_secret_findings_hash_pattern_matches_and_list_all_spans(results, texts):
    text_by_id = dict(texts)
    for row in results[jobs.secret_findings]:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("entropy")
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode())
        assert row.n_hex == len(re.findall("[0-9a-f]{32,}", text_by_id[row.doc_id]))
    assert any(
        "entropy" in row.spans and row.n_assign for row in results[jobs.secret_findings]
    )


def test_secret_findings_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    rows = [
        (1, f"🙂 API_Key = '{'0' * 32}' passwd=short token:AKIA{'A' * 12}"),
        (2, None),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:45,hex:13:45,assign:60:82,access:66:82"
    expected = [
        (1, 2, 1, 1, sha256(spans.encode()), spans),
        (2, 0, 0, 0, sha256(b""), ""),
    ]
    assert_rows_equal(
        collect_rows(jobs.secret_findings(spark, str(tmp_path))), expected
    )


def test_sharded_documents_include_size_and_checksum(results, texts):
    rows = results[jobs.shard_documents]
    expected = [
        (i, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for i, text in texts
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_source_mix_is_within_half_a_document_of_each_target(results, texts):
    rows = results[jobs.source_mix]
    assert_rows_equal(
        [row[:2] for row in rows], [(i, len(tokenize(text))) for i, text in texts]
    )
    for source, target in {(row.source, row.target) for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_each_pipeline_stage_produces_expected_rows(spark, results, sample):
    stage_dfs = [with_clashing_columns(jobs.read_table(spark, sample, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(docs.columns == stage_dfs[0].columns for docs in stage_dfs[:-1])
    assert has_clashing_columns(stage_dfs[-1])
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        collect_rows(df, "doc_id", "text") for df in stage_dfs
    )

    assert dict(filtered).keys() == {
        row.doc_id for row in results[jobs.document_quality] if row.kept
    }
    pairs = all_links(filtered, Similarity(5, 0.8))
    roots = smallest_in_component(pair[:2] for pair in pairs)
    assert_rows_equal(
        deduplicated, [row for row in filtered if roots.get(row[0], row[0]) == row[0]]
    )
    overlaps = find_benchmark_hits(
        deduplicated, read_id_text_pairs(sample, "benchmark"), 10
    )
    assert_rows_equal(
        decontaminated,
        [row for row, overlap in zip(deduplicated, overlaps) if not overlap[2]],
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) in (2, 3)
    assert_rows_equal(sharded, mixed)
