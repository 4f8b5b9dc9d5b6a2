"""Tests for detecting and removing benchmark contamination, with a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import arrays, decontamination
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("part_bytes", [decontamination.BENCHMARK_CHUNK_BYTES, 500])
def test_hits_match_brute_force_regardless_of_chunk_size(spark, part_bytes):
    rng = random.Random(8)
    a, b, c, d = (generate_text(rng, n) for n in (40, 25, 10, 12))
    items = [
        (2, a),
        (10, a[40:]),
        (2, a),
        (3, b),
        (3, c),
        (None, d),
        (4, "Two, words"),
        (5, "É"),
    ]
    items += [(6, None), (7, " ... ")]
    texts = [
        None,
        "",
        "?!",
        "two",
        "words",
        "TWO_words two",
        "é",
        "É",
        a,
        d,
        c[8:],
        b[:130],
    ]
    texts += [
        a.replace(" ", ",\n"),
        f"{generate_text(rng, 300_000)} {c} {generate_text(rng, 5)} {b}",
    ]
    rows = [*enumerate(texts), (None, b), (8, a)]

    docs_df = make_documents(spark, rows)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, part_bytes=part_bytes)
    columns = "doc_id", "n_words", "n_hit", "item_ids"
    assert_rows_equal(
        collect_rows(result_df, *columns), find_benchmark_hits(rows, items, 10)
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        arrays.TokenizedTexts,
        "hashes",
        lambda tokens: np.zeros(len(tokens.ends), np.uint64),
    )
    items = pa.table({"item_id": ["1", "2"], "text": [b"red green", b"green blue"]})
    index = decontamination._build_index(items, window=2)
    texts = pa.array([b"green red black", b"pale green blue"])
    actual = decontamination._scan(
        texts, pa.nulls(2, decontamination._MATCHES_TYPE), index
    ).to_pylist()
    assert [(row["n_hit"], row["item_ids"]) for row in actual] == [(0, []), (2, ["2"])]


@pytest.mark.parametrize(
    "share, left",
    [(0, []), (0.7, [(1, "Süß: ; then ?")]), (1, [(1, "Süß: ; then ?"), (2, "")])],
)
def test_removes_contaminated_spans_or_documents_by_threshold(spark, share, left):
    clean_rows = [(3, None), (4, "one, but not two"), (4, "one, but not two")]
    rows = [(1, "Süß: One two; then one-two?"), (2, "one two three"), *clean_rows]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    result_df = decontaminate(
        docs_df, table(spark, [(1, "one two three")], ITEMS_SCHEMA), share, window=2
    )
    assert_rows_equal(collect_rows(result_df, "doc_id", "text"), clean_rows + left)
    assert result_df.columns == docs_df.columns and has_clashing_columns(result_df)
