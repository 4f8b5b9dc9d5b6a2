"""Tests for secret scanning against Python regexes and a brute-force entropy calculation.

All credentials in this module are fake test data.
"""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.secret_scan import (
    CHARACTER_CLASSES,
    SECRET_PATTERNS,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import make_documents, has_clashing_columns, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

RANDOM_KEY = "q7Zr2LmX9vTb4NcK8wYp1HdG"


def collect_findings(spark, texts, **options):
    scanned_df = scan_secrets(
        make_documents(spark, enumerate(texts)), **options
    ).orderBy("doc_id")
    return [
        [tuple(span) for span in spans]
        for (spans,) in collect_rows(scanned_df, "secrets")
    ]


def test_pattern_matches_use_code_point_offsets(spark):
    texts = [
        f'🙂 API_Key" : \'{"0" * 32}\'',
        "token: secret: abcdefgh",
        "password=1234567",
        f"xAKIA{'A' * 12} AKIA{'A' * 11}",
        None,
        "",
    ]
    expected = [
        [("assign", 14, 46), ("hex", 14, 46)],
        [],
        [],
        [("access", 1, 17)],
        [],
        [],
    ]
    assert collect_findings(spark, texts) == expected


def test_pattern_findings_match_python_regex(spark):
    rng = random.Random(9)
    parts = [
        "Token",
        "passwd",
        "apikey",
        *' =:"',
        "é🙂",
        "AKIA",
        "Z9" * 3,
        "ab12" * 4,
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=size)) for size in [*range(1, 120), 60_000]]

    def expected_findings(text):
        matches = [
            (match.start(rule.group), rank, rule.kind, match.end())
            for rank, rule in enumerate(SECRET_PATTERNS)
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        return [(kind, start, end) for start, _, kind, end in sorted(matches)]

    assert collect_findings(spark, texts, classes=[]) == list(
        map(expected_findings, texts)
    )
    assert len(expected_findings(texts[-1])) > 300


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng, window = random.Random(10), characters.window
    runs = [
        "".join(rng.choices(characters.alphabet[-alphabet_size:], k=window + extra))
        for alphabet_size in (1, 2, 9, 66)
        for extra in (0, 1, 200)
    ]

    def entropy(text):
        return -sum(n / window * math.log2(n / window) for n in Counter(text).values())

    docs = make_documents(spark, enumerate(runs))
    entropy_df = docs.select("text", max_window_entropy(F.col("text"), characters))
    for run, max_entropy in collect_rows(entropy_df):
        expected = max(
            entropy(run[i : i + window]) for i in range(len(run) - window + 1)
        )
        assert max_entropy == pytest.approx(expected, abs=1e-8)


def test_detects_padded_key_and_respects_allow_list(spark):
    padded_key = f"é {'A' * 200}{RANDOM_KEY}{'A' * 200}."
    texts = [padded_key, f"{RANDOM_KEY}EXAMPLE", "blowzy-night-frumps-vexd-jack"]
    assert collect_findings(spark, texts) == [[("entropy_base64", 2, 426)], [], []]
    assert list(map(len, collect_findings(spark, texts, allow_list=[]))) == [1, 1, 1]
    assert collect_findings(spark, ["secret=EXAMPLE123"]) == [[("assign", 7, 17)]]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(1, RANDOM_KEY), (1, RANDOM_KEY), (None, RANDOM_KEY)]
    scanned_df = scan_secrets(with_clashing_columns(make_documents(spark, rows)))
    assert_rows_equal(
        collect_rows(scanned_df, "doc_id", F.size("secrets")),
        [(1, 1), (1, 1), (None, 1)],
    )
    assert has_clashing_columns(scanned_df)


def test_redaction_masks_each_merged_span_once(spark):
    expected_by_text = {
        f"🙂 token={'0' * 32}.tail é {RANDOM_KEY}": "🙂 token=# é #",
        f"AKIA{'A' * 12}{'a' * 32}!": "#!",
        f"{RANDOM_KEY} " * 500: "# " * 500,
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(
        make_documents(spark, [*enumerate(expected_by_text)] * 2)
    )
    redacted_df = redact_secrets(scan_secrets(docs), mask="#")
    assert_rows_equal(
        collect_rows(redacted_df, "doc_id", "text"),
        [*enumerate(expected_by_text.values())] * 2,
    )
    assert redacted_df.columns == docs.columns and has_clashing_columns(redacted_df)
    assert redact_secrets(scan_secrets(make_documents(spark, []))).isEmpty()
