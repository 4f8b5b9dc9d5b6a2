"""Tests for effective-dated URL allow and block lists. All sites are fictional."""

import random
from datetime import datetime, timedelta

import pytest

from tallyhouse.llm.url_lists import (
    ACTIONS,
    evaluate_captures,
    build_validity_intervals,
)
from tests.llm.corpus import has_clashing_columns, table, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def dated(spark, rows, schema):
    return table(spark, [(*row[:-1], day(row[-1])) for row in rows], schema)


def test_builds_validity_intervals_from_changelog(spark):
    changelog = [
        ("A.example.", "block", 1),
        ("//a.example/", "BLOCK", 2),
        ("a.example", "remove", 5),
    ]
    changelog += [
        ("a.example", "allow", 7),
        ("a.example", "remove", 7),
        ("a.example", "allow", 7),
    ]
    changelog += [
        (None, "block", 1),
        ("/", "block", 1),
        ("b", None, 1),
        ("b", "block", None),
    ]
    expected = [
        ("a.example", "block", day(1), day(5)),
        ("a.example", "allow", day(7), None),
    ]
    assert_rows_equal(
        collect_rows(build_validity_intervals(dated(spark, changelog, ENTRIES_SCHEMA))),
        expected,
    )


def test_most_specific_active_rule_takes_precedence(spark):
    changelog = [
        ("a.example", "block", 10),
        ("a.example", "remove", 20),
        ("a.example/news", "allow", 15),
    ]
    changelog += [("ads.a.example", "block", 0), ("[::1]", "block", 0)]
    cases = [
        ("http://a.example", 9, False),
        ("HTTPS://user@WWW.A.Example.:8080/x?y#z", 10, True),
        ("http://a.example/", 20, False),
        ("http://nota.example/", 12, False),
        ("http://a.example.other.example/?to=http://a.example", 12, False),
        ("http://a.example/news/1", 14, True),
        ("http://a.example//news/1", 15, False),
        ("http://a.example/newsletter", 15, True),
        ("http://ads.a.example/news", 16, True),
        ("http://ads.a.example/news", 16, True),
        ("http://[::1]:80/" + "deep/" * 20_000, 1, True),
        ("http://a.example", None, False),
        ("", 12, False),
        (None, 12, False),
    ]
    captures = with_clashing_columns(
        dated(spark, [case[:2] for case in cases], CAPTURES_SCHEMA)
    )
    result_df = evaluate_captures(captures, dated(spark, changelog, ENTRIES_SCHEMA))
    expected = [(url, day(fetch_day), blocked) for url, fetch_day, blocked in cases]
    assert_rows_equal(collect_rows(result_df, "url", "fetched_at", "blocked"), expected)
    assert has_clashing_columns(result_df)


@pytest.mark.parametrize("periods, time_type", [(1, "timestamp_ntz"), (9, "timestamp")])
def test_results_match_changelog_replay(spark, periods, time_type):
    rng = random.Random(12)
    patterns = ["example", "a.example", "a.example/x", "a.example/x/y", "w.a.example"]
    changelog = [
        (rng.choice(patterns), rng.choice(ACTIONS), rng.randrange(60))
        for _ in range(150)
    ]
    captures = [("http://w.a.example/x/y/z", fetch_day) for fetch_day in range(-2, 63)]

    def replay_changelog(fetch_day):
        sorted_entries = sorted(
            changelog, key=lambda entry: (entry[2], ACTIONS.index(entry[1]))
        )
        state = {
            pattern: action
            for pattern, action, effective_day in sorted_entries
            if effective_day <= fetch_day
        }
        active_rules = [
            (p, state[p]) for p in patterns if state.get(p, "remove") != "remove"
        ]
        return day(fetch_day), *(active_rules or [(None, None)])[-1]

    schemas = (
        schema.replace("timestamp_ntz", time_type)
        for schema in (CAPTURES_SCHEMA, ENTRIES_SCHEMA)
    )
    result_df = evaluate_captures(
        *map(dated, [spark] * 2, (captures, changelog), schemas), periods
    )
    expected = [replay_changelog(fetch_day) for _, fetch_day in captures]
    assert_rows_equal(
        collect_rows(result_df, "fetched_at", "pattern", "action"), expected
    )


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows(spark):
    captures = dated(spark, [("a.example", 1)], CAPTURES_SCHEMA)
    entries = dated(spark, [], ENTRIES_SCHEMA)
    assert collect_rows(evaluate_captures(captures, entries), "blocked") == [(False,)]
    assert evaluate_captures(captures.limit(0), entries).isEmpty()
