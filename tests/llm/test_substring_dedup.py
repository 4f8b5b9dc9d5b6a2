"""Tests for suffix sorting and substring deduplication against brute force."""

import os
import random
import tracemalloc
from contextlib import closing

import numpy as np
import pytest

from tallyhouse.llm.induced_sorting import range_minima, sorted_suffixes
from tallyhouse.llm.spill import PriorityQueue, Workspace
from tallyhouse.llm.substring_dedup import (
    ShardingConfig,
    to_deduplicated_documents,
    remove_duplicate_substrings,
)
from tests.llm.brute_force import find_duplicate_spans
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows


def sort_suffixes(symbols, max_lcp, workspace):
    blocks = list(sorted_suffixes(np.array(symbols, np.uint16), max_lcp, workspace))
    return [np.concatenate(column).tolist() for column in zip(*blocks)]


@pytest.mark.parametrize("seed", range(40))
def test_suffix_and_lcp_arrays_match_naive_sort(seed):
    rng = random.Random(seed)
    length = rng.choice([0, 1, 2, 7, 60, 300])
    alphabet_size = rng.choice([1, 2, 3, 9])
    text = [rng.randint(1, alphabet_size) for _ in range(length)]
    if seed % 2:
        text = (text[: rng.randint(1, 25)] * 40)[:length] + text[: length // 3]
    text.append(0)
    max_lcp = rng.choice([1, 4, 11, 1000])
    workspace = Workspace(
        block=rng.choice([3, 16, 1000]), memory=rng.choice([64, 1 << 20])
    )

    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert sort_suffixes(text, max_lcp, workspace) == [
        order,
        [0] + [min(n, max_lcp) for n in lcp],
    ]


def test_sort_spills_to_disk_when_shard_exceeds_memory_budget():
    half = np.random.default_rng(1).integers(1, 5, 200_000, np.uint16)
    text = np.concatenate([half, half, [0]]).astype(np.uint16)
    tracemalloc.start()
    blocks = sorted_suffixes(text, 50, Workspace(block=2048, memory=32 << 10))
    n_repeats = sum(np.count_nonzero(lcp == 50) for _, lcp in blocks)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_repeats == len(half) - 49
    assert peak_bytes < 8 * len(text) / 2


def test_priority_queue_is_stable_across_spills():
    priorities = np.random.default_rng(2).integers(0, 6, 500)
    with closing(PriorityQueue(Workspace(block=10, memory=160))) as queue:
        for start in range(0, 500, 10):
            queue.push(priorities[start : start + 10], np.arange(start, start + 10))
        popped = []
        while queue:
            popped += queue.pop().tolist()
    assert popped == np.argsort(priorities, kind="stable").tolist()


def test_range_minima():
    values = np.random.default_rng(3).integers(0, 1000, 40)
    first, last = np.triu_indices(40)
    expected = [values[a : b + 1].min() for a, b in zip(first, last)]
    assert range_minima(values, first, last).tolist() == expected


def collect_dedup_results(result_df):
    rows = result_df.select("doc_id", "repeats", "remaining").collect()
    return [
        (doc_id, [tuple(span) for span in spans], remaining)
        for doc_id, spans, remaining in rows
    ]


def make_edge_case_corpus():
    rng = random.Random(4)
    passage = generate_text(rng, 70)
    article = generate_text(rng, 300)
    split_text = generate_text(rng, 60)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "héé" * 2000,
        "é" + passage,
    ]
    texts += [
        "ĩ" + passage,
        article,
        article,
        split_text[:250],
        split_text[250:],
        split_text,
    ]
    texts += [apply_random_edits(rng, article, n_edits) for n_edits in (1, 3, 8)]
    texts += [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 40 - n)}"
        for n in range(40)
    ]
    texts += [
        f"{generate_text(rng, 9000)} {passage[:450]} {generate_text(rng, 100)} {passage[:450]}"
    ]
    duplicate_text = generate_text(rng, 80)
    return [
        *enumerate(texts),
        (None, article[:700]),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, "other"),
    ]


@pytest.mark.parametrize("length", [400, 12])
def test_duplicate_spans_match_brute_force(spark, length):
    rows = make_edge_case_corpus()
    docs = with_clashing_columns(make_documents(spark, rows))
    result_df = remove_duplicate_substrings(
        docs, length, ShardingConfig(shard_bytes=100_000)
    )
    assert_rows_equal(
        collect_dedup_results(result_df), find_duplicate_spans(rows, length)
    )
    assert has_clashing_columns(result_df)


def test_skewed_anchor_is_split_across_tasks_without_missing_duplicates(spark):
    rows = make_edge_case_corpus()
    small_config = ShardingConfig(
        30_000, anchor_bytes=2_000, workspace=Workspace(4096, 16 << 10)
    )
    result_df = remove_duplicate_substrings(
        make_documents(spark, rows), 60, small_config
    )
    assert_rows_equal(collect_dedup_results(result_df), find_duplicate_spans(rows, 60))


def test_empty_table_has_no_duplicate_spans(spark):
    assert (
        collect_dedup_results(remove_duplicate_substrings(make_documents(spark, [])))
        == []
    )


def test_deduplicated_text_respects_utf8_character_boundaries(spark):
    # In UTF-8, é and ũ share a last byte; é and è share a prefix, as do the two emoji.
    expected_by_text = {
        "1éshared🙂2": "12",
        "3ũshared🙃4": "34",
        "5repeatéagain!6": "56",
        "7repeatèagain!8": "78",
        "shared": "",
        "ünique": "ünique",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(make_documents(spark, enumerate(expected_by_text)))
    deduplicated_df = to_deduplicated_documents(
        remove_duplicate_substrings(docs, length=6)
    )
    assert_rows_equal(
        collect_rows(deduplicated_df, "doc_id", "text"),
        list(enumerate(expected_by_text.values())),
    )
    assert deduplicated_df.columns == docs.columns and has_clashing_columns(
        deduplicated_df
    )
