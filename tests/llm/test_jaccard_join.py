"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tallyhouse.llm.partenum import HashSets, compute_signatures
from tests.llm.brute_force import all_links, shingles
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows, smallest_in_component


def make_near_duplicate_corpus():
    """Build near-duplicate chains and clusters of varied sizes, plus texts sharing only a passage."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE ", "one two", "É", "é", "la " * 50, "la " * 9]
    for size in (6, 12, 25, 60, 200, 3000):
        texts.append(generate_text(rng, size))
        for _ in range(7):
            texts.append(
                apply_random_edits(rng, texts[-1], 1 + size // rng.choice([25, 40, 90]))
            )
    base_text = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    texts += [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(50)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", list(map(Fraction, ["1/2", "4/5", "17/20", "1"])))
def test_sets_at_threshold_share_a_signature_after_pruning(threshold):
    rng = np.random.default_rng(6)

    def retained_signatures(values):
        sets = HashSets(np.sort(values), np.array([len(values)]))
        for band_below in (False, True):
            signatures, n_prunable = compute_signatures(sets, threshold, band_below)
            assert signatures.sizes.tolist() == [len(signatures.values)]
            yield from np.sort(signatures.values)[n_prunable[0] :]

    for union_size in [*range(1, 60)] * 3 + [100, 400, 2000] * 10:
        values = rng.integers(0, 2**64, union_size, np.uint64)
        distance = int(union_size * (1 - threshold))
        n_right_only = rng.choice([0, distance // 2, distance])
        assert set(retained_signatures(values[n_right_only:])) & set(
            retained_signatures(values[: union_size - distance + n_right_only])
        )


@pytest.mark.parametrize(
    "rule", [Similarity(4, 0.85), Similarity(5, 0.8, block_texts=6)]
)
def test_components_match_brute_force(spark, rule):
    rows = make_near_duplicate_corpus()
    roots = smallest_in_component(pair[:2] for pair in all_links(rows, rule))
    expected = [
        (i, len(shingles(text, rule.width)), roots.get(i, i)) for i, text in rows
    ]
    clusters_df = cluster_near_duplicates(make_documents(spark, rows), rule)
    assert_rows_equal(
        collect_rows(clusters_df, "doc_id", "n_shingles", "component_id"), expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicate_corpus()
    config = Similarity(block_texts=16)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected = all_links(
        sorted((doc_id, text) for text, doc_id in first_id_by_text.items()), config
    )
    assert_rows_equal(
        collect_rows(find_similar_pairs(make_documents(spark, rows), config)), expected
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rng = random.Random(7)
    a, b, c, d = (generate_text(rng, 200) for _ in range(4))
    rows = [
        (5, a),
        (5, a),
        (6, a + " x"),
        (None, a),
        (5, b),
        (None, c),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(make_documents(spark, [*rows, (3, d + " y"), (4, d)]))
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(5, a), (5, b), (None, c), (8, None), (9, None), (3, d + " y")]
    assert_rows_equal(collect_rows(deduplicated_df, "doc_id", "text"), expected)
    assert deduplicated_df.columns == docs.columns and has_clashing_columns(
        deduplicated_df
    )
