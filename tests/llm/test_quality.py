"""Tests for the language model against a reference, and the classifier on held-out labels."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import kneser_ney, quality
from tallyhouse.llm.frames import content_digest, utf8
from tallyhouse.llm.jobs import document_quality, classify_document_quality, read_table
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    generate_text,
    table,
    with_clashing_columns,
    tokenize,
)
from tests.support import assert_rows_equal, collect_rows


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney, implemented directly from its recursive definition."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        top_order_grams = [gram for text in texts for gram in self.ngrams(text)]
        self.seen = Counter(gram[i:] for gram in top_order_grams for i in range(order))
        adjusted_counts = Counter(top_order_grams) + Counter(
            gram[1:] for gram in self.seen if len(gram) > 1
        )
        self.following = defaultdict(dict)
        for gram, count in adjusted_counts.items():
            self.following[gram[:-1]][gram[-1]] = count
        counts_of_counts = Counter(
            (len(gram), count) for gram, count in adjusted_counts.items()
        )
        self.discounts = [
            kneser_ney.estimate_discounts(
                *(counts_of_counts[length + 1, count] for count in (1, 2, 3, 4))
            )
            for length in range(order)
        ]

    def ngrams(self, text):
        padding = [None] * (self.order - 1)
        words = tokenize(text)
        tokens = [*padding, *words, *padding] if words else []
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.following[()]) + 1)
        lower_order_prob = (
            self.probability(context[1:], word) if context else uniform_prob
        )
        counts = self.following.get(context)
        if not counts:
            return lower_order_prob
        discounted_counts = {
            next_word: count - self.discounts[len(context)][min(count, 3) - 1]
            for next_word, count in counts.items()
            if self.seen[(*context, next_word)] >= self.min_count
        }
        total = sum(counts.values())
        return (
            discounted_counts.get(word, 0) / total
            + (1 - sum(discounted_counts.values()) / total) * lower_order_prob
        )

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(gram[:-1], gram[-1]))
            for gram in self.ngrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


def test_discounts_match_hand_computed_values():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.estimate_discounts(7, 0, 0, 0) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order, min_count", [(2, 2), (3, 3), (4, 1)])
def test_sharded_perplexities_match_reference(spark, order, min_count):
    rng = random.Random(order)
    trusted_texts = [
        generate_text(rng, rng.randrange(1, 80), 60) for _ in range(60)
    ] + [None, "", "Solo"]
    texts = [
        *trusted_texts[-6:],
        generate_text(rng, 1500, 90),
        "never SEEN\twords",
        "wörd1 " * 300,
        "x" * 9000,
    ]
    config = kneser_ney.PartitionConfig(
        1500, 200, replicated_ngrams=16, wave_bytes=1, max_waves=2
    )
    model = kneser_ney.train(
        make_documents(spark, enumerate(trusted_texts)), order, min_count, config
    )
    docs = make_documents(spark, enumerate(texts + texts[:2]))
    scores = kneser_ney.compute_perplexities(docs, model, config)

    reference = ReferenceKneserNey(trusted_texts, order, min_count)
    vocabulary = [*reference.following[()], "unknown"]
    context = ("wörd1",) * (order - 1)
    assert sum(
        reference.probability(context, word) for word in vocabulary
    ) == pytest.approx(1)
    scored_df = docs.join(scores, content_digest(utf8("text")) == F.col("digest"))
    actual = collect_rows(scored_df, "text", "perplexity")
    assert len(actual) == len(texts) + 2
    for text, perplexity in actual:
        expected = reference.perplexity(text)
        assert perplexity == (expected and pytest.approx(expected, rel=1e-6))


def test_repeated_phrase_scores_as_unknown_from_third_occurrence(spark):
    rng = random.Random(5)
    trusted_texts = [generate_text(rng, 40, 60) + " buy now" for _ in range(30)]
    # Positions of the bigrams in each text's repetition loop. The short texts only share a prefix.
    loop_positions = {
        "now " * 50: range(3, 50),
        "buy now " * 20 + "buy": range(5, 41),
        "buy it now " * 20 + "buy": range(7, 61),
        "do buy it now " * 20: (),
        "now now now": (),
        **{f"buy {n}": () for n in range(30)},
    }
    model = kneser_ney.train(make_documents(spark, enumerate(trusted_texts)), order=2)
    docs = make_documents(spark, enumerate(loop_positions), partitions=1)
    reference = ReferenceKneserNey(trusted_texts, order=2, min_count=3)

    def expected_perplexity(text, positions):
        grams = [
            ("unknown",) if i in positions else g
            for i, g in enumerate(reference.ngrams(text))
        ]
        return math.exp(
            -sum(math.log(reference.probability(g[:-1], g[-1])) for g in grams)
            / len(grams)
        )

    scores = kneser_ney.compute_perplexities(docs, model, loop_words=3)
    scored_df = docs.join(scores, content_digest(utf8("text")) == F.col("digest"))
    actual = dict(collect_rows(scored_df, "text", "perplexity"))
    assert actual == pytest.approx(
        {
            text: expected_perplexity(text, positions)
            for text, positions in loop_positions.items()
        }
    )


def test_quantile_thresholds_are_computed_per_language(spark):
    rows = (
        [("en", 10.0 * n) for n in range(1, 9)] + [(None, 500.0)] * 3 + [("de", None)]
    )
    scores = table(spark, rows, "lang string, perplexity double")
    thresholds = dict(
        collect_rows(
            quality.compute_language_thresholds(scores, quantile=0.75, tolerance=2)
        )
    )
    assert thresholds == pytest.approx({"en": 120, None: 1000}, rel=1e-3)


def test_trusts_only_documents_with_consistently_good_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
    ]
    labels = table(spark, [*rows, (None, 1, 0)], "doc_id long, quality int, toxic int")
    docs = make_documents(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, 6, None)]
    )
    assert_rows_equal(
        collect_rows(quality.select_trusted_documents(docs, labels), "doc_id"),
        [(1,), (2,)],
    )


def test_empty_training_set_drops_only_null_or_blank_documents(spark):
    rows = [
        (1, "some words"),
        (1, "some words"),
        (None, "more", None),
        (2, None),
        (3, " "),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    model = kneser_ney.train(make_documents(spark, []), order=2)
    held_out_scores = quality.compute_held_out_scores(
        make_documents(spark, []), order=2
    )
    filtered_df = quality.drop_rejected(
        docs, quality.classify_documents(docs, model, held_out_scores)
    )
    assert_rows_equal(collect_rows(filtered_df, "doc_id"), [(1,), (1,), (None,)])
    assert filtered_df.columns == docs.columns and has_clashing_columns(filtered_df)


def test_keeps_held_out_prose_and_rejects_most_junk(spark, sample):
    docs = read_table(spark, sample, "documents")
    labels = read_table(spark, sample, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    trusted_df = quality.select_trusted_documents(docs, labels.filter(~is_held_out))
    model = kneser_ney.train(trusted_df)
    eval_labels = labels.filter(is_held_out | (F.col("quality") == 0))
    classified_df = quality.classify_documents(
        docs, model, quality.compute_held_out_scores(trusted_df)
    ).join(eval_labels, "doc_id")
    keep_rates = dict(
        collect_rows(
            classified_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.15


@pytest.fixture(scope="module")
def verdicts(spark, sample):
    return document_quality(spark, sample)


def make_noisy_corpus(spark, sample, n_texts):
    docs = read_table(spark, sample, "documents").drop("n_chars")
    # The gibberish is synthetic test data.
    junk_texts = [
        " ".join(f"zq{n % n_texts}x{i}" for i in range(60))
        for n in range(docs.count() // 2)
    ]
    return docs.unionByName(make_documents(spark, enumerate(junk_texts, 10**9)))


def test_thresholds_unchanged_when_a_third_of_rows_are_duplicate_junk(
    spark, sample, verdicts
):
    classified_df = classify_document_quality(
        make_noisy_corpus(spark, sample, n_texts=1), sample
    )
    assert classified_df.filter(F.col("kept") & (F.col("doc_id") >= 10**9)).count() == 0
    original_df = classified_df.filter(F.col("doc_id") < 10**9)
    assert_rows_equal(
        collect_rows(original_df, *verdicts.columns), collect_rows(verdicts)
    )


def test_pipeline_drops_distinct_junk_making_up_a_third_of_rows(
    spark, sample, verdicts
):
    docs = make_noisy_corpus(spark, sample, n_texts=10**6)
    filtered_df = corpus_pipeline.filter_quality(spark, docs, sample)
    assert_rows_equal(
        collect_rows(filtered_df, "doc_id"),
        collect_rows(verdicts.filter("kept"), "doc_id"),
    )


def test_held_out_texts_are_deduplicated_and_excluded_from_training(spark):
    texts = [" ".join(f"own{n}word{i}" for i in range(30)) for n in range(40)]
    scores = collect_rows(
        quality.compute_held_out_scores(
            make_documents(spark, enumerate(texts * 50)), order=2
        )
    )
    assert 0 < len(scores) < len(texts)
    assert min(perplexity for _, perplexity in scores) > 500


def test_thresholds_stay_below_unknown_perplexity_and_rare_languages_use_max(spark):
    rng = random.Random(7)
    model = kneser_ney.train(
        make_documents(spark, [(n, generate_text(rng, 60, 300)) for n in range(60)]), 2
    )
    unknown_perplexity = model.unknown_perplexity
    docs = make_documents(
        spark, [(1, "wörd1", lang) for lang in ("en", "de", "fr", None)]
    )

    def collect_thresholds(de_perplexity):
        rows = [("en", 10.0)] * 20 + [("de", de_perplexity)] * 20 + [("fr", 2.0)]
        held_out_scores = table(spark, rows, "lang string, perplexity double")
        return dict(
            collect_rows(
                quality.classify_documents(docs, model, held_out_scores),
                "lang",
                "threshold",
            )
        )

    for de_perplexity, max_threshold in (
        (30.0, 60),
        (0.64 * unknown_perplexity, 0.8 * unknown_perplexity),
        (unknown_perplexity, 0.9 * unknown_perplexity),
    ):
        expected = {
            "en": 20,
            "de": max_threshold,
            "fr": max_threshold,
            None: max_threshold,
        }
        assert collect_thresholds(de_perplexity) == pytest.approx(expected, rel=1e-3)
