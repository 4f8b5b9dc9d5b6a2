"""Brute-force reference implementations of the operators, over (id, text) pairs."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import lower, tokenize


def find_benchmark_hits(rows, benchmark_items, window):
    def extract_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = {}
    for item_id, text in benchmark_items:
        words = extract_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = extract_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in range(1, window + 1):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def shingles(text, width):
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def all_links(rows, rule):
    shingle_sets = [(doc_id, shingles(text, rule.width)) for doc_id, text in rows]
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - intersection_size
        if intersection_size and intersection_size >= rule.ratio * union_size:
            yield left_id, right_id, intersection_size / union_size


def find_duplicate_spans(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = Counter(
        c[offset : offset + length]
        for _, c in encoded_docs
        for offset in range(len(c) - length + 1)
    )
    for doc_id, content in encoded_docs:
        spans = []
        for offset in range(len(content) - length + 1):
            if ngram_counts[content[offset : offset + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        bounds = [0, *(bound for span in spans for bound in span), len(content)]
        yield doc_id, spans, b"".join(
            content[lo:hi] for lo, hi in zip(bounds[::2], bounds[1::2])
        )
