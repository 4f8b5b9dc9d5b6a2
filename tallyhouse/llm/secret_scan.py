"""Detect credentials in text using regex patterns and Shannon entropy.

A candidate is a contiguous run of one character class. Its entropy is computed over a sliding
window, updating the character counts incrementally as characters enter and leave. This detects
keys embedded in low-entropy padding, which the entropy of the whole run would miss. The scan is
a single column expression and requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import let, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format.

    Capture group `group` holds the secret and must end where the match ends. If `hints` are
    given, texts that contain none of them are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hints: tuple[str, ...] = ()


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags runs of `alphabet` if any window reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        hints=(":", "="),
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}", hints=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.1),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(256|384|512)-",
    r"^([0-9]+|[A-Z]?[a-z/_-]+|[A-Z/_-]+)$",
)

# Sums of count * log2(count) use fixed-point integers so incremental updates do not drift.
_FIXED_POINT_SCALE = 2**32


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums by doubling, since appending would take quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def scan(terms: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(terms)))), terms, add_shifted
        )

    return let(values, scan)


def _find_regex_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the `value`, `end` and full `length` of each leftmost match, or null if none."""

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(full_matches))
        end_deltas = F.zip_with(
            gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = (
            F.regexp_extract_all(text, F.lit(pattern), group) if group else full_matches
        )
        matches = F.arrays_zip(
            values.alias("value"),
            _prefix_sums(end_deltas).alias("end"),
            F.transform(full_matches, lambda match: F.length(match)).alias("length"),
        )
        return F.when(F.size(full_matches) > 0, matches)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy of a run of `char_class`, in bits per character.

    Stops early at the first window whose entropy reaches `enough`.
    """
    window_size = char_class.window
    entropy_terms = F.lit(
        [
            round(n * math.log2(n or 1) * _FIXED_POINT_SCALE)
            for n in range(window_size + 1)
        ]
    )

    def to_entropy(total: Column) -> Column:
        return math.log2(window_size) - total / (window_size * _FIXED_POINT_SCALE)

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            entering = symbols[i]
            leaving = F.get(symbols, i - window_size)

            def term_delta(symbol: Column, count_delta: int) -> Column:
                return (
                    entropy_terms[counts[symbol] + count_delta]
                    - entropy_terms[counts[symbol]]
                )

            def update_count(count: Column, symbol: Column) -> Column:
                decrement = symbol.eqNullSafe(leaving).cast("int")
                return count + (symbol == entering).cast("int") - decrement

            delta = term_delta(entering, 1) + F.when(
                i >= window_size, term_delta(leaving, -1)
            ).otherwise(0)
            total = state["total"] + F.when(entering == leaving, 0).otherwise(delta)
            min_total = F.when(i >= window_size - 1, F.least(state["least"], total))
            next_state = build_state(
                F.transform(counts, update_count), total, min_total
            )
            return F.when(to_entropy(state["least"]) >= enough, state).otherwise(
                next_state
            )

        zeros = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = build_state(
            zeros, F.lit(0).cast("long"), F.lit(None).cast("long")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["least"]

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, alphabet) - 1
    )
    return to_entropy(let(symbols, find_min_total))


def _find_pattern_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    matches = _find_regex_matches(text, secret_pattern.pattern, secret_pattern.group)
    valid_matches = F.filter(
        matches, lambda match: F.length(match["value"]) >= secret_pattern.min_length
    )
    if not secret_pattern.hints:
        return valid_matches
    return F.when(
        reduce(lambda acc, x: acc | x, map(text.contains, secret_pattern.hints)),
        valid_matches,
    )


def _find_high_entropy_matches(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        value = match["value"]
        is_allowed = reduce(
            lambda acc, x: acc | x, map(value.rlike, allow_list), F.lit(False)
        )
        max_entropy = max_window_entropy(value, char_class, enough=char_class.min_bits)
        return ~is_allowed & (max_entropy >= char_class.min_bits)

    char_regex = f"[{re.escape(char_class.alphabet)}]"
    return F.filter(
        _find_regex_matches(
            text, f"(?<!{char_regex}){char_regex}{{{char_class.window},}}"
        ),
        is_secret,
    )


def _matches_to_spans(
    matches: Column, rank: int, kind: str, whole_matches: bool
) -> Column:
    def to_span(match: Column) -> Column:
        length = match["length"] if whole_matches else F.length(match["value"])
        return F.struct(
            (match["end"] - length).alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            match["end"].alias("end"),
        )

    return F.coalesce(F.transform(matches, to_span), F.array())


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding.

    Offsets are zero-based code point positions, and `end` is exclusive. Findings are sorted by
    start, then by kind in the order given, and findings of different kinds may overlap. The
    regexes in `allow_list` suppress entropy findings only, never pattern matches. A null or empty
    text has no findings.

    By default a finding spans only the secret, which is what redaction should mask. With
    `whole_matches`, it spans the full regex match, including e.g. the key in a password assignment.
    """
    text = text_or_empty("text")
    matches_by_kind = [
        (pattern.kind, _find_pattern_matches(text, pattern)) for pattern in patterns
    ]
    matches_by_kind += [
        (char_class.kind, _find_high_entropy_matches(text, char_class, allow_list))
        for char_class in classes
    ]
    spans = F.concat(
        *(
            _matches_to_spans(matches, rank, kind, whole_matches)
            for rank, (kind, matches) in enumerate(matches_by_kind)
        )
    )

    def drop_rank(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return docs.withColumn("secrets", F.transform(F.sort_array(spans), drop_rank))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into an array of `start` and `end` structs.

    Starts and ends are sorted independently. A gap occurs wherever an end precedes the next start.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return F.coalesce(F.get(ends, i) < F.get(starts, i + 1), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: has_gap_after(i - 1)),
            F.filter(ends, lambda _, i: has_gap_after(i)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    ends = F.sort_array(spans["end"])
    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(ends, partial(merge_sorted, starts)),
    )


def redact_secrets(scanned_docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the findings from `scan_secrets` with `mask` and drop the `secrets` column.

    Overlapping or adjacent findings share one mask. Filter `secrets` first to leave some kinds
    unredacted. Texts without findings, including nulls, are unchanged.
    """
    text = F.col("text")

    def apply_mask(spans: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text)))
        return F.array_join(
            F.zip_with(
                starts, ends, lambda start, end: text.substr(start + 1, end - start)
            ),
            mask,
        )

    redacted = F.when(
        F.size("secrets") > 0, let(_merge_spans(F.col("secrets")), apply_mask)
    )
    return scanned_docs.withColumn("text", redacted.otherwise(text)).drop("secrets")
