"""Evaluate each captured URL against the block and allow list as of its fetch time.

The list is a change log of timestamped entries. An entry's `pattern` is a domain, which also matches
its subdomains, with an optional path, which also matches its subpaths. The log is converted to
validity intervals and equi-joined to captures on candidate pattern and a coarse time bucket
(`period`), so a frequently fetched site is not compared with the full history of its entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import let, lookup
from tallyhouse.operators.joins import broadcast_if_small, skew_aware_join
from tallyhouse.operators.ordered import find_consecutive_runs
from tallyhouse.operators.quantiles import assign_bucket
from tallyhouse.sources.scratch import materialize

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_REGEX = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/:?#\s]*)(?::\d*)?([^?#\s]*)"
)


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_REGEX, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url_col, _URL_REGEX, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert rows of `pattern`, `action` and `effective_at` into rule validity intervals.

    An action applies from `valid_from` (inclusive) to `valid_to` (exclusive), when the pattern's
    action next changes. A null `valid_to` means the rule is still active. `remove` closes an
    interval without opening a new one. Entries without a host, timestamp or known action are
    ignored, and duplicates count once.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.lower("action")).cast("int")
    changes = (
        entries.filter((F.size(_host_labels("pattern")) > 0) & (precedence > 0))
        .dropna(subset="effective_at")
        .withColumn(
            "pattern",
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")),
        )
        .groupBy("pattern", "effective_at")
        .agg(F.max(precedence).alias("precedence"))
        .withColumn("action", F.element_at(F.lit(list(ACTIONS)), F.col("precedence")))
    )
    return (
        find_consecutive_runs(
            changes, ["pattern"], "action", "effective_at", "precedence"
        )
        .filter(F.col("action") != "remove")
        .selectExpr(
            "pattern", "action", "run_start AS valid_from", "run_end AS valid_to"
        )
    )


def _candidate_patterns(url_col: str, max_labels: int, max_segments: int) -> Column:
    """Return the patterns that match a URL, up to the list's maximum host and path depth."""
    labels = _host_labels(url_col)
    segments = _path_segments(url_col)

    def build_path_patterns(host: Column, path: Column, n_labels: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.least(F.size(path), F.lit(max_segments))),
            lambda depth: F.struct(
                _build_pattern(
                    F.slice(host, -n_labels, n_labels), F.slice(path, 1, depth)
                ).alias("pattern"),
                n_labels.alias("n_labels"),
                depth.alias("n_segments"),
            ),
        )

    def build_all_patterns(host: Column, path: Column) -> Column:
        label_counts = F.sequence(F.lit(1), F.least(F.size(host), F.lit(max_labels)))
        nested = F.transform(
            label_counts, lambda n_labels: build_path_patterns(host, path, n_labels)
        )
        return F.when(F.size(host) > 0, F.flatten(nested))

    return let(
        labels, lambda host: let(segments, lambda path: build_all_patterns(host, path))
    )


def _to_seconds(time_col: str) -> Column:
    """Convert a timestamp, with or without a time zone, to order-preserving seconds since 1970."""
    return (
        (F.col(time_col) - F.lit("1970-01-01").cast("date"))
        .cast("interval second")
        .cast("long")
    )


def _explode_by_period(intervals: DataFrame, edges: Sequence[int]) -> DataFrame:
    first_period = assign_bucket(_to_seconds("valid_from"), edges)
    last_period = F.coalesce(
        assign_bucket(_to_seconds("valid_to"), edges), F.lit(len(edges) + 1)
    )
    return intervals.withColumn(
        "period", F.explode(F.sequence(first_period, last_period))
    )


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, num_periods: int = 8
) -> DataFrame:
    """Add a `blocked` flag and the matching rule to rows of `url` and `fetched_at`.

    The most specific rule active at fetch time applies, ranked by host and then by path. It is
    returned as `pattern`, `action`, `valid_from` and `valid_to`. Hosts are case-insensitive; scheme,
    user, port, query and fragment are ignored. A capture with no host, timestamp or matching rule
    has null rule columns and is not blocked. `num_periods` trades list replication against
    comparisons per capture and does not affect the result.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_labels, max_segments, edges = intervals.agg(
        F.max(F.size(_host_labels("pattern"))),
        F.max(F.size(_path_segments("pattern"))),
        F.percentile_approx(
            _to_seconds("valid_from"), [n / num_periods for n in range(num_periods)]
        ),
    ).first()
    edges = sorted(set(edges or []))[1:]

    candidates = captures.select(
        "url",
        "fetched_at",
        assign_bucket(_to_seconds("fetched_at"), edges).alias("period"),
        F.inline(_candidate_patterns("url", max_labels or 1, max_segments or 0)),
    )
    rule_cols = "pattern", "action", "valid_from", "valid_to"
    matched_rules = (
        skew_aware_join(
            candidates,
            broadcast_if_small(_explode_by_period(intervals, edges)),
            ["pattern", "period"],
        )
        .filter(
            "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
        )
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct("n_labels", "n_segments", *rule_cols)).alias("rule"))
        .select("url", "fetched_at", *(f"rule.{name}" for name in rule_cols))
    )
    captures_with_rules = lookup(
        captures, matched_rules, {name: F.col(name) for name in ("url", "fetched_at")}
    )
    return captures_with_rules.withColumn(
        "blocked", F.col("action").eqNullSafe("block")
    )
