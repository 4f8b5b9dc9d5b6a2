"""Split CSV files into records using multiple tasks per file, isolating malformed lines.

The result matches a sequential parse: a record starts wherever the next lines yield the expected
number of correctly quoted fields. Otherwise only that line is flagged as unreadable, and parsing
resumes at the next.

Quote parity makes a sequential scan unnecessary. A line with an even quote count can only start a
single-line record, and one with an odd count can only start a record that ends at the next such
line. Candidate records are validated from per-line separator counts, so the lines after an
unclosed quote are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import count_separators, count_occurrences
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize

_FIRST_NUMBER_REGEX = r"(?:(?<![A-Za-z0-9])-)?\d+"
_NEIGHBOURHOOD = 1 << 16


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize lines with separator counts for starting `outside` or `inside` a quoted field."""
    text = F.col("value")
    has_odd_quotes = count_occurrences(text, '"') % 2 == 1
    quote_appended = F.concat(text, F.lit('"'))
    cr_stripped = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    quote_prepended = F.concat(
        F.lit('"'), F.when(has_odd_quotes, cr_stripped).otherwise(quote_appended)
    )
    lines_df = spark.read.text(
        files.require_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    return materialize(
        lines_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            cr_stripped.alias("text"),
            text.endswith("\r").alias("had_cr"),
            has_odd_quotes.cast("long").alias("odd"),
            count_separators(
                F.when(has_odd_quotes, quote_appended).otherwise(cr_stripped)
            ).alias("outside"),
            F.when(text.contains('"'), count_separators(quote_prepended))
            .otherwise(0)
            .alias("inside"),
        )
    )


def _splits(lines_df: DataFrame, path: str) -> DataFrame:
    """Return one row per file split, with cumulative totals over all preceding splits."""
    root_segment = F.lit(f"/{path.rstrip('/').rpartition('/')[2]}/")
    decoded_path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    relative_path = F.split_part(decoded_path, root_segment, F.lit(-1))
    file_no = F.regexp_extract(relative_path, _FIRST_NUMBER_REGEX, 0).try_cast("bigint")
    splits_df = lines_df.groupBy("file", "split").agg(
        F.min("serial").alias("first_serial"),
        F.count("*").alias("lines"),
        *(F.sum(name).alias(name) for name in ("odd", "inside")),
    )
    # An unpartitioned window is safe here: there is only one row per file split.
    split_window = Window.orderBy(file_no, "file", "split")
    return splits_df.select(
        "file",
        "split",
        "first_serial",
        file_no.alias("file_no"),
        (F.col("odd") > 0).alias("has_odd"),
        *(
            (F.sum(name).over(split_window) - F.col(name)).alias(f"{name}_before")
            for name in ("lines", "odd", "inside")
        ),
    )


def _find_multiline_records(lines_df: DataFrame, n_fields: int) -> DataFrame:
    """Return the `first` and `last` line number of each multiline record."""
    running_window = Window.partitionBy("file", "split").orderBy("serial")
    odd_quote_lines_df = (
        lines_df.filter("odd = 1 OR inside > 0")
        .withColumn("number", F.col("odd_before") + F.sum("odd").over(running_window))
        .withColumn(
            "passed", F.col("inside_before") + F.sum("inside").over(running_window)
        )
        .filter("odd = 1 AND NOT is_header")
    )
    # Each odd-quote line may end a record started by the previous one, or start a new record.
    boundaries_expr = (
        "stack(2, number - 1, passed, number, outside - passed) AS (pair, separators)"
    )
    pairs_df = (
        odd_quote_lines_df.selectExpr("file", "line_no", boundaries_expr)
        .groupBy("file", "pair")
        .agg(F.min("line_no"), F.max("line_no"), F.sum("separators"))
        .toDF("file", "pair", "first", "last", "separators")
        .filter(
            (F.col("first") < F.col("last")) & (F.col("separators") == n_fields - 1)
        )
    )

    # Rarely, a line is both a valid end and a valid start. The earlier record takes precedence, so
    # keep alternate pairs in an overlapping chain. Only pairs that may overlap are grouped by file.
    pair = F.col("pair")
    adjacent_window = (
        Window.partitionBy(F.floor(pair / _NEIGHBOURHOOD))
        .orderBy(pair)
        .rangeBetween(-1, 1)
    )
    is_isolated = (F.count("*").over(adjacent_window) == 1) & (
        (pair + 1) % _NEIGHBOURHOOD > 1
    )
    chain_window = Window.partitionBy("file", "alone").orderBy(pair)
    return (
        pairs_df.withColumn("alone", F.when(is_isolated, pair))
        .withColumn(
            "head", F.when(~F.lag(pair).over(chain_window).eqNullSafe(pair - 1), pair)
        )
        .withColumn("place", pair - F.max("head").over(chain_window))
        .filter("place % 2 = 0")
        .select("first", "last")
    )


class CsvLines:
    """The lines of a CSV file or directory with headers, materialized once and numbered.

    Files are ordered by the first number in their names, then by name.
    """

    def __init__(self, spark: SparkSession, path: str):
        lines_df = _materialize_lines(spark, path)
        self._splits = materialize(_splits(lines_df, path))
        offset_in_split = F.col("serial") - F.col("first_serial")
        # Safe to broadcast: one row per file split, and the driver already lists every split.
        self._lines = lines_df.join(
            F.broadcast(self._splits), ["file", "split"]
        ).withColumns(
            {
                "line_no": F.col("lines_before") + offset_in_split + 1,
                "is_header": (F.col("split") == 0) & (offset_in_split == 0),
            }
        )

    def headers(self) -> DataFrame:
        """Return each distinct header line as `text`, with one `file` that contains it."""
        return (
            self._lines.filter("is_header")
            .groupBy("text")
            .agg(F.min("file").alias("file"))
        )

    def records(self, n_fields: int, multiline: bool = True) -> DataFrame:
        """Return one row per record or malformed line.

        The columns are `file`, `file_no`, `line_no`, `text` and `is_readable`. Line numbers
        continue across files. Headers and empty lines between records are skipped.
        """
        file_columns = "file", "file_no"
        is_well_formed = (F.col("odd") == 0) & (F.col("outside") == n_fields - 1)

        def to_single_line_records(lines_df: DataFrame) -> DataFrame:
            data_lines_df = lines_df.filter("NOT is_header AND text <> ''")
            return data_lines_df.select(
                *file_columns, "line_no", "text", is_well_formed.alias("is_readable")
            )

        if not multiline or self._splits.filter("has_odd").isEmpty():
            return to_single_line_records(self._lines)
        spans_df = _find_multiline_records(self._lines, n_fields)
        span_lines_df = materialize(
            spans_df.selectExpr("first", "explode(sequence(first, last)) AS line_no")
        )
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("line_no", "text", "had_cr"))
        )
        lines_with_cr = F.transform(
            "parts",
            lambda line, index: F.when(
                line["had_cr"] & (index < F.size("parts") - 1),
                F.concat(line["text"], F.lit("\r")),
            ).otherwise(line["text"]),
        )
        multiline_df = (
            self._lines.join(span_lines_df, "line_no")
            .groupBy(*file_columns, "first")
            .agg(sorted_lines.alias("parts"))
            .select(
                *file_columns, "first", F.array_join(lines_with_cr, "\n"), F.lit(True)
            )
        )
        return to_single_line_records(
            self._lines.join(span_lines_df, "line_no", "left_anti")
        ).union(multiline_df)
