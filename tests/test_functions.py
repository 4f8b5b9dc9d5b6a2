"""Tests comparing column expressions with plain Python. Malformed strings are synthetic."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.functions import csv_fields, geo, numbers, text, times


def evaluate_expression(spark, schema, rows, expression):
    df = spark.createDataFrame(rows, schema).coalesce(1)
    return [
        value for (value,) in df.select(expression(*map(F.col, df.columns))).collect()
    ]


def assert_expression_results(spark, expression, cases):
    results = evaluate_expression(
        spark, "text string", [(value,) for value in cases], expression
    )
    assert dict(zip(cases, results)) == cases


def test_strip_matches_python_strip(spark):
    chars = [*map(chr, range(0x3100)), "\ufeff"]
    inputs = [
        template.format(char)
        for char in chars
        for template in ("{0}a b", "a b{0}", "{0}{0}")
    ]
    assert_expression_results(
        spark,
        text.strip,
        {value: value.strip() for value in inputs} | {None: None, "": ""},
    )


def test_case_conversion_follows_unicode_rules(spark):
    assert_expression_results(
        spark, text.tidy_lower, {"\t SÃO  Paulo ": "são  paulo", "ΟΔΟΣ": "οδος"}
    )
    assert_expression_results(spark, text.tidy_upper, {" sp": "SP", "ßé\n": "SSÉ"})


def test_text_fingerprint_has_bounded_length_and_distinguishes_last_character(spark):
    inputs = ["", "ok", "a" * 63, "a" * 64, "a" * 40_000 + "b", "a" * 40_000 + "c"]
    results = evaluate_expression(spark, "text string", zip(inputs), text.stand_in)
    assert len(set(results)) == len(inputs)
    assert max(map(len, results)) == 64


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        *("2017-02-29 00:00:00", "2017-01-01 24:00:00", "2017-01-01 23:59:60"),
        *("0000-01-01 00:00:00", "2017-01-01T00:00:00", "2017-01-01 00:00:00.5"),
        *(" 2017-01-01 00:00:00", "2017-01-01 00:00:00\n", "２017-01-01 00:00:00"),
        *("2017-1-1 0:0:0", "2017-01-01", "2017", "", "now", None),
    ]
    valid = {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)}
    assert_expression_results(spark, times.parse_time, dict.fromkeys(invalid) | valid)


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion"])
def test_time_arithmetic_ignores_session_time_zone(session_with, zone):
    # In America/Asuncion, a DST transition skipped the first hour of October 2017.
    intervals = [
        (datetime(2017, 9, 30, 23), datetime(2017, 10, 1, 0, 30)),
        (datetime(2017, 10, 2, 0), datetime(2017, 9, 30, 12)),
        (datetime(2017, 9, 30, 6), datetime(2017, 10, 1, 6)),
    ]

    def build_time_metrics(start, end):
        seconds = times.elapsed_seconds(start, end)
        days = times.elapsed_days(start, end)
        return F.struct(
            seconds, days, times.month_start(end), times.calendar_months(start, end)
        )

    session = session_with({"spark.sql.session.timeZone": zone})
    assert evaluate_expression(
        session, "a timestamp_ntz, b timestamp_ntz", intervals, build_time_metrics
    ) == [
        (5400, 0, datetime(2017, 10, 1), 1),
        (-36 * 3600, -1, datetime(2017, 9, 1), -1),
        (86400, 1, datetime(2017, 10, 1), 1),
    ]


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 40)) for _ in range(500)
    ]
    cases += [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("4999999999.99"), 10**12),
    ]

    def compute_expected(numerator, denominator):
        cents = math.floor(
            abs(Fraction(numerator) / denominator) * 100 + Fraction(1, 2)
        )
        return (Decimal(cents) / 100).copy_sign(numerator)

    undefined = [(Decimal(1), 0), (None, 1), (Decimal(1), None)]
    results = evaluate_expression(
        spark, "n decimal(38,2), d bigint", cases + undefined, numbers.rounded_ratio
    )
    assert results == [compute_expected(*case) for case in cases] + [None] * 3


def test_great_circle_distance(spark):
    point_pairs = [
        (0.0, 0.0, 0.0, 90.0),
        (-12.3, 20.0, 12.3, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    schema = "a double, b double, c double, d double"
    *distances, null_distance = evaluate_expression(
        spark, schema, [*point_pairs, (1.0, None, 1.0, 1.0)], geo.great_circle_km
    )
    assert distances == pytest.approx([6371 * math.pi / 2, 6371 * math.pi, 0])
    assert null_distance is None


def test_split_record_requires_valid_quoting(spark):
    long_comment = 'so, "good"\r\n' * 20_000
    valid = {
        "": [""],
        'a,,"",\\, b ': ["a", "", "", "\\", " b "],
        '"a,b","say ""hi""",""""': ["a,b", 'say "hi"', '"'],
        '1,"' + long_comment.replace('"', '""') + '"': ["1", long_comment],
    }
    malformed = ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', "a\nb,c", "a,b\n", '"a""']
    assert_expression_results(
        spark, csv_fields.split_record, valid | dict.fromkeys(malformed)
    )


def test_numeric_fields_accept_only_plain_notation(spark):
    valid_integers = {
        "40.0": 40,
        "01037": 1037,
        "-2147483648": -(2**31),
        "0" * 50 + "7": 7,
    }
    invalid_integers = dict.fromkeys(
        ["40.5", "40.", "+1", " 1", "1e2", "2147483648", "٣", "1\n"]
    )
    assert_expression_results(
        spark,
        lambda col: csv_fields.parse_field(col, model.INTEGER),
        valid_integers | invalid_integers,
    )

    decimal_cases = {
        "3": Decimal(3),
        "-0.125": Decimal("-0.13"),
        "1,5": None,
        ".5": None,
        "9" * 17: None,
    }
    assert_expression_results(
        spark, lambda col: csv_fields.parse_field(col, model.DECIMAL), decimal_cases
    )
