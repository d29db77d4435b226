"""Test the numeric, text and timestamp column expressions."""

import math
import random
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ebbline.functions import numbers, text, times
from ebbline.sources.tables import create_literal_table


def apply(spark, function, values, dtype="string"):
    df = create_literal_table(spark, [(value,) for value in values], {"v": dtype})
    return [row[0] for row in df.select(function(F.col("v"))).collect()]


def test_stable_sum_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    values = [round(rng.lognormvariate(3, 2), 2) * sign for sign in [1, 1, -1] * 1700]
    df = create_literal_table(spark, [(value,) for value in values], {"v": "double"})
    sums = {
        df.repartition(n).agg(numbers.stable_sum(F.col("v"))).first()[0]
        for n in (1, 3, 11)
    }
    assert sums == {math.fsum(values)}


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([None], 0.0, None),
        ([0.1] * 3, math.fsum([0.1] * 3), 0.1),
        ([1e-300, None], 1e-300, 1e-300),
        ([1e300, 1e300], 2e300, 1e300),
        ([math.inf, 1.0], math.inf, math.inf),
    ],
)
def test_stable_sum_and_mean_handle_edge_cases(spark, values, total, mean):
    df = create_literal_table(spark, [(value,) for value in values], {"v": "double"})
    actual = df.agg(
        numbers.stable_sum(F.col("v")), numbers.stable_mean(F.col("v"))
    ).first()
    assert tuple(actual) == (total, mean)


def test_strip_removes_all_unicode_whitespace_and_nothing_else(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    } - separators
    assert set(text.WHITE_SPACE) == whitespace
    padded = [
        f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}",
        "\N{ZERO WIDTH SPACE}a",
        " ",
        None,
    ]
    assert apply(spark, text.strip, padded) == [
        "a b",
        "\N{ZERO WIDTH SPACE}a",
        "",
        None,
    ]


def test_parsers_return_null_for_invalid_input(spark):
    integers = [
        "-7",
        "13085.0",
        "9223372036854775807",
        "9223372036854775808",
        "1.5",
        " 1",
        "1\n",
    ]
    assert (
        apply(spark, text.parse_whole_number, integers)
        == [-7, 13085, 2**63 - 1] + [None] * 4
    )
    decimals = ["-0.25", "3", "3,75", "1e3", "inf", "1d"]
    assert apply(spark, text.parse_decimal, decimals) == [-0.25, 3.0] + [None] * 4
    timestamps = [
        "2024-03-10 02:30:00",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
    ]
    assert (
        apply(spark, text.parse_time, timestamps)
        == [datetime(2024, 3, 10, 2, 30)] + [None] * 3
    )


def test_days_are_24_hours_across_dst_transition(spark):
    start = times.timestamp_ntz_literal(datetime(2024, 3, 9, 3, 0))
    end = times.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30, 0, 1))
    actual = spark.range(1).select(
        times.whole_days(start, end),
        times.fractional_days(start, end),
        start + times.days(2),
    )
    assert tuple(actual.first()) == (
        0,
        84_600.000001 / 86_400,
        datetime(2024, 3, 11, 3, 0),
    )
