"""Exact statistics from frequency tables, against sorted lists and exact fractions."""

import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from examtally.domain import BUCKETS, TOP_PERCENTS
from examtally.functions.marks import to_bucket, percentage, top_share_size
from examtally.functions.text import format_percent
from examtally.operators.series import range_label
from examtally.operators.statistics import (
    count_grades,
    grade_histogram,
    grade_statistics,
    pivot_histogram,
    top_limit,
)
from tests.tables import collect_sorted_rows, table

GRADES_SCHEMA = "team int, grade decimal(4,2)"
FREQUENCIES_SCHEMA = "team int, points int, candidates bigint"

points = st.one_of(
    st.integers(100, 1000), st.sampled_from([None, -200, 0, 75, 950, 950, 1200])
)


def divide_half_up(numerator: int, denominator: int) -> int:
    return math.floor(Fraction(numerator, denominator) + Fraction(1, 2))


def reference_statistics(marks: list[int | None]) -> tuple:
    valid = sorted((mark for mark in marks if mark and mark > 0), reverse=True)
    figures = [divide_half_up(sum(valid), len(valid) or 1)]
    for percent in TOP_PERCENTS:
        best = valid[: max(1, divide_half_up(len(valid) * percent, 100))] or [0]
        figures += [best[-1], divide_half_up(sum(best), len(best))]
    buckets = [
        sum(0 <= mark - 10 * bucket < 50 for mark in valid) for bucket in BUCKETS
    ]
    return (
        len(valid),
        len(marks) - len(valid),
        *(figure / 100 for figure in figures),
        *buckets,
    )


@given(
    teams=st.lists(st.lists(points, min_size=1, max_size=60), min_size=10, max_size=25)
)
def test_statistics_equal_those_of_the_sorted_grades(spark, teams):
    rows = [
        (team, mark and mark / 100)
        for team, marks in enumerate(teams)
        for mark in marks
    ]
    frequencies = count_grades(table(spark, GRADES_SCHEMA, rows), ["team"])
    expected = [
        (team, *reference_statistics(marks)) for team, marks in enumerate(teams)
    ]
    assert (
        collect_sorted_rows(grade_statistics(frequencies, ["team"], histogram=True))
        == expected
    )


@pytest.mark.parametrize(
    ("counts", "mean"),
    [
        ({800: 1, 801: 1}, 8.01),
        ({713: 10_000, 712: 10_001}, 7.12),
        ({713: 10**13, 712: 10**13 + 1}, 7.12),
        ({713: 10**13, 712: 10**13}, 7.13),
    ],
)
def test_means_are_rounded_half_up_exactly_once(spark, counts, mean):
    frequencies = table(
        spark, FREQUENCIES_SCHEMA, [(1, *count) for count in counts.items()]
    )
    assert collect_sorted_rows(grade_statistics(frequencies, ["team"]), "mean") == [
        (mean,)
    ]


def test_share_sizes_are_rounded_to_whole_candidates(spark):
    groups = table(spark, "n bigint", [(1,), (4,), (5,), (14,), (25,)])
    sizes = groups.select(
        "n", *(top_share_size("n", p, least) for least in (1, 0) for p in TOP_PERCENTS)
    )
    assert collect_sorted_rows(sizes) == [
        (1, 1, 1, 1, 0, 0, 1),
        (4, 1, 1, 2, 0, 1, 2),
        (5, 1, 1, 3, 1, 1, 3),
        (14, 1, 4, 7, 1, 4, 7),
        (25, 3, 6, 13, 3, 6, 13),
    ]


def test_a_share_of_nobody_is_null_without_a_minimum(spark):
    grades = table(spark, GRADES_SCHEMA, [(1, 9), (1, 8), (1, 7), (1, -2)])
    assert collect_sorted_rows(top_limit(grades, ["team"])) == [
        (1, None, None, 9, 9, 8, 8.5)
    ]


def test_grades_off_the_scale_have_a_bucket_but_no_column(spark):
    histogram = grade_histogram(
        table(spark, GRADES_SCHEMA, [(1, 0.75), (1, 10.49), (1, 10.5)]), ["team"]
    )
    assert collect_sorted_rows(histogram, "bucket") == [(5,), (100,), (105,)]
    assert collect_sorted_rows(pivot_histogram(histogram, ["team"])) == [
        (1, 1, *[0] * 18)
    ]


def test_buckets_can_be_any_number_of_tenths_wide(spark):
    grades = table(spark, GRADES_SCHEMA, [(1, 9), (1, 9.99), (1, 8.99)])
    assert collect_sorted_rows(grade_histogram(grades, ["team"], width=1)) == [
        (1, 80, 1),
        (1, 90, 2),
    ]
    with pytest.raises(ValueError):
        to_bucket("points", width=25)


def test_percentages_are_exact_and_labelled_without_trailing_zeros(spark):
    labels = {(57, 800): "7.13%", (191, 200): "95.5%", (1, 10): "10%", (0, 3): "0%"}
    labels |= {(4, 4): "100%", (0, 0): None}
    shares = table(spark, "part bigint, whole bigint", labels)
    labelled = shares.withColumn(
        "label", format_percent(percentage(col("part"), "whole"))
    )
    assert {
        (part, whole): label for part, whole, label in collect_sorted_rows(labelled)
    } == labels


def test_range_labels():
    labels = [range_label(bucket) for bucket in (100, 95, 90, 10)]
    assert labels == ["10", "9.5 - 9.99", "9 - 9.49", "1 - 1.49"]
