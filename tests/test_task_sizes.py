"""Counting jobs get more tasks as their input grows, so that no task holds more groups."""

from collections import Counter

import pytest

from examtally.analysis.rankings import national_top_by_school
from examtally.operators import dedupe, skew
from examtally.operators.reports import (
    repartition_grades,
    grade_frequencies,
    hierarchy_counts,
    school_grades,
)
from examtally.quality.marking import detect_matching_marks
from tests.countries import make_skewed_dataset
from tests.metering import collect_shuffles
from tests.tables import collect_sorted_rows

SIZE, ROWS_PER_TASK = 12_000, 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def test_matches_are_counted_in_small_tasks_even_in_a_school_that_spans_several(spark):
    records, _ = make_skewed_dataset(spark, SIZE)
    found = detect_matching_marks(records)
    assert any(it.tasks >= 8 and "ri" in it.columns for it in collect_shuffles(found))

    groups = Counter(collect_sorted_rows(records, "exam_year", "school_id", "ri", "mi"))
    matched = Counter()
    for (year, school, *_), size in groups.items():
        matched[year, school] += size * (size > 1)
    sizes = Counter(collect_sorted_rows(records, "exam_year", "school_id"))
    expected = sorted(
        (*school, sizes[school], count) for school, count in (+matched).items()
    )
    assert (
        collect_sorted_rows(found, "exam_year", "school_id", "candidates", "matched")
        == expected
    )
    assert any(school == 0 for _, school, *_ in expected)


def test_the_national_top_is_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr("examtally.analysis.rankings.materialize", lambda rows, _: rows)
    candidates, schools = make_skewed_dataset(spark, SIZE)
    found = national_top_by_school(candidates, schools)
    assert any(
        it.tasks >= 8 and "grade" in it.columns for it in collect_shuffles(found)
    )

    grades = collect_sorted_rows(
        candidates.filter("exam_year = 2024"), "grade", "school_id"
    )
    cutoff = grades[-len(grades) // 10][0]
    expected = Counter(school for grade, school in grades if grade >= cutoff)
    reaching = found.filter("exam_year = 2024 AND in_top10 > 0")
    assert collect_sorted_rows(reaching, "school_id", "in_top10") == sorted(
        expected.items()
    )


def test_grades_are_ranked_in_small_tasks_with_one_row_each(spark):
    candidates, schools = make_skewed_dataset(spark, SIZE)
    found = grade_frequencies(candidates, schools)
    assert collect_shuffles(found)[0].tasks >= 8

    counts = Counter(
        grade
        for (grade,) in collect_sorted_rows(
            candidates.filter("exam_year = 2024"), "grade"
        )
    )
    better = {
        grade: sum(n for other, n in counts.items() if other > grade)
        for grade in counts
    }
    nation = found.filter("exam_year = 2024 AND entity_id = 'RO'")
    expected = sorted((grade, count, better[grade]) for grade, count in counts.items())
    assert collect_sorted_rows(nation, "grade", "candidates", "better") == expected


def test_a_crowded_school_and_locality_are_counted_in_small_tasks(spark):
    candidates, schools = make_skewed_dataset(spark, SIZE)
    found = hierarchy_counts(candidates, schools)
    assert [it.tasks >= 8 for it in collect_shuffles(found)[:2]] == [True, True]

    placed = candidates.join(schools, ["school_id", "exam_year"])
    for entity, members in ("0", "school_id = 0"), (
        "K0:CITY",
        "county || locality = 'K0CITY'",
    ):
        counts = Counter(
            collect_sorted_rows(placed.filter(members), "exam_year", "grade")
        )
        expected = sorted(
            (year, round(grade * 100), n) for (year, grade), n in counts.items()
        )
        own = found.filter(found.entity_id == entity)
        assert collect_sorted_rows(own, "exam_year", "points", "candidates") == expected


@pytest.mark.parametrize(
    "key",
    [
        "nullif(id % 11990, 77)",
        "CASE id % 4 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id END",
    ],
)
def test_few_or_many_repeats_are_found_and_set_aside_in_small_tasks(
    spark, configure, monkeypatch, key
):
    def noting(keys, purpose, materialize=dedupe.materialize):
        searches.extend(collect_shuffles(keys))
        return materialize(keys, purpose)

    searches = []
    monkeypatch.setattr(dedupe, "materialize", noting)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.range(SIZE, numPartitions=2).selectExpr("id", f"{key} AS key")
    first, rejected = dedupe.split_duplicates(rows, ["key"], ["id"])
    assert min(it.tasks for it in searches) >= 8
    assert sum(it.rows for it in searches) < SIZE * 1.05
    assert (
        min(it.tasks for it in collect_shuffles(rejected) if "key" in it.columns) >= 8
    )

    keys = dict(rows.collect())
    kept = {
        *{keys[it]: it for it in reversed(range(SIZE)) if keys[it] is not None}.values()
    }
    reasons = {
        it: "null_key" if keys[it] is None else "duplicate_key"
        for it in keys.keys() - kept
    }
    assert collect_sorted_rows(first, "id") == list(zip(sorted(kept)))
    assert collect_sorted_rows(rejected, "id", "reason") == sorted(reasons.items())


def test_schools_that_cannot_be_broadcast_are_joined_in_small_tasks(spark, configure):
    candidates, schools = make_skewed_dataset(spark, SIZE)
    expected = Counter(hierarchy_counts(candidates, schools).collect())
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = hierarchy_counts(candidates, schools)
    assert [it.tasks >= 8 for it in collect_shuffles(found)] == [True] * 4
    assert Counter(found.collect()) == expected


def test_no_lot_gets_much_more_than_its_share_of_the_grades(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    candidates, schools = make_skewed_dataset(spark, 400_000)
    county = (candidates.record_id % 23).cast("string")
    placed, lots = repartition_grades(
        school_grades(candidates.withColumn("county", county)), schools
    )
    sizes = [size for _, size in placed.groupBy("lot").count().collect()]
    assert sum(sizes) == 400_000
    assert max(sizes) < 1.5 * sum(sizes) / lots
