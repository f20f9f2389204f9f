"""Test that checks and analyses detect only the patterns injected into small synthetic datasets."""

from datetime import date, datetime, timezone

import pytest

from examtally import schemas
from examtally.analysis.composition import decompose_mean_change
from examtally.analysis.timeline import compute_daily_statistics
from examtally.quality.marking import detect_matching_marks, detect_pass_mark_bunching
from examtally.registry.lineage import build_school_lineage_report
from tests.tables import collect_sorted_rows, table


def make_results_df(spark, results):
    rows = [
        {"candidate_id": f"C{index}", **result} for index, result in enumerate(results)
    ]
    return table(spark, schemas.CANDIDATE_RESULTS, rows)


def make_candidates_df(spark, rows):
    columns = ("exam_year", "county", "school_id", "grade")
    return table(spark, schemas.CANDIDATES, [dict(zip(columns, row)) for row in rows])


def test_bunching_counts_papers_raised_to_pass_mark(spark):
    counts_by_county = {
        "AB": (100, 140, 160, 160),
        "MS": (100, 140 - 60, 160 + 60, 160),
    }
    results = [
        {"county": county, "mi": mark}
        for county, paper_counts in counts_by_county.items()
        for mark, count in zip((4.0, 4.99, 5.0, 5.99), paper_counts)
        for _ in range(count)
    ]
    bunching_df = detect_pass_mark_bunching(make_results_df(spark, results)).filter(
        "level = 1"
    )
    control_row, bunched_row = collect_sorted_rows(
        bunching_df, "entity_id", "lifted", "z"
    )
    assert control_row == ("AB", 0, 0)
    assert bunched_row[:2] == ("MS", 60) and bunched_row[2] > 5


def test_matching_marks_require_distinct_candidates_present_for_both_papers(spark):
    marks_by_school = {
        1: [(9, 8)] * 3 + [(9, 4), (5, 6)],
        2: [(9, 8), (9, 7), (-2, -2), (-2, -2)],
    }
    results = [
        {"school_id": school_id, "ri": romanian, "mi": math}
        for school_id, mark_pairs in marks_by_school.items()
        for romanian, math in mark_pairs
    ]
    results += [{"school_id": 3, "candidate_id": "twice", "ri": 7, "mi": 7}] * 2
    assert collect_sorted_rows(
        detect_matching_marks(make_results_df(spark, results))
    ) == [(2024, 1, 5, 3, 3, 3.0, 1.8)]


def test_mean_change_decomposition_attributes_each_cause_to_its_component(spark):
    baseline = [(1, 4), (2, 8)]
    scenarios = {
        "within_schools": [(1, 5), (2, 9)],
        "between_schools": [(1, 4), (2, 8), (2, 8), (2, 8)],
        "new_schools": [(1, 4), (2, 8), (3, 9)],
        "gone_schools": [(2, 8)],
    }
    rows = [(2023, cause, *result) for cause in scenarios for result in baseline]
    rows += [
        (2024, cause, *result)
        for cause, results in scenarios.items()
        for result in results
    ]
    counties = (
        decompose_mean_change(make_candidates_df(spark, rows))
        .filter("level = 1")
        .collect()
    )
    assert len(counties) == len(scenarios)
    for county in counties:
        assert (
            max(scenarios, key=lambda component: county[component]) == county.entity_id
        )
        assert sum(county[component] for component in scenarios) == pytest.approx(
            county.mean_change
        )


def test_daily_statistics_reflect_updates_published_by_end_of_day(spark):
    def make_update(day, hour, candidate_id, change_kind, grade):
        published_at = datetime(2024, 7, day, hour, tzinfo=timezone.utc)
        payload = {
            "candidate_id": candidate_id,
            "change_kind": change_kind,
            "mev": grade,
        }
        return {**payload, "published_at": published_at}

    updates = [
        make_update(12, 0, "C1", "withdrawal", None),
        make_update(8, 23, "C0", "appeal", 7),
        make_update(8, 9, "C0", "correction", 1),
        make_update(9, 0, "late", "initial", -2),
    ]
    records_df = make_results_df(spark, [{"mev": 5}, {"mev": 9}])
    daily_df = compute_daily_statistics(
        records_df, table(spark, schemas.RESULT_UPDATES, updates)
    )
    assert collect_sorted_rows(
        daily_df.filter("level = 0"), "day", "present", "absent", "mean"
    ) == [
        (date(2024, 7, 8), 2, 0, 8.0),
        (date(2024, 7, 9), 2, 1, 8.0),
        (date(2024, 7, 12), 1, 1, 7.0),
    ]


def test_school_lineage_continues_across_merger(spark):
    rows = [(2023, "B", 1, 6), (2023, "B", 2, 8), (2024, "B", 3, 9), (2024, "B", 4, 5)]
    groups_df = table(
        spark, "school_id bigint, group_id bigint", [(1, 1), (2, 1), (3, 1)]
    )
    report_df = build_school_lineage_report(make_candidates_df(spark, rows), groups_df)
    assert collect_sorted_rows(
        report_df, "exam_year", "group_id", "school_id", "previous_id", "mean_change"
    ) == [
        (2023, 1, 1, None, None),
        (2024, 1, 3, 1, 2.0),
        (2024, 4, 4, None, None),
    ]
