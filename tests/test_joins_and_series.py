"""Test the load joins and dashboard series on small datasets that can be checked by hand."""

import pytest

from examtally import schemas
from examtally.operators.candidates import union_counties
from examtally.operators.schools import (
    find_orphan_schools,
    join_schools,
    prune_orphan_schools,
)
from examtally.operators.series import metric_series, top_series
from tests.tables import collect_sorted_rows, table


@pytest.fixture
def schools(spark):
    rows = [
        (2024, 1, "AB", "AIUD", "AIUD", "URBAN", "liceu", "Alfa"),
        (2024, 2, "AB", "ALBAC", None, "RURAL", "scoala", "Beta"),
        (2024, 4061210198, "B", "SECTORUL 1", "SECTORUL 1", "URBAN", "scoala", "Gama"),
        (2023, 1, "AB", "BLAJ", "BLAJ", "URBAN", "scoala", "Veche"),
    ]
    return table(spark, schemas.PATCHED_REGISTRY, rows)


@pytest.fixture
def candidates(spark):
    rows = [
        (2024, "local", "AB", 1, 9),
        (2024, "visitor", "MS", 1, 7),
        (2024, "absent", "AB", 2, -2),
        (2024, "unknown school", "AB", 3, 8),
        (2024, "no school", "AB", None, 8),
        (2022, "other year", "B", 4061210198, 6),
    ]
    return table(spark, schemas.CANDIDATES, rows)


@pytest.fixture
def report(spark):
    rows = [
        (2024, 0, "RO", "ROMÂNIA", "GLOBAL", 14, 3, 7.2, 10, 10, 9.49, 9.62, 8, 9.07),
        (2024, 3, "203", None, "RURAL", 0, 1, 0, None, None, 0, 0, 0, 0),
    ]
    return table(spark, schemas.REPORT, rows)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_candidates_join_schools_on_year_and_school_id(
    candidates, schools, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined_df = join_schools(candidates, schools)
    assert collect_sorted_rows(
        joined_df, "candidate_id", "county", "locality", "area", "school_name"
    ) == [
        ("absent", "AB", "ALBAC", "RURAL", "Beta"),
        ("local", "AB", "AIUD", "URBAN", "Alfa"),
        ("visitor", "MS", "AIUD", "URBAN", "Alfa"),
    ]


def test_school_without_candidates_in_same_year_is_orphan(candidates, schools):
    orphans_df = find_orphan_schools(schools, candidates)
    assert collect_sorted_rows(orphans_df, "exam_year", "school_name") == [
        (2023, "Veche"),
        (2024, "Gama"),
    ]
    assert find_orphan_schools(schools, candidates.limit(0)).count() == 4


def test_pruning_keeps_referenced_schools_once_even_if_all_candidates_are_absent(
    candidates, schools
):
    pruned_df = prune_orphan_schools(schools, candidates)
    assert collect_sorted_rows(pruned_df, "exam_year", "school_name") == [
        (2024, "Alfa"),
        (2024, "Beta"),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    alba_df = table(
        spark, "candidate_id string, county string", [("C1", "AB"), ("C2", "AB")]
    )
    bucharest_df = table(spark, "county string, candidate_id string", [("B", "C1")])
    union_df = union_counties(
        alba_df,
        bucharest_df,
        alba_df.filter("candidate_id = 'C2'"),
        bucharest_df.limit(0),
    )
    assert collect_sorted_rows(union_df) == [
        ("C1", "AB"),
        ("C1", "B"),
        ("C2", "AB"),
        ("C2", "AB"),
    ]


def test_metric_series_defaults_to_mean_and_accepts_other_fields(report):
    means = collect_sorted_rows(metric_series(report))
    cutoffs = collect_sorted_rows(metric_series(report, "n10"))
    assert means == [(2024, 0, "RO", "ROMÂNIA", 7.2), (2024, 3, "203", None, 0)]
    assert cutoffs == [(2024, 0, "RO", "ROMÂNIA", 10), (2024, 3, "203", None, None)]


def test_top_series_returns_mean_and_cutoff_for_each_top_percent(report):
    assert collect_sorted_rows(
        top_series(report), "entity_id", "percent", "top_mean", "cutoff"
    ) == [
        ("203", 10, None, None),
        ("203", 25, 0, 0),
        ("203", 50, 0, 0),
        ("RO", 10, 10, 10),
        ("RO", 25, 9.62, 9.49),
        ("RO", 50, 9.07, 8),
    ]
    assert collect_sorted_rows(top_series(report, [25]), "name", "cutoff") == [
        (None, 0),
        ("ROMÂNIA", 9.49),
    ]
