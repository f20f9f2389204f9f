"""Laws that hold for the reports on any input."""

import pytest
from pyspark.sql.functions import col

from examtally import schemas
from examtally.operators.counties import official_counties
from examtally.operators.reports import county_report, entity_directory, entity_report
from examtally.operators.schools import load_schools
from examtally.operators.series import select_entities
from examtally.operators.years import year_table
from examtally.plans.tree import build_report_tree
from tests.comparing import assert_same_rows
from tests.tables import collect_sorted_rows, table


@pytest.fixture(scope="module")
def report(dirty):
    return dirty.report().toPandas()


def test_smaller_top_shares_never_do_worse(report):
    assert ((report.m10 >= report.m25) & (report.m25 >= report.m50)).all()
    assert ((report.n10 >= report.n25) & (report.n25 >= report.n50)).all()
    assert ((report.m50 >= report["mean"]) & (report.m10 >= report.n10)).all()


def test_every_way_of_dividing_the_nation_adds_up_to_it(report):
    def totals(rows):
        sums = rows.groupby("exam_year")[["present", "absent"]].sum()
        return sums[sums.sum(axis=1) > 0]

    nation = totals(report[(report.level == 0) & (report.entity_id == "RO")])
    for _, division in report.groupby(["level", report.entity_id.str.contains(":")]):
        assert totals(division).equals(nation)


def test_both_reports_agree_on_clean_data(spark):
    places = [(county, area) for county in ("AB", "B") for area in ("URBAN", "RURAL")]
    listed = [
        {"school_id": code, "county": county, "area": area}
        for code, (county, area) in enumerate(places)
    ]
    people = [
        {**school, "grade": round(grade + school["school_id"] / 10, 2)}
        for school in listed
        for grade in (-2, 3, 5, 5, 7.77, 9.5)
    ]
    candidates = table(spark, schemas.CANDIDATES, people)
    patched = table(spark, schemas.SCHOOLS, listed).drop("present", "absent")
    inputs = (candidates, load_schools(patched, candidates), official_counties(spark))
    upper_levels = entity_report(*inputs).where(col("level") <= 1)
    assert_same_rows(county_report(*inputs).drop("row_id"), upper_levels)


def test_a_county_spelled_like_an_area_does_not_repeat_a_key(spark):
    people = [
        {"school_id": 1, "county": county, "grade": 8} for county in ("AB", "AB:URBAN")
    ]
    schools = table(spark, schemas.SCHOOLS, [{"school_id": 1, "area": "URBAN"}])
    candidates = table(spark, schemas.CANDIDATES, people)
    rows = entity_report(candidates, schools, official_counties(spark))
    assert collect_sorted_rows(
        rows.where("level = 1"), "entity_id", "area", "present"
    ) == [
        ("AB", "GLOBAL", 1),
        ("AB:URBAN", "GLOBAL", 2),
        ("AB:URBAN:URBAN", "URBAN", 1),
    ]


def test_of_entities_with_one_id_the_longest_county_gives_name_and_area(spark):
    schools = [
        {"school_id": 1, "locality": "Y:Z", "area": "Y:Z"},
        {"school_id": 2, "locality": "Z", "area": "Z"},
    ]
    people = [{"school_id": 1, "county": "AB"}, {"school_id": 2, "county": "AB:Y"}]
    inputs = table(spark, schemas.CANDIDATES, people), table(
        spark, schemas.SCHOOLS, schools
    )
    for build in (entity_report, entity_directory):
        merged = build(*inputs, official_counties(spark)).where("entity_id = 'AB:Y:Z'")
        assert collect_sorted_rows(merged, "level", "name", "area") == [
            (1, " (Z)", "Z"),
            (2, "Z, AB:Y", "Z"),
        ]


def test_the_tree_hangs_a_school_from_the_locality_with_most_of_its_members(spark):
    sat = [(1, "B", 9), (1, "AB", 7), (2, "AB", 8), (3, "AB", -2), (4, "AB", 5)]
    people = [dict(zip(("school_id", "county", "grade"), row)) for row in sat]
    schools = [
        {"school_id": code, "locality": "X", "area": "URBAN"} for code in range(1, 5)
    ]
    inputs = table(spark, schemas.CANDIDATES, people), table(
        spark, schemas.SCHOOLS, schools
    )
    tree = build_report_tree(
        *inputs, official_counties(spark), year_table(spark, [2024])
    )
    assert collect_sorted_rows(
        tree, "entity_id", "parent_id", "children", "mean_gap", "sibling_rank"
    ) == [
        ("1", "AB:X", 0, 1.33, 1),
        ("2", "AB:X", 0, 1.33, 1),
        ("3", "AB:X", 0, None, None),
        ("4", "AB:X", 0, -1.67, 3),
        ("AB", "RO", 2, -0.58, 2),
        ("AB:URBAN", "AB", 0, 0, 1),
        ("AB:X", "AB", 4, 0, 1),
        ("B", "RO", 2, 1.75, 1),
        ("B:URBAN", "B", 0, 0, 1),
        ("B:X", "B", 0, 0, 1),
        ("RO", None, 4, None, None),
        ("RO:RURAL", "RO", 0, None, None),
        ("RO:URBAN", "RO", 0, 0, 1),
    ]


def test_a_selection_keeps_repeats_and_leaves_gaps_for_unknown_ids(spark):
    entities = table(
        spark, schemas.REPORT, [(2024, 0, "RO"), (2024, 1, "RO"), (2024, 1, "AB")]
    )
    selected = select_entities(entities, ["AB", "ab", "RO", "AB"])
    assert collect_sorted_rows(selected, "position", "entity_id", "level") == [
        (0, "AB", 1),
        (2, "RO", 0),
        (3, "AB", 1),
    ]
