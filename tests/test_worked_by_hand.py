"""Test data quality and analysis queries on small synthetic tables with hand-computed results."""

import pytest
from pytest import approx

from examtally.catalog import discover_queries
from examtally.domain import MARK_FIELDS
from tests.tables import collect_sorted_rows, write_raw_tables

QUERIES = discover_queries()
NATION_AND_ALBA = [(0, "RO"), (1, "AB")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given raw tables and returns sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_raw_tables(tmp_path, **tables))
    )


def make_candidate_rows(*groups: tuple) -> list[dict]:
    """Build one candidate row per grade from (year, county, school_id, grades) tuples."""
    rows = [(*group[:3], grade) for group in groups for grade in group[3]]
    columns = ("exam_year", "county", "school_id", "mev")
    return [
        {"candidate_id": f"C{i}", **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]


def school(code: int | None, year: int = 2024, **attributes) -> dict:
    return {"exam_year": year, "school_id": code, **attributes}


def test_orphan_schools(run):
    records = make_candidate_rows(
        (2021, "AB", 1, [5]), (2022, "AB", 1, [5]), (2024, "AB", 2, [-2])
    )
    duplicate = {**records[-1], "school_id": 3}
    first_school = school(1, county="AB", locality="AIUD", school_name="Liceul A")
    assert run(
        "orphan_schools",
        candidate_results=[*records, duplicate],
        school_registry=[first_school, school(2), school(3), school(5)],
        extra_schools=[school(4, school_type="scoala", school_name="Noua")],
        code_remaps=[{"old_id": 5, "new_id": 6}],
    ) == [
        (2024, 1, "AB", "AIUD", "liceu", "Liceul A", "registry", 2022),
        (2024, 3, None, None, "scoala", None, "registry", None),
        (2024, 4, None, None, "scoala", "Noua", "added", None),
        (2024, 6, None, None, "scoala", None, "remapped", None),
    ]


def test_unknown_school_codes(run):
    records = make_candidate_rows(
        (2024, "AB", 7, [8, 8.01, -2, None]),
        (2024, "AB", 8, [0]),
        (2024, "AB", 1, [5]),
        (2024, "AB", None, [5]),
    )
    registry = [school(7, 2021), school(7, 2022), school(1), school(8, 2025)]
    assert run(
        "unknown_school_codes", candidate_results=records, school_registry=registry
    ) == [
        (2024, 7, 2, 2, 8.01, 2022),
        (2024, 8, 0, 1, None, None),
    ]


def test_schools_across_counties(run):
    exam_counties = {1: ["AB", "MS", "MS", "B", "B"], 2: [None, "", "B"], 3: ["B"]}
    records = make_candidate_rows(
        *(
            (2024, county, code, [-2])
            for code in exam_counties
            for county in exam_counties[code]
        )
    )
    registry = [school(1, county="AB"), school(2), school(3, county="B")]
    assert run(
        "schools_across_counties", candidate_results=records, school_registry=registry
    ) == [
        (2024, 1, "AB", 5, 4, 3, "B"),
        (2024, 2, "", 3, 1, 2, ""),
    ]


def test_reconcile_reports(run):
    records = make_candidate_rows(
        (2024, "AB", 1, [9, 8, 7, 6, 5]), (2024, "B", 1, [-2]), (2024, "MS", 99, [4])
    )
    registry = [school(1, county="AB", area="URBAN")]
    null_diffs = [None] * 5
    assert run(
        "reconcile_reports", candidate_results=records, school_registry=registry
    ) == [
        (2024, 0, "RO", "different", 1, 0, -0.5, 0, 0),
        (2024, 0, "RO:RURAL", "equal", 0, 0, 0, 0, 0),
        (2024, 0, "RO:URBAN", "different", 1, 0, -0.5, 0, 0),
        (2024, 1, "AB", "different", 0, 1, 0, 0, 0),
        (2024, 1, "AB:URBAN", "different", 0, 1, 0, 0, 0),
        (2024, 1, "B", "main_only", *null_diffs),
        (2024, 1, "B:URBAN", "main_only", *null_diffs),
        (2024, 1, "MS", "county_only", *null_diffs),
        (2024, 1, "MS:URBAN", "county_only", *null_diffs),
    ]


def test_constraint_violations(run):
    assert run(
        "constraint_violations",
        counties=[("AB", "ALBA")],
        candidate_results=[
            (1, 2024, "A", "AB", 1, 0.75),
            (2, 2024, "A", "ab", 1, 12),
            (3, 2024, None, None, 1, 10),
            (4, 2023, "A", "AB", 1, -2),
        ],
        school_registry=[
            school(1, county="AB", area="URBAN"),
            school(1, county="AB", area="Rural", locality="URBAN"),
            school(None, county="XX"),
            school(2, county="AB", area="RURAL"),
        ],
        extra_schools=[school(2)],
    ) == [
        ("candidate_results", "duplicate_key", 2024, "A", 2),
        ("candidate_results", "grade_range", 2024, "0.75", 1),
        ("candidate_results", "grade_range", 2024, "12.00", 1),
        ("candidate_results", "null_key", 2024, "", 1),
        ("candidate_results", "unknown_county", 2024, "", 1),
        ("candidate_results", "unknown_county", 2024, "ab", 1),
        ("patches", "code_collision", 2024, "2", 2),
        ("school_registry", "bad_area", 2024, "", 1),
        ("school_registry", "bad_area", 2024, "Rural", 1),
        ("school_registry", "duplicate_key", 2024, "1", 2),
        ("school_registry", "null_key", 2024, "", 1),
        ("school_registry", "reserved_locality", 2024, "URBAN", 1),
        ("school_registry", "unknown_county", 2024, "XX", 1),
    ]


def test_overall_grade_check(run):
    records = [
        {"mev": 7.66, "ri": 7, "mi": 8, "lmi": 8},
        {"mev": 7.49, "ri": 7, "mi": 8},
        {"mev": 8, "ri": 5, "rf": 7, "mi": 9, "mf": 0},
        {"mev": 8, "ri": 8},
        {"mev": 8, "ri": 8, "mi": 8, "lmi": -2},
        {"mev": -2},
        {"mev": 9, "ri": 8, "mi": 8.01},
    ]
    assert run("overall_grade_check", candidate_results=records) == [
        (2, 2024, None, 7.49, 7.5, "mismatch"),
        (4, 2024, None, 8, None, "missing_paper"),
        (5, 2024, None, 8, None, "missing_paper"),
        (7, 2024, None, 9, 8.01, "mismatch"),
    ]


def test_profile_marks(run):
    records = make_candidate_rows((2024, "AB", 1, [None, -2, 0, 0.5, 1, 10, 10, 10.5]))
    all_null_profiles = [
        (2024, name, 8, 0, 0, 0, 0, 0, None, None)
        for name in MARK_FIELDS
        if name != "mev"
    ]
    expected = sorted([(2024, "mev", 1, 1, 1, 3, 2, 6, -2, 10.5), *all_null_profiles])
    assert run("profile_marks", candidate_results=records) == expected


def test_conflicting_records(run):
    records = [
        *[{"candidate_id": "A", "mev": 5}] * 2,
        {"candidate_id": "B", "mev": 7, "county": "AB"},
        {"candidate_id": "B", "mev": 8},
        {"candidate_id": "B", "mev": 9, "exam_year": 2023},
        {"mev": 1},
        {"mev": 2},
    ]
    assert run("conflicting_records", candidate_results=records) == [
        (2024, "B", 2, 3, 7, 8, "county,mev")
    ]


def test_unresolved_selections(run):
    selections = [["RO", " ab", "0101", "7", "7", None], ["7", "XX"], None]
    assert run(
        "unresolved_selections",
        candidate_results=make_candidate_rows(
            (2022, "AB", 7, [5]), (2024, "AB", 101, [5])
        ),
        school_registry=[school(7, 2022), school(101)],
        chart_selections=[{"entity_ids": ids} for ids in selections],
    ) == [
        (2024, " ab", 1, "AB", None),
        (2024, "0101", 1, "101", None),
        (2024, "7", 2, None, 2022),
        (2024, "XX", 1, None, None),
    ]


def test_registry_as_of(run):
    name_history = [(2021, "Old"), (2022, "First"), (2022, "Second"), (2025, "Later")]
    registry = [
        *(school(1, year, school_name=name) for year, name in name_history),
        school(2, 2025),
    ]
    records = make_candidate_rows(
        (2024, "AB", 1, [5, -2]), (2021, "AB", 1, [5]), (2024, "AB", 2, [5])
    )
    assert run(
        "registry_as_of", candidate_results=records, school_registry=registry
    ) == [
        (2021, 1, 1, 2021, None, None, None, "Old"),
        (2024, 1, 2, 2022, None, None, None, "First"),
        (2024, 2, 1, None, None, None, None, None),
    ]


def test_registry_changes(run):
    registry = [
        *(
            school(1, 2021, school_name="A"),
            school(1, 2022, school_name="a"),
            school(2, 2021),
        ),
        *(school(3, 2021, area="URBAN"), school(3, 2022, area="RURAL", village="")),
        *(
            school(4, 2021),
            school(4, 2022),
            school(4, 2022, school_name="Second entry"),
        ),
        *(school(5, 2022), school(9, 2024)),
    ]
    assert run("registry_changes", school_registry=registry) == [
        (2022, 1, "changed", True, False, False),
        (2022, 2, "removed", False, False, False),
        (2022, 3, "changed", False, True, True),
        (2022, 5, "added", False, False, False),
    ]


def test_appeal_outcomes(run):
    marks = [(5, 5.5), (7, 6.9), (8, 8), (6, 0)]
    records = [{"county": "AB", "ri": initial, "rf": final} for initial, final in marks]
    assert run(
        "appeal_outcomes", candidate_results=[*records, {"ri": -2, "rf": 9, "mi": 4}]
    ) == [
        (2024, 0, "RO", "math", 1, 0, 0, 0, 0, 0, None, None),
        (2024, 0, "RO", "romanian", 4, 3, 1, 1, 1, 0.4, -0.1, 0.5),
        (2024, 1, "", "math", 1, 0, 0, 0, 0, 0, None, None),
        (2024, 1, "AB", "romanian", 4, 3, 1, 1, 1, 0.4, -0.1, 0.5),
    ]


def test_appeal_bucket_moves(run):
    marks = [(9.49, 9.5), (9, 9.49), (9.2, 9.3), (9, 0)]
    records = [
        *({"ri": initial, "rf": final} for initial, final in marks),
        {"mi": 10, "mf": 9.99},
    ]
    assert run("appeal_bucket_moves", candidate_results=records) == [
        (2024, "math", 100, 95, 1, 100),
        (2024, "romanian", 90, 90, 2, 66.67),
        (2024, "romanian", 90, 95, 1, 33.33),
    ]


def test_subject_report(run):
    records = [
        {
            "candidate_id": "A",
            "county": "AB",
            "school_id": 1,
            "ri": 5,
            "rf": 8,
            "mi": -2,
        },
        {"candidate_id": "B", "county": "AB", "ri": 6.01},
        {"candidate_id": "A", "county": "AB", "ri": 1},
    ]
    absent_only_stats = (0, 1, 0, 0, 0, 0, 0, 0, 0)
    assert run("subject_report", candidate_results=records) == [
        (2024, 0, "RO", "math", *absent_only_stats),
        (2024, 0, "RO", "romanian", 2, 0, 7.01, 8, 8, 8, 8, 8, 8),
        (2024, 1, "AB", "math", *absent_only_stats),
        (2024, 1, "AB", "romanian", 2, 0, 7.01, 8, 8, 8, 8, 8, 8),
        (2024, 3, "1", "math", *absent_only_stats),
        (2024, 3, "1", "romanian", 1, 0, 8, 8, 8, 8, 8, 8, 8),
    ]


def test_school_type_report(run):
    names = {1: "Liceul", 2: "Colegiul", 3: "Scoala"}
    registry = [school(code, school_name=name) for code, name in names.items()]
    records = make_candidate_rows(
        (2024, "AB", 1, [9, 8]),
        (2024, "B", 2, [8, 6]),
        (2024, "B", 3, [-2]),
        (2024, "B", 99, [5]),
    )
    assert run(
        "school_type_report", candidate_results=records, school_registry=registry
    ) == [
        (2024, 0, "RO", "liceu", 2, 4, 0, 7.75, 9, 9, 9, 9, 8, 8.5),
        (2024, 0, "RO", "scoala", 1, 0, 1, 0, 0, 0, 0, 0, 0, 0),
        (2024, 1, "AB", "liceu", 1, 2, 0, 8.5, 9, 9, 9, 9, 9, 9),
        (2024, 1, "B", "liceu", 1, 2, 0, 7, 8, 8, 8, 8, 8, 8),
        (2024, 1, "B", "scoala", 1, 0, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_urban_rural_gap(run):
    registry = [
        school(code, area=area) for code, area in enumerate(["URBAN", "RURAL", "Rural"])
    ]
    grades = {"AB": [9, 7], "B": [8, 6], "MS": [5, 6], "TM": [10, -2, 4]}
    records = make_candidate_rows(
        *(
            (2024, county, code, [grade])
            for county in grades
            for code, grade in enumerate(grades[county])
        )
    )
    assert run(
        "urban_rural_gap", candidate_results=records, school_registry=registry
    ) == [
        (2024, 0, "RO", 4, 3, 8, 6.33, 1.67, 3, 3, 1),
        (2024, 1, "AB", 1, 1, 9, 7, 2, 2, 2, 1),
        (2024, 1, "B", 1, 1, 8, 6, 2, 2, 2, 1),
        (2024, 1, "MS", 1, 1, 5, 6, -1, -1, -1, 3),
    ]


def test_top_share_curve(run):
    curve = (
        [(1, 9, 9)] * 37
        + [(2, 8, 8.5)] * 25
        + [(3, 8, 8.33)] * 25
        + [(4, 5.01, 7.5)] * 13
    )
    records = make_candidate_rows((2024, None, 1, [9, 8, 8, 5.01, -2]))
    assert run("top_share_curve", candidate_results=records) == [
        (2024, *scope, percent, *point)
        for scope in [(0, "RO"), (1, "")]
        for percent, point in enumerate(curve, 1)
    ]


def test_grade_spread(run):
    records = make_candidate_rows(
        (2024, "AB", 1, [2, 2, 6, 6]), (2024, "AB", 2, [9, -2])
    )
    assert run("grade_spread", candidate_results=records) == [
        *((2024, *scope, 5, 2, 2, 6, 6, 9, 6, approx(3)) for scope in NATION_AND_ALBA),
        (2024, 3, "1", 4, 2, 2, 4, 6, 6, 6, approx((16 / 3) ** 0.5)),
        (2024, 3, "2", 1, 9, 9, 9, 9, 9, 9, None),
    ]


def test_between_school_variance(run):
    records = make_candidate_rows(
        (2024, "AB", 1, [4, 6]),
        (2024, "AB", 2, [8, 10]),
        (2024, "B", 2, [7]),
        (2024, "B", None, [1]),
    )
    assert run("between_school_variance", candidate_results=records) == [
        (2024, 0, "RO", 5, 2, *map(approx, (4, 4 / 3, 8 / 3, 2 / 3))),
        (2024, 1, "AB", 4, 2, *map(approx, (5, 1, 4, 0.8))),
        (2024, 1, "B", 1, 1, 0, 0, 0, None),
    ]


def test_subject_correlation(run):
    marks = [
        {"ri": 4, "rf": 5, "mi": 5, "lmi": 7},
        {"ri": 6, "mi": 7, "lmi": 7},
        {"ri": 7, "mi": 6},
        {"ri": -2, "mi": 9},
    ]
    expected_pairs = [
        ("math_native", 2, 6, 7, None),
        ("romanian_math", 3, 6, 6, approx(0.5)),
        ("romanian_native", 2, 5.5, 7, None),
    ]
    actual = run(
        "subject_correlation",
        candidate_results=[{"county": "AB", **row} for row in marks],
    )
    assert actual == [
        (2024, *scope, *pair) for scope in NATION_AND_ALBA for pair in expected_pairs
    ]


def test_school_ranking(run):
    locations = {
        1: ("AB", "X"),
        2: ("AB", "X"),
        3: ("AB", None),
        4: (None, None),
        5: ("AB", "X"),
    }
    grades = {
        1: [8] * 9 + [8.04],
        2: [7] * 10,
        3: [8] * 10,
        4: [6] * 10,
        5: [10] * 9 + [-2],
    }
    registry = [
        school(code, county=location[0], locality=location[1])
        for code, location in locations.items()
    ]
    records = make_candidate_rows(
        *((2024, "B", code, school_grades) for code, school_grades in grades.items())
    )
    assert run(
        "school_ranking", candidate_results=records, school_registry=registry
    ) == [
        (2024, 1, None, "AB", "X", 10, 8, 1, 1, 1),
        (2024, 2, None, "AB", "X", 10, 7, 3, 3, 2),
        (2024, 3, None, "AB", None, 10, 8, 1, 1, 1),
        (2024, 4, None, None, None, 10, 6, 4, 1, 1),
    ]


def test_national_top_by_school(run):
    records = make_candidate_rows(
        (2024, "B", 1, [9, 9, 7]),
        (2024, "B", 2, [9, 6, 5, 4, 3, -2]),
        (2024, "B", 99, [10]),
    )
    registry = [school(1), school(2)]
    assert run(
        "national_top_by_school", candidate_results=records, school_registry=registry
    ) == [
        (2024, 1, None, 3, 2, 2, 3, 66.67),
        (2024, 2, None, 5, 1, 1, 1, 20),
    ]


def test_year_over_year(run):
    grades = {2020: [-2], 2021: [6, 8], 2022: [9, -2], 2024: [5]}
    rows = run(
        "year_over_year",
        candidate_results=make_candidate_rows(
            *((year, "AB", 1, year_grades) for year, year_grades in grades.items())
        ),
        school_registry=[school(1, year, school_name="A") for year in grades],
    )
    assert [row for row in rows if row[1] == 3] == [
        (2020, 3, "1", "A", 0, 0, False, None, None, None, None, None),
        (2021, 3, "1", "A", 2, 7, True, 2, -1, None, None, None),
        (2022, 3, "1", "A", 1, 9, True, -1, 1, 2, 1, 1),
        (2024, 3, "1", "A", 1, 5, False, None, None, None, None, None),
    ]


def test_distribution_shift(run):
    grades = {2020: [5, 7], 2021: [6, 8], 2022: [6, 6, 8, 8], 2023: [4, 6], 2025: [5]}
    shifts = {
        2021: (2, 2, 0.5, 5, "up"),
        2022: (4, 2, 0, 6, "none"),
        2023: (2, 4, 0.5, 4, "down"),
    }
    records = make_candidate_rows(
        *((year, "AB", 1, year_grades) for year, year_grades in grades.items())
    )
    assert run("distribution_shift", candidate_results=records) == [
        (year, *scope, *shifts[year])
        for year in shifts
        for scope in [*NATION_AND_ALBA, (3, "1")]
    ]


def test_unusual_school_jumps(run):
    before = {1: [4, 6], 2: [5, 5], 3: [4, 6], None: [5, 5]}
    after = {1: [8, 10], 2: [5, 5], 3: [5, 7], None: [4, 4]}
    grades_by_year = {2021: after, 2023: before, 2024: after}
    records = make_candidate_rows(
        *(
            (year, "B", code, grades * 5)
            for year in grades_by_year
            for code, grades in grades_by_year[year].items()
        )
    )
    # The national mean rises by 1 and school 1's mean by 4; its variance is 10/9 in both years.
    assert run("unusual_school_jumps", candidate_results=records) == [
        (2024, 1, 10, 10, 9, 5, approx(3 / (2 / 9) ** 0.5))
    ]


def test_equate_grades(run):
    records = make_candidate_rows(
        *((2024, "B", 1, [4, 6]), (2024, "B", None, [8, 10])),
        *((2022, "B", 1, [2, 3]), (2022, "B", 2, [5]), (2025, "B", 1, [-2])),
    )
    assert run("equate_grades", candidate_results=records) == [
        (2022, 1, 2, 2.5, 7),
        (2022, 2, 1, 5, 10),
        (2024, 1, 2, 5, 5),
    ]


def test_school_trends(run):
    grades = {2019: [5], 2020: [6], 2021: [7, 7.01], 2022: [7.01], 2024: [9]}
    records = make_candidate_rows(
        *((year, "B", 1, year_grades) for year, year_grades in grades.items())
    )
    assert run("school_trends", candidate_results=records) == [
        (2019, 1, 1, 5, 1, 5, 5, 0),
        (2020, 1, 1, 6, 2, 5.5, 6, 1),
        (2021, 1, 2, 7.01, 4, 6.25, 7.01, 2),
        (2022, 1, 1, 7.01, 4, 6.76, 7.01, 0),
        (2024, 1, 1, 9, 2, 8.01, 9, 0),
    ]


def test_league_table_moves(run):
    means = {2021: [5, 6, 7, 8, 9], 2023: [9, 9, 7, 6, 5], 2024: [9, 5, 7, 6, 8]}
    schools = [
        (year, code, mean) for year in means for code, mean in enumerate(means[year])
    ]
    assert run(
        "league_table_moves",
        candidate_results=make_candidate_rows(
            *((year, "B", code, [mean] * 10) for year, code, mean in schools)
        ),
        school_registry=[school(code, year) for year, code, _ in schools],
    ) == [
        (2024, 1, 1, 1, 50),
        (2024, 1, 5, 1, 50),
        (2024, 3, 3, 1, 100),
        (2024, 4, 4, 1, 100),
        (2024, 5, 2, 1, 100),
    ]
