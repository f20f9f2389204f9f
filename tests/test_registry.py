"""Test school history, code chain resolution and duplicate name detection on edge cases."""

from random import Random

import pytest

from examtally import schemas
from examtally.catalog import discover_queries
from examtally.plain_sql import plain_sql
from examtally.registry.codes import resolve_code_chains
from examtally.registry.duplicates import duplicate_school_names
from examtally.registry.history import VERSIONED_COLUMNS, SchoolHistory
from tests.comparing import assert_same_rows, run_sql
from tests.tables import collect_sorted_rows, table, write_raw_tables


def test_history_extends_closes_opens_and_corrects_versions(spark, tmp_path):
    def make_schools_df(names_by_year):
        rows = [
            {"exam_year": year, "school_id": code, "school_name": name}
            for year, names in names_by_year.items()
            for code, name in names.items()
        ]
        return table(spark, schemas.SCHOOLS, rows)

    def collect_versions():
        return collect_sorted_rows(history.read().drop(*VERSIONED_COLUMNS))

    history = SchoolHistory(spark, str(tmp_path))
    history.rebuild(
        make_schools_df(dict.fromkeys([2022, 2023], {1: None, 2: "old", 3: "closing"}))
    )
    for _ in range(2):
        history.merge_year(make_schools_df({2024: {1: None, 2: "renamed"}}), 2024)
        assert collect_versions() == [
            (1, 1, 2022, 2024, True),
            (2, 1, 2022, 2023, False),
            (2, 2, 2024, 2024, True),
            (3, 1, 2022, 2023, False),
        ]

    history.merge_year(make_schools_df({2023: {2: "renamed"}}), 2023)
    assert collect_versions() == [
        (1, 1, 2022, 2022, False),
        (1, 2, 2024, 2024, True),
        (2, 1, 2022, 2022, False),
        (2, 2, 2023, 2024, True),
        (3, 1, 2022, 2022, False),
    ]


def test_resolves_long_cyclic_code_chain(spark):
    remaps = [(step, 1950 + step, step % 10, (step + 1) % 10) for step in range(70)]
    chains_df = resolve_code_chains(table(spark, schemas.CODE_REMAPS, remaps))
    expected = [(1950 + step, 0, 2019, 70 - step) for step in range(70)]
    assert (
        collect_sorted_rows(chains_df, "exam_year", "final_id", "final_year", "hops")
        == expected
    )


def test_very_long_names_are_compared_without_truncation(spark):
    name = "".join(Random(0).choices("abcdefgh", k=200_000))
    variants = [
        name + "x",
        name + "y",
        name[:100_000] + name[100_001:] + "x",
        name + "zz",
    ]
    rows = [
        {"school_id": code, "county": "B", "locality": "X", "school_name": variant}
        for code, variant in enumerate(variants)
    ]
    pairs_df = duplicate_school_names(table(spark, schemas.SCHOOL_REGISTRY, rows))
    assert collect_sorted_rows(pairs_df, "school_id", "other_id", "distance") == [
        (0, 1, 1),
        (0, 2, 1),
    ]


@pytest.mark.parametrize(
    "name", ["duplicate_school_names", "suggest_code_remaps", "school_identity_groups"]
)
def test_matching_equals_all_pairs_comparison_in_large_locality(spark, tmp_path, name):
    rng = Random(0)
    entries = [
        {
            "school_id": code,
            "county": "B",
            "locality": "X",
            "school_name": "".join(rng.choices("aĂb1 ", k=rng.randrange(7))),
            "address": rng.choice(["here", "there"]),
        }
        for code in rng.choices(range(1000), k=400)
    ]
    records = [{"school_id": rng.randrange(1000)} for _ in range(300)]
    data_dir = write_raw_tables(
        tmp_path, school_registry=entries, candidate_results=records
    )
    expected = run_sql(plain_sql(name), data_dir)
    assert expected.num_rows > 300
    assert_same_rows(discover_queries()[name](spark, data_dir), expected)
