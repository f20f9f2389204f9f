"""Test the cleaning rules that turn raw records and registry entries into candidates and schools."""

import pytest

from examtally import schemas
from examtally.errors import ConstraintError
from examtally.operators.candidates import (
    audit_appeals,
    resolve_appeals,
    split_rejected_records,
)
from examtally.operators.constraints import enforce_constraints
from examtally.operators.patches import (
    classify_school,
    normalize_sector,
    patch_registry,
    rejected_entries,
)
from tests.tables import collect_sorted_rows, table


def test_final_mark_overrides_initial_mark_unless_null_or_zero(spark):
    marks = [
        (8, 8.5, 8.5),
        (8, None, None),
        (8, None, 0),
        (8, 8.5, None),
        (-2, None, -2),
    ]
    rows = [dict(zip(("ri", "ra", "rf"), values)) for values in marks]
    records_df = table(spark, schemas.CANDIDATE_RESULTS, rows)
    assert collect_sorted_rows(
        resolve_appeals(records_df), "record_id", "romanian", "romanian_initial"
    ) == [
        (1, 8.5, 8),
        (2, 8, None),
        (3, 8, None),
        (4, 8, None),
        (5, -2, -2),
    ]
    assert collect_sorted_rows(audit_appeals(records_df), "record_id") == [(4,), (5,)]


def test_rejects_later_duplicates_and_null_keys(spark):
    rows = [{"candidate_id": code} for code in ("A", "a", "A", None, None, "A")]
    rows.append({"candidate_id": "A", "exam_year": 2023})
    _, rejected_df = split_rejected_records(
        table(spark, schemas.CANDIDATE_RESULTS, rows)
    )
    assert collect_sorted_rows(rejected_df, "record_id", "reason") == [
        (3, "duplicate_key"),
        (4, "null_key"),
        (5, "null_key"),
        (6, "duplicate_key"),
    ]


def test_valid_and_rejected_counts_sum_to_input_count(dirty, as_if_large):
    _, rejected_df = split_rejected_records(dirty.records)
    assert dirty.candidates.count() + rejected_df.count() == dirty.records.count()

    rejected_df = rejected_entries(dirty.entries, dirty.remaps, dirty.extra_schools)
    input_count = dirty.entries.count() + dirty.extra_schools.count()
    assert dirty.patched.count() + rejected_df.count() == input_count


def test_normalize_sector_strips_only_cedilla_spelling_of_bucharest(spark):
    localities = ["BUCUREŞTI SECTORUL 1", "BUCUREŞTI", "BUCUREȘTI SECTORUL 1", None]
    rows = [{"locality": locality, "village": "X"} for locality in localities]
    normalized_df = normalize_sector(table(spark, schemas.SCHOOL_REGISTRY, rows))
    assert collect_sorted_rows(normalized_df, "entry_id", "locality", "village") == [
        (1, "SECTORUL 1", "SECTORUL 1"),
        (2, "", ""),
        (3, "BUCUREȘTI SECTORUL 1", "X"),
        (4, None, "X"),
    ]


def test_classifies_high_schools_by_name_prefix(spark):
    expected = dict.fromkeys(["LICEUL A", "cOLEGIULx"], "liceu")
    expected |= dict.fromkeys(
        [" Liceul A", "Liceu A", "Scoala\nLiceul", "LİCEUL", None], "scoala"
    )
    entries_df = table(
        spark, schemas.SCHOOL_REGISTRY, [{"school_name": name} for name in expected]
    )
    assert (
        dict(
            collect_sorted_rows(
                classify_school(entries_df), "school_name", "school_type"
            )
        )
        == expected
    )


def test_patches_apply_once_and_registry_takes_precedence(spark):
    entries = [
        {"school_id": code, "school_name": f"was {code}"} for code in (1, 2, 3, 4, None)
    ]
    remaps = [
        (1, 2024, 1, 2),
        (2, 2024, 2, 5),
        (3, 2024, 1, 9),
        (4, 2024, 3, 4),
        (5, 2023, 4, 8),
    ]
    extras = [{"school_id": code, "school_name": "added"} for code in (5, 6)]
    inputs = (
        table(spark, schemas.SCHOOL_REGISTRY, entries),
        table(spark, schemas.CODE_REMAPS, remaps),
        table(spark, schemas.EXTRA_SCHOOLS, extras),
    )
    assert collect_sorted_rows(
        patch_registry(*inputs), "school_id", "school_name", "origin"
    ) == [
        (2, "was 1", "remapped"),
        (4, "was 4", "registry"),
        (5, "was 2", "remapped"),
        (6, "added", "added"),
    ]
    assert collect_sorted_rows(rejected_entries(*inputs), "school_id", "reason") == [
        (None, "null_key"),
        (3, "code_taken"),
        (5, "code_taken"),
    ]


@pytest.mark.parametrize(
    ("second", "rule"),
    [
        ((1, "B"), "duplicate_key"),
        ((None, "B"), "null_key"),
        ((2, None), "null_county"),
    ],
)
def test_constraint_error_names_violated_rule(spark, second, rule):
    schools_df = table(
        spark, "school_id bigint, county string, exam_year int", [(1, "B"), second]
    )
    with pytest.raises(ConstraintError, match=rule):
        enforce_constraints(schools_df, "school_id", required=["county"])
