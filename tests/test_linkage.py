"""Test record linkage of recoded schools, evaluated on held-out code remaps."""

import pytest
from pyspark.sql.functions import col

from examtally import schemas
from examtally.models.linkage import (
    candidate_pairs,
    build_code_timeline,
    link_recoded_schools,
)
from examtally.plain_sql import expand
from examtally.plans.exam_data import ExamData
from tests.comparing import run_sql
from tests.tables import collect_sorted_rows, table

# Remaps whose new code is not yet in the registry but appears in candidate results. The other
# remaps are either mergers into an existing school or data errors.
RECODINGS_SQL = """
    SELECT p.* FROM {{effective_remaps}} p
    ANTI JOIN school_registry e ON e.exam_year = p.exam_year AND e.school_id = p.new_id
    SEMI JOIN candidate_results c ON c.exam_year = p.exam_year AND c.school_id = p.new_id
"""


def test_recovers_held_out_remaps(spark, large_dir, tmp_path):
    data = ExamData(spark, large_dir)
    train_remaps_df = data.remaps.filter(col("old_id") % 2 == 0)
    links_df = link_recoded_schools(
        data.entries, train_remaps_df, data.records, str(tmp_path / "model")
    )
    rows = collect_sorted_rows(
        links_df.filter("status = 'proposed'"), "exam_year", "old_id", "new_id"
    )
    proposed = {(year, old_id): new_id for year, old_id, new_id in rows}
    assert (
        len(rows) == len(proposed) == len({(year, new_id) for year, _, new_id in rows})
    )

    recodings = run_sql(expand(RECODINGS_SQL), large_dir).to_pylist()
    held_out = {
        (r["exam_year"], r["old_id"]): r["new_id"] for r in recodings if r["old_id"] % 2
    }
    predicted_keys = held_out.keys() & proposed.keys()
    correct_count = sum(proposed[key] == held_out[key] for key in predicted_keys)
    assert len(held_out) > 100
    assert correct_count >= 0.9 * len(held_out)
    assert correct_count >= 0.98 * len(predicted_keys)


def entry(year, school_id, name, street):
    location = {"county": "AB", "locality": "AIUD", "address": f"Strada {street}"}
    return {"exam_year": year, "school_id": school_id, "school_name": name, **location}


@pytest.fixture
def links_beside_examples(spark, tmp_path):
    """Return a function that links registry entries with a model trained on twelve known remaps."""

    def run_linkage(entries, used_codes, *extra_cols):
        remaps = []
        for index, letter in enumerate("abcdefghijkl", 11):
            old_id = 1_000_000 + index * 101
            new_id = 2_000_000 + index * 101
            entries += [
                entry(2023, old_id, letter * 9, letter * 7),
                entry(2024, new_id, letter * 9, letter * 7),
            ]
            remaps.append({"exam_year": 2023, "old_id": old_id, "new_id": new_id})
        used_codes = [*used_codes, remaps[0]["new_id"]]
        records = [{"exam_year": 2023, "school_id": code} for code in used_codes]
        links_df = link_recoded_schools(
            table(spark, schemas.SCHOOL_REGISTRY, entries),
            table(spark, schemas.CODE_REMAPS, remaps),
            table(spark, schemas.CANDIDATE_RESULTS, records),
            str(tmp_path / "model"),
        )
        rows = collect_sorted_rows(links_df, "old_id", "new_id", "status", *extra_cols)
        training_links = [
            (remap["old_id"], remap["new_id"], "patched") for remap in remaps
        ]
        assert [row[:3] for row in rows[-12:]] == training_links
        return rows[:-12]

    return run_linkage


def test_links_renamed_school_but_not_unrelated_schools_with_same_name(
    links_beside_examples,
):
    entries = [
        entry(2023, 7_771, "Scoala Veche", "Vii"),
        entry(2024, 7_772, "Liceul Nou", "Vii"),
    ]
    entries += [
        entry(2023, 12_345, "Scoala", "Lunga"),
        entry(2024, 98_760, "Scoala", "Pietii 120"),
    ]
    assert links_beside_examples(entries, [7_772]) == [(7_771, 7_772, "proposed")]


def test_breaks_ties_between_new_codes_by_usage_then_code_similarity(
    links_beside_examples,
):
    codes_by_name = {
        "Folosita": (111_111, 222_222, 333_333),
        "Apropiata": (555_511, 444_444, 555_599),
        "Nehotarata": (666_666, 777_777, 888_888),
    }
    entries = [
        entry(year, code, name, name)
        for name, codes in codes_by_name.items()
        for year, code in zip((2023, 2024, 2024), codes)
    ]
    assert links_beside_examples(entries, [333_333]) == [
        (111_111, 333_333, "proposed"),
        (555_511, 555_599, "recoded"),
        (666_666, 777_777, "ambiguous"),
        (666_666, 888_888, "ambiguous"),
    ]


def test_reports_all_ambiguous_schools_without_cartesian_product(links_beside_examples):
    old_ids = [111_111, 222_222, 333_333]
    new_ids = [666_666, 777_777, 888_888, 999_999]
    entries = [
        entry(2023 + (code in new_ids), code, "Nehotarata", "Lata")
        for code in (*old_ids, *new_ids)
    ]
    links = links_beside_examples(entries, [], "tied_group", "tied_partners")
    assert len(links) == 3 + 4 - 1
    assert ({link[0] for link in links}, {link[1] for link in links}) == (
        {*old_ids},
        {*new_ids},
    )
    assert {link[2:] for link in links} == {("ambiguous", links[0][3], 4)}


def test_candidate_pairs_scale_linearly_when_all_schools_have_identical_attributes(
    spark,
):
    entries = [
        entry(2023 + n % 2, n * 7_654_321, "Scoala", "Mare") for n in range(1000)
    ]
    records_df = table(spark, schemas.CANDIDATE_RESULTS, [])
    remaps_df = table(spark, schemas.CODE_REMAPS, [])
    timeline_df = build_code_timeline(
        table(spark, schemas.SCHOOL_REGISTRY, entries), records_df
    )
    pairs_df = candidate_pairs(
        timeline_df, remaps_df.withColumnRenamed("new_id", "patched_id")
    )
    assert collect_sorted_rows(pairs_df, "old_id") == [
        (n * 7_654_321,) for n in range(0, 1000, 2)
    ]


def test_random_remaps_produce_no_links(dirty, tmp_path):
    model_path = str(tmp_path / "model")
    assert link_recoded_schools(
        dirty.entries, dirty.remaps, dirty.records, model_path
    ).isEmpty()
