"""Generators for raw tables in which nearly every row has an edge case or data quality issue.

All data is synthetic, including the deliberately malformed files. Values are sampled from small
pools, so duplicates, ties and key collisions are common. Years are not contiguous, and some
appear in only one table or contain only invalid rows.
"""

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from random import Random

from examtally.domain import MARK_FIELDS

COUNTIES = {"B": "BUCUREȘTI", "AB": "ALBA", "MS": "MUREȘ", "TM": "TIMIȘ"}

_YEARS = [2019, 2021, 2022, 2023, 2024]
_COUNTIES = ["B", "B", "B", "AB", "AB", "MS", "b", "AB ", "", None, "RO", "Ș", "101"]
_CODES = [101, 102, 103, 111, 201, 205, 290, 0, 4061210198, 4061210199, 10**10, -7]
_LOCALITIES = [
    *["AIUD"] * 4,
    "BUCUREŞTI SECTORUL 1",
    "BUCUREŞTI SECTORUL 2",
    "BUCUREȘTI SECTORUL 1",
    "BUCUREŞTI",
    "URBAN",
    "SAT: NOU",
    "",
    None,
]
_AREAS = ["URBAN", "URBAN", "RURAL", "RURAL", "RURAL", "Rural", "GLOBAL", "", None]
_SCHOOL_NAMES = [
    "Şcoala Nr. 1",
    "ȘCOALA NR.1",
    "Scoal Nr. 1",
    "Scoalo Nr. 1",
    "Scoala Nr. 2",
    "LICEUL Gama",
    " Liceul Gama",
    'colegiul "Alfa", filiala\nveche \\ 🏫',
    "„”",
    None,
]
_EDGE_CASE_MARKS = [
    None,
    -2,
    0,
    0.01,
    0.75,
    1,
    9.49,
    9.5,
    10,
    10.49,
    10.5,
    99.99,
    -99.99,
]
_START_TIME = datetime(2024, 7, 8, tzinfo=timezone.utc)


def _random_mark(rng: Random):
    return (
        rng.choice(_EDGE_CASE_MARKS) if rng.random() < 0.25 else rng.randint(20, 40) / 4
    )


def _random_result(rng: Random, year: int) -> dict:
    marks = {
        mark: _random_mark(rng)
        for mark in MARK_FIELDS
        if mark[-1] in "iv" or rng.random() < 0.4
    }
    return {
        "exam_year": year,
        "candidate_id": rng.choice(
            [None, "", "c1", "C1 ", "Ș", *(f"C{n}" for n in range(150))]
        ),
        "county": rng.choice(_COUNTIES),
        "school_id": rng.choice([None, 999, *_CODES, *[101, 102, 201] * 3]),
        **marks,
    }


def _random_registry_entry(rng: Random, year: int) -> dict:
    return {
        "exam_year": year,
        "county": rng.choice(_COUNTIES[2:6] + [None, ""]),
        "locality": rng.choice(_LOCALITIES),
        "village": rng.choice(["SAT 1", "SAT 2", "", None]),
        "area": rng.choice(_AREAS),
        "school_id": rng.choice([None, 998, 979, 300, 301, 302, *_CODES]),
        "school_name": rng.choice(_SCHOOL_NAMES),
        "address": rng.choice(["Str. Mare 1", "Str. Mică 2", "", None]),
    }


def _random_registry(rng: Random) -> list[dict]:
    """Generate registry rows, most of which recur each year so that versions span several years."""
    recurring_entries = [_random_registry_entry(rng, 0) for _ in range(20)]
    entries = []
    for year in [2016, *_YEARS]:
        entries += [
            {**entry, "exam_year": year}
            for entry in recurring_entries
            if rng.random() < 0.8
        ]
        entries += [_random_registry_entry(rng, year) for _ in range(5)]
    return entries + [
        {"exam_year": 2020, "school_id": None},
        {"exam_year": 2015, "school_id": 1},
    ]


def _random_records(rng: Random) -> list[dict]:
    records = [_random_result(rng, rng.choice(_YEARS)) for _ in range(1200)]
    records += [
        {
            "exam_year": 2015,
            "candidate_id": "only",
            "school_id": 1,
            "county": "B",
            "mev": 5,
        },
        {"exam_year": 2017, "candidate_id": None, "mev": 5},
        {"exam_year": 2018, "candidate_id": "absent", "school_id": 101, "mev": -2},
    ]
    record_ids = rng.sample(range(-50, 10_000), len(records))
    return [
        {**record, "record_id": record_id}
        for record, record_id in zip(records, record_ids)
    ]


def _random_updates(rng: Random) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(5_000), 600):
        offset = timedelta(hours=rng.choice([0, 1, 24, 168, 169, 336, 337]))
        published_at = (
            _START_TIME
            + offset
            + timedelta(microseconds=rng.choice([0, 0, 1, 999_999]))
        )
        delay = timedelta(
            seconds=rng.choice([1, 3600, 3600.000001, 900_000, 9_000_000])
        )
        change_kinds = [
            "initial",
            "initial",
            "appeal",
            "appeal",
            "withdrawal",
            "Withdrawal",
            None,
        ]
        updates.append(
            {
                **_random_result(rng, rng.choice([2024, 2024, 2024, 2023, 2030])),
                "update_id": update_id,
                "published_at": published_at if rng.random() < 0.9 else None,
                "received_at": published_at + delay,
                "change_kind": rng.choice(change_kinds),
            }
        )
    withdrawal = {
        "update_id": -1,
        "exam_year": 2031,
        "candidate_id": "C1",
        "change_kind": "withdrawal",
    }
    return (
        updates + rng.sample(updates, 60) + [{**withdrawal, "received_at": _START_TIME}]
    )


def _random_candidate_json(rng: Random) -> str:
    records = []
    for row_number in range(rng.randrange(40)):
        result = _random_result(rng, 0)
        code = result["school_id"]
        record = {
            "nr": row_number,
            "name": result["candidate_id"],
            "county": result["county"],
            "schoolCode": rng.choice([code, code, f"00{code}", f" {code}", "fără cod"]),
            **{
                mark: rng.choice(
                    [result[mark]] * 6 + [str(result[mark]), 7.005, 100, "-", [1]]
                )
                for mark in MARK_FIELDS
                if mark in result
            },
        }
        records.append(dict(rng.sample(list(record.items()), len(record))))
    return json.dumps(
        records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_candidate_files(rng: Random) -> list[dict]:
    valid_names = ["b-candidate.json", "ab-candidate.json"] * 3
    invalid_names = ["B-candidate.json", "xx-candidate.json", "b-candidate.json.bak"]
    files = [
        (
            rng.choice([2023, 2024]),
            rng.choice(valid_names + invalid_names),
            _random_candidate_json(rng),
        )
        for _ in range(24)
    ]
    malformed_texts = [
        None,
        "",
        "<html>Busy</html>",
        '[{"name": "C1"}',
        '{"name": "C1"}',
        "[1]",
        "[] []",
    ]
    files += files[:6] + [(2024, "ab-candidate.json", text) for text in malformed_texts]
    files += [(2024, "ms-candidate.json", "[]"), (2026, "b-candidate.json", None)]
    return [
        {
            "exam_year": year,
            "file_name": name,
            "file_text": text,
            "fetched_at": _START_TIME + timedelta(days=rng.randrange(6)),
        }
        for year, name, text in rng.sample(files, len(files))
    ]


def _random_registry_csv(rng: Random) -> str:
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO(newline="")
    buffer.write(
        line_ending.join(
            ['﻿Titlu "deschis', "", ",B,X,,,,,X,,URBAN,,101,,Fals", "cap", ""]
        )
    )
    writer = csv.writer(buffer, lineterminator=line_ending)
    for entry in (_random_registry_entry(rng, 0) for _ in range(10)):
        fields = [""] * 16
        fields[1], fields[2], fields[7] = (
            entry["county"],
            entry["locality"],
            entry["village"],
        )
        fields[9], fields[13] = entry["area"], entry["school_name"]
        fields[11] = rng.choice(["{}", "00{}", " {} ", "{}x"]).format(
            entry["school_id"]
        )
        writer.writerow(fields[: rng.choice([0, 3, 12, 15, 15, 15, 15, 15, 16])])
    return buffer.getvalue() + rng.choice(["", "Sfârşit"])


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    code_remaps = [
        {
            "exam_year": year,
            "old_id": rng.choice(_CODES),
            "new_id": rng.choice([5, *_CODES]),
        }
        for year in _YEARS * 5
    ]
    extra_schools = [
        {
            **_random_registry_entry(rng, year),
            "school_id": rng.choice(_CODES),
            "school_type": rng.choice(["liceu", "scoala", "", None]),
        }
        for year in _YEARS * 3
    ]
    entity_ids = [
        "RO",
        "RO:URBAN",
        "RO:",
        "B",
        "AB:URBAN",
        "AB:AIUD",
        "101",
        "0101",
        "ro",
        "",
        None,
    ]
    chart_selections = [
        {
            "exam_year": rng.choice([2000, *_YEARS]),
            "metric": rng.choice(["mean", "n10", "m50", "MEAN", "present", None]),
            "entity_ids": rng.choices(entity_ids, k=rng.randrange(9)) if i else None,
        }
        for i in range(30)
    ]
    registry_files = [
        (year, _random_registry_csv(rng))
        for year in (2022, 2023, 2023, 2024, 2024, 2024)
    ]
    registry_files += [(2024, None), (2024, "only\nthree\nlines,B")]
    return {
        "candidate_results": _random_records(rng),
        "school_registry": _random_registry(rng),
        "code_remaps": code_remaps,
        "extra_schools": extra_schools,
        "counties": list(COUNTIES.items()),
        "result_updates": _random_updates(rng),
        "candidate_files": _random_candidate_files(rng),
        "registry_files": [
            {"exam_year": year, "file_text": text} for year, text in registry_files
        ],
        "chart_selections": chart_selections,
    }
