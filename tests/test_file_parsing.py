"""Test the CSV and JSON readers against output from Python's standard library writers.

All malformed input in these tests is synthetic.
"""

import csv
import io
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from examtally import schemas
from examtally.operators.counties import official_counties
from examtally.sources.candidate_json import (
    parse_candidate_files,
    get_parsed_records,
    read_candidate_files,
    get_rejected_files,
    scan_candidate_json,
)
from examtally.sources.hand_kept import scan_code_remaps, scan_counties
from examtally.sources.registry_csv import (
    FIELD_POSITIONS,
    read_registry_files,
    scan_school_csv,
)
from tests import worked_example
from tests.tables import collect_sorted_rows, table

PREAMBLE = "title\n\nnote\nheader\n"
TEXT_FIELDS = {
    name: position for name, position in FIELD_POSITIONS.items() if name != "school_id"
}

edge_case_text = st.text(alphabet='aŞ,"\n\r \\#\t🏫', max_size=6)


def parse_registry(spark, *texts):
    rows = [{"file_text": text} for text in texts]
    return read_registry_files(table(spark, schemas.REGISTRY_FILES, rows))


def make_result_files_df(spark, *texts, name="ab-candidate.json"):
    rows = [{"file_name": name, "file_text": text} for text in texts]
    return table(spark, schemas.CANDIDATE_FILES, rows)


def parse_results(spark, *texts):
    return read_candidate_files(
        make_result_files_df(spark, *texts), official_counties(spark)
    )


@given(
    records=st.lists(
        st.lists(edge_case_text, min_size=2, max_size=17), min_size=20, max_size=40
    ),
    mark=st.sampled_from(["", "﻿"]),
)
def test_csv_writer_output_round_trips(spark, records, mark):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)
    expected = [
        (
            record_no,
            *(
                (record[position:] or [""])[0] or None
                for position in TEXT_FIELDS.values()
            ),
        )
        for record_no, record in enumerate(records, 1)
    ]
    parsed_df = parse_registry(spark, mark + PREAMBLE + buffer.getvalue())
    assert collect_sorted_rows(parsed_df, "record_no", *TEXT_FIELDS) == expected


def test_preamble_lines_are_skipped_regardless_of_content(spark):
    text = '"open quote\n\n,XX,looks like a record\r\n\n,AB\n\n\r\n \n,B'
    parsed_df = parse_registry(spark, text, "too\nshort,XX", None)
    assert collect_sorted_rows(parsed_df, "record_no", "county") == [
        (1, "AB"),
        (2, None),
        (3, "B"),
    ]


def test_registry_codes_must_be_ascii_digits(spark):
    codes = {"0101": 101, " 7 ": 7, "9" * 18: 10**18 - 1}
    codes |= dict.fromkeys(["0" * 19, "1 2", "-1", "+1", "1.0", "\t1", "١٢", '"5\n"'])
    text = PREAMBLE + "".join(f"{',' * 11}{code}\n" for code in codes)
    expected = list(enumerate(codes.values(), 1))
    assert (
        collect_sorted_rows(parse_registry(spark, text), "record_no", "school_id")
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_name = 'a "b",\r\n' * 100_000
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([[""] * 13 + [long_name], ["", "AB"]])
    parsed_df = parse_registry(spark, PREAMBLE + buffer.getvalue())
    assert collect_sorted_rows(parsed_df, "county", "school_name") == [
        (None, long_name),
        ("AB", None),
    ]


def test_unescaped_quote_inside_field_does_not_consume_later_records(spark):
    parsed_df = parse_registry(spark, PREAMBLE + ',AB,5" SAT\n,B,ORAS\n')
    assert collect_sorted_rows(parsed_df, "county", "locality") == [
        ("AB", '5" SAT'),
        ("B", "ORAS"),
    ]


def test_invalid_mark_becomes_null_without_dropping_record(spark):
    marks = {"7.005": 7.01, '"7.005"': 7.01, "-2.345": -2.35}
    marks |= {"1e1": 10, "0.0001": 0, "99.99": 99.99}
    marks |= dict.fromkeys(
        ["100", "1e999", '"-"', '""', '"7,5"', '"NaN"', "true", "[7]", "{}"]
    )
    text = "[" + ",".join(f'{{"name": "C", "mev": {mark}}}' for mark in marks) + "]"
    expected = [
        (record_no, "C", value) for record_no, value in enumerate(marks.values(), 1)
    ]
    assert (
        collect_sorted_rows(
            parse_results(spark, text), "record_no", "candidate_id", "mev"
        )
        == expected
    )


def test_result_school_codes_may_be_quoted_or_unquoted(spark):
    codes = [4061210198, "0101", " 101", "101\n", 101.5, -1, "fără cod", None]
    text = json.dumps([{"schoolCode": code, "unused": {"name": 1}} for code in codes])
    parsed_rows = collect_sorted_rows(
        parse_results(spark, text), "record_no", "school_id"
    )
    assert [code for _, code in parsed_rows] == [4061210198, 101, *[None] * 6]


def test_result_file_must_be_a_single_complete_array_of_objects(spark):
    record = '{"name": "C1"}'
    malformed_texts = [
        *(
            "",
            "null",
            "<html></html>",
            record,
            f"[{record}",
            f"[{record},]",
            f"[{record}] x",
        ),
        *(
            f"[{record}]]",
            f"[{record}],[{record}]",
            f"[{record}, null]",
            f"[{record}, 1]",
        ),
        *(
            f"[[{record}]]",
            "[{'name': 'C1'}]",
            '[{"mev": NaN}]',
            '[{"schoolCode": 0101}]',
        ),
    ]
    files_df = make_result_files_df(
        spark, f" [ {record} ]\r\n", "[]", None, *malformed_texts
    )
    parsed_df = parse_candidate_files(files_df, official_counties(spark))
    records_df = get_parsed_records(parsed_df)
    rejected_df = get_rejected_files(parsed_df)
    assert collect_sorted_rows(records_df, "file_id", "candidate_id") == [(1, "C1")]
    reasons = ["no_text", *["not_an_array_of_objects"] * len(malformed_texts)]
    assert collect_sorted_rows(rejected_df, "file_id", "reason") == list(
        enumerate(reasons, 3)
    )


@pytest.mark.parametrize(
    "name", ["AB-candidate.json", "xx-candidate.json", "b-candidate.json.bak"]
)
def test_files_not_named_after_a_county_are_rejected(spark, name):
    files_df = make_result_files_df(spark, '[{"name": "C1"}]', name=name)
    parsed_df = parse_candidate_files(files_df, official_counties(spark))
    records_df = get_parsed_records(parsed_df)
    rejected_df = get_rejected_files(parsed_df)
    assert records_df.isEmpty()
    assert collect_sorted_rows(rejected_df, "reason") == [("stray_name",)]


def test_only_requested_year_folders_are_scanned(spark, tmp_path):
    worked_example.write_delivery(tmp_path, 2023)
    root = worked_example.write_delivery(tmp_path, 2024)
    assert (
        collect_sorted_rows(scan_school_csv(spark, root, [2024]), "exam_year")
        == [(2024,)] * 7
    )
    assert (
        collect_sorted_rows(scan_candidate_json(spark, root, [2023]), "exam_year")
        == [(2023,)] * 18
    )


def test_reference_files_are_optional_but_must_be_well_formed(spark, tmp_path):
    assert scan_code_remaps(spark, str(tmp_path)).isEmpty()
    assert scan_counties(spark, str(tmp_path)).count() == 42
    (tmp_path / "counties.csv").write_text("county,county_name\nZZ,ZETA\n")
    assert collect_sorted_rows(scan_counties(spark, str(tmp_path))) == [("ZZ", "ZETA")]
    (tmp_path / "code_remaps.csv").write_text(
        "remap_id,exam_year,old_id,new_id\n1,2024,29O,205\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        scan_code_remaps(spark, str(tmp_path)).collect()
