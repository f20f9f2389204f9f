"""Test that files split across tasks yield the same rows as whole-file reads.

All malformed input in these tests is synthetic.
"""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from examtally.operators.counties import official_counties
from examtally.plans.ingest import Delivery, ingest
from examtally.sources import candidate_json, large_files
from examtally.sources.candidate_json import (
    parse_candidate_files,
    get_parsed_records,
    get_rejected_files,
    scan_candidate_files,
)
from examtally.sources.delivered_files import WHOLE_FILE_SETTING
from examtally.sources.large_files import assemble_chunks
from examtally.sources.registry_csv import scan_registry_files, scan_school_csv
from tests import worked_example
from tests.comparing import assert_same_rows
from tests.tables import collect_sorted_rows

YEARS = [2024]
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@pytest.fixture(autouse=True)
def short_splits(configure, monkeypatch):
    """Shrink input splits and blocks so their boundaries fall in every parsing context."""
    configure("spark.sql.files.maxPartitionBytes", "997")
    configure("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(large_files, "PIECES_PER_BLOCK", 3)


def write_input_files(root: Path, file_name: str, texts) -> str:
    for index, text in enumerate(texts):
        folder = root / "2024" / f"{index:03}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / file_name).write_bytes(text.encode())
    return str(root)


def parse_results(spark, root: str, whole_file_bytes: int):
    files_df, pieces_df = scan_candidate_files(spark, root, YEARS, whole_file_bytes)
    return parse_candidate_files(files_df, official_counties(spark), pieces_df)


def random_text(rng: random.Random, alphabet: str) -> str:
    return "".join(rng.choices(alphabet, k=rng.randrange(7)))


def test_split_registry_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    records = [
        [random_text(rng, 'aŞ,""\n\n\r 🏫') for _ in range(15)] for _ in range(150)
    ]
    records[70][13] = "a line of a long name\r\n" * 200
    csv.writer(buffer).writerows(records)
    preamble = (
        BYTE_ORDER_MARK
        + '"open quote\n'
        + "long title " * 200
        + "\n,XX,like a record\r\n\n"
    )
    fuzzed_texts = (
        "\n" * 4 + "".join(rng.choices('",,\n\r a', k=300)) for _ in range(20)
    )
    unescaped_quote_text = '\n\n\n\n,AB,5" SAT\n\n\r\n,B,"x"y"\n,MS'
    root = write_input_files(
        tmp_path,
        "schools.csv",
        [preamble + buffer.getvalue(), unescaped_quote_text, "a\nb", *fuzzed_texts],
    )

    files_df, pieces_df = scan_registry_files(spark, root, YEARS, whole_file_bytes=0)
    first_file_df = pieces_df.filter("file_id LIKE '%/000/%'")
    assert (
        files_df.isEmpty()
        and first_file_df.select(spark_partition_id()).distinct().count() > 15
    )
    split_df = scan_school_csv(spark, root, YEARS, whole_file_bytes=0)
    assert_same_rows(split_df, scan_school_csv(spark, root, YEARS))
    names = collect_sorted_rows(
        split_df.filter("file_id LIKE '%/000/%'"), "record_no", "school_name"
    )
    assert names == [
        (record_no, record[13] or None) for record_no, record in enumerate(records, 1)
    ]


def test_result_files_are_parsed_in_chunks_but_rejected_as_a_whole(spark, tmp_path):
    rng = random.Random(2)
    records = [
        {
            "name": random_text(rng, 'a}}{"\\\n[],Ş'),
            "extra": {"a": [{}, {"b": "}"}]},
            "mev": n % 10,
        }
        for n in range(120)
    ]
    text = json.dumps(records)
    record_json = '{"name": "C1"}'
    valid_texts = [
        text,
        json.dumps(records[:20], indent=2, ensure_ascii=False) + "\r\n",
        "[]",
        "[{}]",
    ]
    array_body = ",".join([record_json] * 9)
    malformed_texts = [
        *(
            f"[{array_body}",
            f"[{array_body},]",
            f"[{array_body}] x",
            f"[{array_body}]}}",
            f"[{array_body}]]",
        ),
        f"{BYTE_ORDER_MARK}[{array_body}]",
        *(
            f"[{array_body}{separator}{array_body}]"
            for separator in (" ", ",,", ",null,", ",1,", "],[", ',{"a": },', "[")
        ),
        *(
            f'{{"data": [{array_body}]}}',
            f"[[{array_body}]]",
            f'[{array_body},{{"name": "cut',
            "<html></html>",
            "}",
        ),
    ]
    root = write_input_files(
        tmp_path, "ab-candidate.json", [*valid_texts, *malformed_texts]
    )
    write_input_files(tmp_path, "xx-candidate.json", [f"[{array_body}]"])

    split_df = parse_results(spark, root, 0)
    whole_file_df = parse_results(spark, root, 10**6)
    assert_same_rows(get_parsed_records(split_df), get_parsed_records(whole_file_df))
    assert_same_rows(get_rejected_files(split_df), get_rejected_files(whole_file_df))
    assert get_rejected_files(split_df).count() == len(malformed_texts) + 1
    names = collect_sorted_rows(
        split_df.filter("file_id LIKE '%/000/ab%'"), "record_no", "candidate_id"
    )
    assert names == [
        (record_no, record["name"]) for record_no, record in enumerate(records, 1)
    ]


def test_chunks_are_bounded_in_size_and_reassemble_to_input(spark, tmp_path):
    text = json.dumps([{"name": f"C{index}"} for index in range(500)])
    _, pieces_df = scan_candidate_files(
        spark, write_input_files(tmp_path, "b-candidate.json", [text]), YEARS, 0
    )
    chunks = collect_sorted_rows(
        assemble_chunks(pieces_df, candidate_json._JSON_SYNTAX),
        "file_id.chunk",
        "file_text",
    )
    assert "".join(chunk for _, chunk in chunks) == text
    assert max(len(chunk) for _, chunk in chunks) < 80


def test_oversized_or_unterminated_record_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 300)
    root = write_input_files(
        tmp_path, "b-candidate.json", [json.dumps({"data": [{"name": "C"}] * 100})]
    )
    assert collect_sorted_rows(parse_results(spark, root, 0), "reason") == [
        ("record_too_long",)
    ]
    write_input_files(
        tmp_path, "schools.csv", ['\n\n\n\n,AB,"never closed\n' + ",B,ORAS\n" * 100]
    )
    with pytest.raises(Exception, match="quotes are never closed"):
        scan_school_csv(spark, root, YEARS, whole_file_bytes=0)


def test_ingest_handles_small_and_large_files_together(spark, tmp_path, configure):
    source = worked_example.write_delivery(tmp_path / "in")
    Path(source, "2024", "tm-candidate.json").write_text(
        '[{"name": "101-0"}, {"name": "T"}]'
    )
    configure(WHOLE_FILE_SETTING, "100")
    delivery = Delivery.from_folder(spark, source, YEARS)
    assert (delivery.registry_files.count(), delivery.candidate_files.count()) == (0, 1)
    warehouse = ingest(delivery, YEARS, str(tmp_path / "out"))
    assert (warehouse.schools.read().count(), warehouse.candidates.read().count()) == (
        7,
        19,
    )
    duplicates = collect_sorted_rows(
        warehouse.quarantine("records").read(), "candidate_id", "record_no", "mev"
    )
    assert duplicates == [("101-0", 1, None)]
