"""Test indexing externally written WARC files and reading their records through the index.

The records in this file are synthetic, and some are intentionally corrupted.
"""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from examtally.llm.warc import WarcArchive
from tests.llm.corpus import to_multiset

SMALL = b"<p>one\r\n\r\ntwo</p>"
LARGE = random.Random(0).randbytes(300_000)
HTTP_CONTENT_TYPE = "Content-Type: application/http; msgtype=response"
HTTP_OK_RESPONSE = b"HTTP/1.1 200 OK\r\n\r\n"


def record(record_type: str, name: str, block: bytes, *extra_headers: str) -> bytes:
    headers = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:test:{name}>",
        f"WARC-Target-URI:\r\n <http://example.org/{name}>",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return b"\r\n\r\n".join(["\r\n".join(headers).encode(), block, b""])


def payload_digest_header(payload: bytes) -> str:
    return f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


FIRST_FILE_RECORDS = [
    record("warcinfo", "info", b"software: none"),
    record("request", "asked", b"GET / HTTP/1.1\r\n\r\n"),
    record(
        "response",
        "small",
        HTTP_OK_RESPONSE + SMALL,
        HTTP_CONTENT_TYPE,
        payload_digest_header(SMALL),
    ),
    record("response", "large", HTTP_OK_RESPONSE + LARGE, HTTP_CONTENT_TYPE),
    record(
        "response",
        "cut",
        HTTP_OK_RESPONSE + LARGE[:9],
        HTTP_CONTENT_TYPE,
        payload_digest_header(LARGE),
        "WARC-Truncated: length",
    ),
]
SECOND_FILE_RECORDS = [
    record(
        "revisit",
        "again",
        HTTP_OK_RESPONSE,
        HTTP_CONTENT_TYPE,
        payload_digest_header(SMALL),
        "WARC-Refers-To: <urn:test:small>",
    ),
    record(
        "revisit",
        "lost",
        HTTP_OK_RESPONSE,
        HTTP_CONTENT_TYPE,
        "WARC-Refers-To: <urn:test:elsewhere>",
    ),
    record("revisit", "unnamed", HTTP_OK_RESPONSE, HTTP_CONTENT_TYPE),
    record("response", "plain", SMALL, "Content-Type: text/plain"),
]


def members(records: list[bytes]) -> bytes:
    return b"".join(map(gzip.compress, records))


def build_indexed_archive(spark, base_dir, **files: bytes) -> WarcArchive:
    crawl_dir = base_dir / "a crawl"
    crawl_dir.mkdir()
    (crawl_dir / "notes.txt").write_text("no archive")
    for name, data in files.items():
        (crawl_dir / f"{name}.warc.gz").write_bytes(data)
    archive = WarcArchive(spark, str(base_dir / "archive"), records=str(crawl_dir))
    archive.index_files()
    return archive


def test_crawl_is_indexed_and_read_back(spark, tmp_path, as_if_large):
    archive = build_indexed_archive(
        spark,
        tmp_path,
        first=members(FIRST_FILE_RECORDS),
        second=members(SECOND_FILE_RECORDS),
        empty=b"",
    )
    rows = archive.read().collect()
    assert to_multiset(
        (row.url.rpartition("/")[2], row.record_type, row.payload) for row in rows
    ) == to_multiset(
        [
            ("small", "response", SMALL),
            ("large", "response", LARGE),
            ("cut", "response", LARGE[:9]),
            ("again", "revisit", SMALL),
            ("lost", "revisit", None),
            ("unnamed", "revisit", None),
            ("plain", "response", SMALL),
        ]
    )
    duplicates_df = archive.index().filter(
        f"payload_digest = '{hashlib.sha1(SMALL).hexdigest()}'"
    )
    assert to_multiset(archive.read(duplicates_df).select("payload")) == to_multiset(
        [[SMALL]] * 3
    )
    with pytest.raises(FileExistsError):
        archive.index_files()


def test_rebuilt_index_matches_writer_index(spark, tmp_path):
    pages = [(n, f"http://example.org/{n}", "é" * (n % 4 * 400)) for n in range(40)]
    original = WarcArchive(spark, str(tmp_path / "written"))
    original.write(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    reindexed = WarcArchive(
        spark, str(tmp_path / "again"), str(tmp_path / "written" / "records")
    )
    reindexed.index_files()
    assert to_multiset(reindexed.index().drop("payload_bytes")) == to_multiset(
        original.index().drop("payload_bytes")
    )


@pytest.mark.parametrize(
    "data, message",
    [
        (members(FIRST_FILE_RECORDS)[:-5], "ends within"),
        (gzip.compress(b"".join(FIRST_FILE_RECORDS)), "member of its own"),
    ],
    ids=["cut short", "compressed as a whole"],
)
def test_malformed_file_raises_instead_of_dropping_records(
    spark, tmp_path, data, message
):
    with pytest.raises(PythonException, match=message):
        build_indexed_archive(spark, tmp_path, damaged=data)


def test_directory_without_archives_gives_empty_index_and_missing_directory_raises(
    spark, tmp_path
):
    assert build_indexed_archive(spark, tmp_path).index().collect() == []
    with pytest.raises(FileNotFoundError):
        WarcArchive(spark, str(tmp_path / "missing")).index_files()
