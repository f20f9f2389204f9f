"""Read and write indexed web archives in the WARC 1.1 format (ISO 28500).

Each record is a separate gzip member. The index stores its file, offset, length, URL and digest,
so a reader can select records by filtering a small table and then fetch only their bytes, in
sorted and coalesced ranges. Payloads shared by several pages are deduplicated. Files written by
other tools are indexed in a single pass and can then be read in the same way.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
)

from examtally.folders import (
    exists,
    get_qualified_uri,
    list_names,
    materialize,
    move_owned_path,
    allocate_folder,
    remove_owned_folder,
)
from examtally.llm.batches import Batches, map_to_rows, iter_rows
from examtally.llm.bloom import sparse_left_join
from examtally.llm.byte_files import (
    MAX_FILE_BYTES,
    iter_gzip_members,
    read_records,
    write_records,
)
from examtally.llm.spans import text_or_empty
from examtally.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    repartition_evenly,
)

RESPONSE, REVISIT = "response", "revisit"

# Below this payload size, a revisit record is barely smaller than a full response.
MIN_SHARED_BYTES = 1000

_LOCATION_COLUMNS = ("file", "offset", "length")
_PAGE_COLUMNS = ("page_id", "url")
_INDEX_SCHEMA = (
    "file string, offset long, length long, page_id long, url string, record_type string, "
    "record_id string, payload_digest string, payload_bytes long, refers_to_record string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, refers_to_record string, "
    "payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_SUFFIX = ".warc.gz"
_PLACEHOLDER_URL = "about:blank"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_LEVEL = 3


def _target_uri(url: str | None) -> str:
    """Percent-encode a URL, which also prevents line breaks from terminating the header."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else _PLACEHOLDER_URL


def _record_id(date: str, page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page_id, url, digest))).urn}>"


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(_BLANK_LINE.join([header, block, b""]), _GZIP_LEVEL, mtime=0)


def _parse_payload_digest(fields: Mapping[str, str]) -> str | None:
    """Return the record's SHA-1 payload digest as hex, if present. Most crawlers write Base32."""
    algorithm, _, value = fields.get("warc-payload-digest", "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload (empty for a revisit)."""
    header, _, body = record.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")
    split_lines = (line.partition(":") for line in lines[1:])
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    content_length = int(fields["content-length"])
    if body[content_length:].strip():
        raise ValueError(
            "records can be indexed only if each is a gzip member of its own"
        )
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return fields, (
        body[:content_length].partition(_BLANK_LINE)[2]
        if is_http
        else body[:content_length]
    )


def _verify_and_parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress and parse a record, raising an error if it is corrupt."""
    fields, payload = _parse_record(gzip.decompress(data))
    is_full_response = (
        fields["warc-type"] == RESPONSE and "warc-truncated" not in fields
    )
    if is_full_response and _parse_payload_digest(fields) not in (
        None,
        hashlib.sha1(payload).hexdigest(),
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return fields, payload


def _iter_index_entries(folder_uri: str, file_name: str) -> Iterator[tuple]:
    """Yield an index entry for each response and revisit record in a file."""
    for offset, length, record in iter_gzip_members(folder_uri, file_name):
        fields, payload = _parse_record(record)
        record_type = fields["warc-type"]
        if record_type == RESPONSE:
            payload_info = hashlib.sha1(payload).hexdigest(), len(payload), None
        elif record_type == REVISIT:
            payload_info = (
                _parse_payload_digest(fields),
                None,
                fields.get("warc-refers-to"),
            )
        else:
            continue
        page_info = _parse_optional_int(fields.get("page-id")), fields[
            "warc-target-uri"
        ].strip("<>")
        yield file_name, offset, length, *page_info, record_type, fields[
            "warc-record-id"
        ], *payload_info


def _serialize_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    canonical_page: dict | None,
) -> tuple[bytes, tuple]:
    """Return a page's record and index entry. Only ``canonical_page`` stores a shared payload."""
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = canonical_page is not None and canonical_page["page_id"] != page_id
    record_type = REVISIT if is_revisit else RESPONSE
    record_id = _record_id(date, page_id, url, digest)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, canonical_page["page_id"], canonical_page["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(canonical_page["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": canonical_page["page_id"],
        }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + _BLANK_LINE
    record = _format_record(
        fields, http_header if is_revisit else http_header + payload
    )
    return record, (
        page_id,
        url,
        record_type,
        record_id,
        digest,
        len(payload),
        fields.get("WARC-Refers-To"),
    )


def _with_canonical_pages(pages: DataFrame, min_shared_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for duplicates, the canonical ``keeper``."""
    payload = text_or_empty("html").cast("binary")
    content_hash = unhex(sha2(payload, 256))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    large_pages = hashed_pages.filter(F.length("payload") >= min_shared_bytes)
    payload_groups = large_pages.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("keeper"), count("*").alias("pages")
    )
    duplicate_payloads = materialize(
        payload_groups.filter(col("pages") > 1).drop("pages"), "shared-payloads"
    )
    joined = sparse_left_join(
        hashed_pages, duplicate_payloads, "content", spread_by="page_id"
    )
    return joined.select("page_id", "url", "payload", "keeper")


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


class WarcArchive:
    """A folder containing ``.warc.gz`` files under ``records`` and a Parquet index under ``index``.

    Pass ``records`` to use a different folder for the files, such as a read-only crawl.
    """

    def __init__(self, spark: SparkSession, folder: str, records: str | None = None):
        self.spark = spark
        self._folder = folder
        self._index_path = f"{folder}/index"
        self._records_path = records or f"{folder}/records"
        self._records_uri = get_qualified_uri(spark, self._records_path)

    def _refuse_a_second_index(self) -> None:
        if exists(self.spark, self._index_path):
            raise FileExistsError(
                f"there is already an archive with the index {self._index_path}"
            )

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_shared_bytes: int = MIN_SHARED_BYTES,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html`` into a new archive.

        The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
        ``min_shared_bytes`` are deduplicated: the page with the largest id is written as a response
        and the others as revisits of it. Null ids sort lowest, and rows tied for the largest id are
        all responses. Duplicate rows produce duplicate records. Headers store the percent-encoded
        URL, or about:blank if it is missing; the index stores it unchanged. Empty input produces an
        empty index and no WARC files. Other columns are ignored.

        Tasks write to a staging folder. Only files listed in the committed index are moved into
        place, so failed task attempts leave no orphaned files. The index is moved last.
        """
        self._refuse_a_second_index()
        captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        staging = allocate_folder(f"{self._folder}/_staging")
        date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
        staging_uri = get_qualified_uri(self.spark, staging)

        def write_pages(batches: Batches) -> Iterator[tuple]:
            records = (_serialize_page(date, *row) for row in iter_rows(batches))
            return write_records(staging_uri, _SUFFIX, records, max_file_bytes)

        entries = map_to_rows(
            _with_canonical_pages(pages, min_shared_bytes), write_pages, _INDEX_SCHEMA
        )
        try:
            entries.write.parquet(f"{staging}/index")
            index = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{staging}/index")
            for (name,) in index.filter(col("offset") == 0).select("file").collect():
                move_owned_path(
                    self.spark, f"{staging}/{name}", f"{self._records_path}/{name}"
                )
            move_owned_path(self.spark, f"{staging}/index", self._index_path)
        finally:
            remove_owned_folder(self.spark, staging)

    def index_files(self) -> None:
        """Index the response and revisit records in ``.warc.gz`` files written by another tool.

        Each file is streamed by a single task, one record at a time. Request, metadata and other
        records are skipped. ``page_id`` is null unless the record has a ``Page-ID`` header, and
        ``payload_bytes`` is null for revisits. A folder with no WARC files produces an empty index.
        Raises an error if a file is truncated or is gzipped as a whole rather than per record.
        """
        self._refuse_a_second_index()
        if not exists(self.spark, self._records_path):
            raise FileNotFoundError(f"there is no folder {self._records_path}")
        records_uri = self._records_uri

        def scan_files(batches: Batches) -> Iterator[tuple]:
            for (name,) in iter_rows(batches):
                yield from _iter_index_entries(records_uri, name)

        names = list_names(self.spark, self._records_path)
        file_rows = [(name,) for name in names if name.endswith(_SUFFIX)]
        files = repartition_evenly(
            self.spark.createDataFrame(file_rows, "file string"), ["file"]
        )
        map_to_rows(files, scan_files, _INDEX_SCHEMA).write.parquet(self._index_path)

    def index(self) -> DataFrame:
        """Return one row per record with its location, page id, URL, type, digest and size."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self._index_path)

    def _fetch(self, entries: DataFrame) -> DataFrame:
        """Read the record at each entry's location. A ``revisit`` struct overrides its header."""
        records_uri = self._records_uri

        def fetch_records(batches: Batches) -> Iterator[tuple]:
            for data, (url, revisit) in read_records(records_uri, iter_rows(batches)):
                fields, payload = _verify_and_parse_record(data)
                page_id = _parse_optional_int(fields.get("page-id"))
                if revisit is None:
                    refers_to_record = fields.get("warc-refers-to")
                    yield page_id, url, fields[
                        "warc-type"
                    ], None, refers_to_record, payload
                else:
                    yield revisit["page_id"], url, REVISIT, page_id, None, payload

        # Range partitioning keeps adjacent records in one task, and the page columns spread reads
        # of a shared payload across tasks to avoid skew.
        sort_keys = "file", "offset", *_PAGE_COLUMNS
        partitioned = entries.repartitionByRange(
            get_shuffle_partitions(entries), *sort_keys
        )
        sorted_entries = partitioned.sortWithinPartitions(*sort_keys).select(
            *_LOCATION_COLUMNS, "url", "revisit"
        )
        return map_to_rows(sorted_entries, fetch_records, _RECORD_SCHEMA)

    def read(self, selected: DataFrame | None = None) -> DataFrame:
        """Read records as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

        ``selected`` holds the index rows to read and defaults to the whole index. A revisit gets
        the payload and, in ``refers_to``, the page id of its original response, whether or not
        that response is selected. Both are null if the response is missing from the archive. Every
        payload is verified against its digest. Only the selected entries and their responses are
        shuffled, not the whole index.
        """
        entries = self.index() if selected is None else selected
        entries = entries.withColumn("revisit", lit(None).cast("struct<page_id: long>"))
        is_revisit = col("record_type") == REVISIT

        revisits = self._fetch(entries.filter(is_revisit)).select(
            "page_id",
            "url",
            struct("page_id").alias("revisit"),
            col("refers_to_record").alias("record_id"),
        )
        revisits = materialize(revisits, "revisits")
        referenced_ids = revisits.select("record_id").distinct()
        locations = (
            self.index()
            .join(referenced_ids, "record_id", "left_semi")
            .select("record_id", *_LOCATION_COLUMNS)
        )
        originals = materialize(locations.dropDuplicates(["record_id"]), "originals")
        joined_revisits = salted_join(
            revisits, originals, ["record_id"], "left", spread_by=_PAGE_COLUMNS
        )

        responses = entries.filter(~is_revisit).select(joined_revisits.columns)
        fetched = self._fetch(
            responses.union(joined_revisits.filter(isnotnull("file")))
        )
        record_type = lit(REVISIT).alias("record_type")
        unmatched_revisits = joined_revisits.filter(isnull("file")).select(
            *_PAGE_COLUMNS, record_type
        )
        return fetched.drop("refers_to_record").unionByName(
            unmatched_revisits, allowMissingColumns=True
        )
