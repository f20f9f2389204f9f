"""Binary record files that are written by Spark tasks and read back by byte range.

Each task attempt uses unique file names, and a file is renamed to its final name only once it is
complete. The caller lists the records in an index that Spark commits. Readers only follow that
index, so they never see orphaned files from failed or duplicate attempts.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import Any

from pyarrow.fs import FileSystem
from pyspark import TaskContext

MAX_FILE_BYTES = 1 << 30

# Reading through a gap of this size is cheaper than another request to remote storage.
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 8 << 20

# Keep chunks small, because any bytes in a chunk after the end of a gzip member are copied.
_INFLATE_STEP_BYTES = 32 << 10
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_records(
    folder_uri: str,
    suffix: str,
    records: Iterable[tuple[bytes, tuple]],
    max_file_bytes: int = MAX_FILE_BYTES,
) -> Iterator[tuple]:
    """Write records, given as ``(data, metadata)`` pairs, sequentially.

    Yields the file name, offset and length of each record, followed by its metadata. Rolls over to
    a new file once the current one reaches ``max_file_bytes``.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    records = iter(records)
    for file_index, first_record in zip(count(), records):
        name = f"{partition_id:08d}-{file_index:06d}-{attempt_id}{suffix}"
        temp_path = f"{folder}/.{name}.open"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, None, MAX_READ_BYTES) as stream:
            for data, metadata in chain([first_record], records):
                yield name, stream.tell(), len(data), *metadata
                stream.write(data)
                if stream.tell() >= max_file_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")


def coalesce_ranges(
    entries: Iterable[tuple],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[tuple[int, int, list[tuple]]]:
    """Coalesce one file's entries, sorted by offset, into ``(start, end, entries)`` range reads."""
    start = 0
    end = 0
    requested_bytes = 0
    range_entries = []
    for entry in entries:
        _, offset, length, *_ = entry
        too_large = max(offset - start, requested_bytes) + length > max_read
        if range_entries and (offset - end > max_gap or too_large):
            yield start, end, range_entries
            range_entries = []
        if not range_entries:
            start, end, requested_bytes = offset, offset, 0
        range_entries.append(entry)
        end = max(end, offset + length)
        requested_bytes = requested_bytes + length
    if range_entries:
        yield start, end, range_entries


def read_records(
    folder_uri: str, entries: Iterable[tuple]
) -> Iterator[tuple[bytes, list[Any]]]:
    """Yield ``(data, metadata)`` for ``write_records`` entries, given in file and offset order."""
    fs, folder = _resolve_filesystem(folder_uri)
    for name, file_entries in groupby(entries, itemgetter(0)):
        with fs.open_input_file(f"{folder}/{name}") as file:
            for start, end, range_entries in coalesce_ranges(file_entries):
                data = file.read_at(end - start, start)
                for _, offset, length, *metadata in range_entries:
                    yield data[offset - start : offset - start + length], metadata


def iter_gzip_members(folder_uri: str, name: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, length and content. Raise ``EOFError`` if truncated."""
    fs, folder = _resolve_filesystem(folder_uri)
    with fs.open_input_stream(f"{folder}/{name}", None, MAX_READ_BYTES) as stream:
        start, position, chunks, decompressor = (
            0,
            0,
            [],
            zlib.decompressobj(_GZIP_WBITS),
        )
        unused = b""
        while data := unused or stream.read(_INFLATE_STEP_BYTES):
            chunks.append(decompressor.decompress(data))
            unused = decompressor.unused_data
            position += len(data) - len(unused)
            if decompressor.eof:
                yield start, position - start, b"".join(chunks)
                start, chunks, decompressor = (
                    position,
                    [],
                    zlib.decompressobj(_GZIP_WBITS),
                )
        if position > start:
            raise EOFError(f"{name} ends within the record at byte {start}")
