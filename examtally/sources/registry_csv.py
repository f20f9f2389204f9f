"""Read and parse the school registry's CSV exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    nullif,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
)

from examtally.folders import materialize
from examtally.functions.text import parse_school_code
from examtally.schemas import columns_ddl
from examtally.sources.delivered_files import scan_files, repartition_files
from examtally.sources.large_files import (
    RecordSyntax,
    assemble_chunks,
    renumber_chunk_records,
)

REGISTRY_FILE_GLOB = "*.csv"

# The export starts with a title, a blank line, a note and the header.
HEADER_LINE_COUNT = 4

# Zero-based positions of the fields to extract.
FIELD_POSITIONS = {
    "county": 1,
    "locality": 2,
    "village": 7,
    "area": 9,
    "school_id": 11,
    "school_name": 13,
}

_FIELDS_SCHEMA = columns_ddl(
    (f"field_{i}" for i in range(max(FIELD_POSITIONS.values()) + 1)), "string"
)

# A record ends at the first unquoted line ending, and only a field's first character can open
# a quote. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_REGEX = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_REGEX = rf"{_FIELD_REGEX}(?:,{_FIELD_REGEX})*+"
_OPEN_QUOTE_REGEX = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_REGEX = (
    rf'\A(?:(?:{_OPEN_QUOTE_REGEX}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_REGEX}\z'
)


def _scan_quote_state(line: Column) -> Column:
    return struct(
        line.rlike(_ENDS_IN_QUOTES_REGEX).alias("quoted"), lit(0).alias("depth")
    )


_CSV_SYNTAX = RecordSyntax("\n", _scan_quote_state)


def _split_records(files_df: DataFrame, body: Column) -> DataFrame:
    records = array_remove(regexp_extract_all(body, lit(_RECORD_REGEX), 0), "")
    return (
        files_df.select(
            "file_id", "exam_year", posexplode(records).alias("place", "record")
        )
        .withColumn("fields", from_csv("record", _FIELDS_SCHEMA, {"escape": '"'}))
        .select(
            "file_id", (col("place") + 1).alias("record_no"), "exam_year", "fields.*"
        )
    )


def split_registry_files(
    files_df: DataFrame, skip_lines: int = HEADER_LINE_COUNT
) -> DataFrame:
    """Return one row per CSV record, with ``record_no`` and string columns ``field_0`` onwards.

    Spark's CSV source can neither skip physical lines nor number a file's records, so the text
    is split into records first and the CSV parser is only used to parse their fields.
    """
    body = regexp_replace("file_text", rf"\A(?:[^\n]*+(?:\n|\z)){{{skip_lines}}}", "")
    return _split_records(repartition_files(files_df), body)


def project_schools(raw_df: DataFrame) -> DataFrame:
    """Select, rename and cast the school fields. Empty fields and invalid codes become null."""
    fields = {
        name: nullif(f"field_{i}", lit("")) for name, i in FIELD_POSITIONS.items()
    }
    fields["school_id"] = parse_school_code(trim(fields["school_id"]))
    return raw_df.withColumns(fields).select(
        "file_id", "record_no", "exam_year", *fields
    )


def _read_large_files(pieces: DataFrame, skip_lines: int) -> DataFrame:
    quote_error = raise_error(
        concat(lit("quotes are never closed in "), "file_id.path")
    )
    raw_df = _split_records(
        assemble_chunks(pieces, _CSV_SYNTAX, skip_lines),
        coalesce("file_text", quote_error),
    )
    return renumber_chunk_records(materialize(project_schools(raw_df), "chunk-entries"))


def read_registry_files(
    files_df: DataFrame,
    skip_lines: int = HEADER_LINE_COUNT,
    pieces: DataFrame | None = None,
) -> DataFrame:
    """Parse rows of ``file_id``, ``exam_year`` and ``file_text`` into typed registry entries.

    ``pieces`` may hold the lines of additional large files. Each of those is parsed in parallel
    across tasks and yields the same rows as a whole-file read.
    """
    entries_df = project_schools(split_registry_files(files_df, skip_lines))
    if pieces is None or pieces.isEmpty():
        return entries_df
    return entries_df.union(_read_large_files(pieces, skip_lines))


def scan_registry_files(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    whole_file_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the small CSV files under ``<root>/<year>`` and the lines of the large ones."""
    return scan_files(
        spark, root, years, REGISTRY_FILE_GLOB, _CSV_SYNTAX.delimiter, whole_file_bytes
    )


def scan_school_csv(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    skip_lines: int = HEADER_LINE_COUNT,
    whole_file_bytes: int | None = None,
) -> DataFrame:
    """Read typed registry entries from CSV files of any size under ``<root>/<year>``."""
    files_df, pieces_df = scan_registry_files(spark, root, years, whole_file_bytes)
    return read_registry_files(files_df, skip_lines, pieces_df)
