"""Parse the per-county result files, each a single JSON array of candidate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from examtally.domain import MARK_FIELDS
from examtally.folders import materialize
from examtally.functions.text import parse_mark, parse_school_code
from examtally.operators.counties import join_counties, official_counties
from examtally.operators.skew import salted_join
from examtally.schemas import columns_ddl
from examtally.sources.delivered_files import scan_files, repartition_files
from examtally.sources.large_files import (
    RecordSyntax,
    assemble_chunks,
    renumber_chunk_records,
)

# A county's file name is its lowercase county code followed by this suffix.
FILE_SUFFIX = "-candidate.json"
CANDIDATE_FILE_GLOB = "*.json*"

# Read every field as a string, so that one malformed value cannot invalidate a record or a file.
_RECORD_SCHEMA = (
    f"struct<{columns_ddl(('name', 'county', 'schoolCode', *MARK_FIELDS), 'string')}>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the delivered text"
_JSON_STRING_REGEX = r'(?s)"(?:[^"\\]++|\\.)*+(?:"|\z)'


def _scan_brace_state(text: Column) -> Column:
    """Return whether the text ends inside a JSON string, and its net change in brace depth.

    The text's only closing brace is its last character. If stripping the string literals removes
    that brace, the text ends inside a string.
    """

    def to_state(braces: Column) -> Column:
        has_closing_brace = braces.endswith("}")
        depth = length(braces) - 2 * has_closing_brace.cast("int")
        return struct((~has_closing_brace).alias("quoted"), depth.alias("depth"))

    return transform(
        array(regexp_replace(text, _JSON_STRING_REGEX + '|[^"{}]++', "")), to_state
    )[0]


_JSON_SYNTAX = RecordSyntax("}", _scan_brace_state)


def _parse_json_array(text: Column) -> Column:
    """Parse the text as the first element of an outer array whose second element is a sentinel.

    On its own, ``from_json`` accepts a bare object as an array and ignores trailing content.
    Inside the outer array, both either fail to parse or displace the sentinel from second place.
    """
    wrapped = concat(lit("["), text, lit(f',[{{"name":"{_END_SENTINEL}"}}]]'))
    return from_json(wrapped, f"array<array<{_RECORD_SCHEMA}>>", _STRICT_JSON_OPTIONS)


def _decode_file_texts(
    files: DataFrame, counties: DataFrame, if_null: str
) -> DataFrame:
    expected_names = counties.select(
        concat(lower("county"), lit(FILE_SUFFIX)).alias("file_name"),
        col("county").alias("file_county"),
    )
    records = get("decoded", 0)
    is_complete = (size("decoded") == 2) & (
        get(get("decoded", 1), 0)["name"] == _END_SENTINEL
    )
    is_valid = coalesce(is_complete & forall(records, isnotnull), lit(False))
    reason = (
        when(col("file_county").isNull(), "stray_name")
        .when(col("file_text").isNull(), if_null)
        .when(~is_valid, "not_an_array_of_objects")
    )
    return (
        join_counties(files, expected_names, "file_name")
        .withColumn("decoded", _parse_json_array(col("file_text")))
        .withColumn("reason", reason)
        .withColumn("records", when(col("reason").isNull(), records))
        .drop("decoded")
    )


def decode_candidate_files(files: DataFrame, counties: DataFrame) -> DataFrame:
    """Add each file's ``file_county`` and either its parsed ``records`` or a rejection ``reason``."""
    return _decode_file_texts(repartition_files(files), counties, if_null="no_text")


def project_candidates(decoded: DataFrame) -> DataFrame:
    """Explode the decoded files into one typed row per record, numbered within each file.

    A file without records yields one row with a null ``record_no``, which carries its ``reason``.
    """
    file_columns = ("file_name", "fetched_at", "reason")
    exploded_records = posexplode_outer("records").alias("place", "record")
    record = col("record")
    return decoded.select(
        "file_id", "exam_year", *file_columns, exploded_records
    ).select(
        "file_id",
        (col("place") + 1).alias("record_no"),
        "exam_year",
        record["name"].alias("candidate_id"),
        record["county"].alias("county"),
        parse_school_code(record["schoolCode"]).alias("school_id"),
        *(parse_mark(record[mark]).alias(mark) for mark in MARK_FIELDS),
        *file_columns,
    )


def _parse_large_files(pieces: DataFrame, counties: DataFrame) -> DataFrame:
    """Parse each chunk as a separate JSON array, rejecting a file if any of its chunks is invalid.

    Every chunk after the first starts with the comma that follows a record, so an empty
    placeholder record is prepended and then dropped after parsing.
    """
    is_continuation = col("file_id.chunk") > 0
    closing_bracket = when(col("is_last"), "").otherwise("]")
    wrapped = concat(
        when(is_continuation, "[{}").otherwise(""), "file_text", closing_bracket
    )
    chunks = assemble_chunks(pieces, _JSON_SYNTAX).withColumn("file_text", wrapped)
    chunk_records = F.slice(
        "records", is_continuation.cast("int") + 1, array_size("records")
    )
    decoded = _decode_file_texts(
        chunks, counties, if_null="record_too_long"
    ).withColumn("records", chunk_records)
    parsed = materialize(project_candidates(decoded), "chunk-records")

    file_columns = (
        col("file_id.path").alias("file_id"),
        "exam_year",
        "file_name",
        "fetched_at",
    )
    rejected = (
        parsed.filter(isnotnull("reason"))
        .groupBy(*file_columns)
        .agg(F.min("reason").alias("reason"))
    )
    rejected = materialize(rejected, "faulty-files")
    records = renumber_chunk_records(parsed.filter(isnotnull("record_no")))
    rejected_ids = rejected.select("file_id")
    valid_records = salted_join(
        records, rejected_ids, ["file_id"], "left_anti", spread_by=["record_no"]
    )
    return valid_records.unionByName(rejected, allowMissingColumns=True)


def parse_candidate_files(
    files: DataFrame, counties: DataFrame, pieces: DataFrame | None = None
) -> DataFrame:
    """Return records and rejected files in one DataFrame. Materialize it to avoid parsing twice.

    ``pieces`` may hold additional large files, split at closing braces. Each is parsed in parallel
    with the same result as a whole-file parse: an error anywhere rejects the entire file.
    """
    parsed = project_candidates(decode_candidate_files(files, counties))
    if pieces is None or pieces.isEmpty():
        return parsed
    return parsed.unionByName(_parse_large_files(pieces, counties))


def get_parsed_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records of the valid files whose names match a county."""
    return parsed.filter(col("record_no").isNotNull()).drop("file_name", "reason")


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the misnamed and unparseable files, each with its rejection ``reason``."""
    rejected = parsed.filter(col("reason").isNotNull())
    return rejected.select("file_id", "exam_year", "file_name", "fetched_at", "reason")


def read_candidate_files(files: DataFrame, counties: DataFrame) -> DataFrame:
    """Parse a DataFrame of delivered files into typed result records."""
    return get_parsed_records(parse_candidate_files(files, counties))


def scan_candidate_files(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    whole_file_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the small JSON files under ``<root>/<year>`` and the pieces of the large ones."""
    return scan_files(
        spark,
        root,
        years,
        CANDIDATE_FILE_GLOB,
        _JSON_SYNTAX.delimiter,
        whole_file_bytes,
    )


def scan_candidate_json(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    counties: DataFrame | None = None,
    whole_file_bytes: int | None = None,
) -> DataFrame:
    """Read typed result records from county files of any size under ``<root>/<year>``."""
    counties = official_counties(spark) if counties is None else counties
    files, pieces = scan_candidate_files(spark, root, years, whole_file_bytes)
    return get_parsed_records(parse_candidate_files(files, counties, pieces))
