"""Explicit schemas for the raw and stored tables, so that schema inference is never needed."""

from collections.abc import Iterable

from examtally.domain import (
    BUCKET_FIELDS,
    GRADE_FIELDS,
    MARK_FIELDS,
    PAPER_FIELDS,
    SCHOOL_ATTRIBUTES,
)

MARK_TYPE = "decimal(4,2)"
MARK_DIFFERENCE_TYPE = "decimal(5,2)"
MARK_TOTAL_TYPE = "decimal(18,2)"
PERCENTAGE_TYPE = "decimal(5,2)"

# For counts that get multiplied: the product of two counts of three billion overflows a bigint.
WIDE_INTEGER_TYPE = "decimal(18,0)"


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Return a DDL string declaring each column with the same data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


_CANDIDATE_DDL = "exam_year int, candidate_id string, county string, school_id bigint"
_SCHOOL_DDL = (
    f"exam_year int, school_id bigint, {columns_ddl(SCHOOL_ATTRIBUTES, 'string')}"
)

RESULT = f"{_CANDIDATE_DDL}, {columns_ddl(MARK_FIELDS, MARK_TYPE)}"

# Raw tables.
CANDIDATE_RESULTS = f"record_id bigint, {RESULT}"
RESULT_UPDATES = f"update_id bigint, published_at timestamp, received_at timestamp, change_kind string, {RESULT}"
SCHOOL_REGISTRY = (
    "entry_id bigint, exam_year int, county string, locality string, village string, "
    "area string, school_id bigint, school_name string, address string"
)
CODE_REMAPS = "remap_id bigint, exam_year int, old_id bigint, new_id bigint"
EXTRA_SCHOOLS = f"extra_id bigint, {_SCHOOL_DDL}"
COUNTIES = "county string, county_name string"
CANDIDATE_FILES = "file_id bigint, exam_year int, file_name string, fetched_at timestamp, file_text string"
REGISTRY_FILES = "file_id bigint, exam_year int, file_text string"
CHART_SELECTIONS = (
    "selection_id bigint, exam_year int, metric string, entity_ids array<string>"
)

# Stored tables.
CANDIDATES = f"{_CANDIDATE_DDL}, grade {MARK_TYPE}, is_present boolean, {columns_ddl(PAPER_FIELDS, MARK_TYPE)}"
TAGGED_CANDIDATES = f"{CANDIDATES}, area string"
PATCHED_REGISTRY = _SCHOOL_DDL
SCHOOL_CODE_ASSIGNMENTS = f"{_SCHOOL_DDL}, listed_id bigint, origin string, position array<string>, patch_id bigint"
SCHOOLS = f"{_SCHOOL_DDL}, present bigint, absent bigint"
COHORTS = (
    "exam_year int, school_id bigint, county string, present bigint, absent bigint"
)
STATISTICS = f"present bigint, absent bigint, {columns_ddl(GRADE_FIELDS, MARK_TYPE)}"
REPORT = (
    "exam_year int, level int, entity_id string, name string, area string, "
    f"{STATISTICS}, {columns_ddl(BUCKET_FIELDS, 'bigint')}"
)
COUNTY_REPORT = f"{REPORT}, row_id int"
