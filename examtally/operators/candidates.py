"""Transform result records into candidates: one row per person and year, with appeals resolved."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from examtally.domain import CANDIDATE_KEY, PAPER_FIELDS, SUBJECTS, Subject
from examtally.functions.marks import (
    has_appeal_mismatch,
    has_final_mark,
    is_present,
    mark_after_appeal,
)
from examtally.functions.rules import any_of
from examtally.functions.text import or_empty
from examtally.operators.dedupe import first_per_key, split_duplicates
from examtally.schemas import MARK_TOTAL_TYPE

# Sort columns that give the read order of decoded records, and of records parsed from files.
RECORD_ORDER = ("record_id",)
FILE_ORDER = ("file_id", "record_no")

IDENTITY_COLUMNS = ("exam_year", "candidate_id", "county", "school_id")


def union_counties(*batches: DataFrame) -> DataFrame:
    """Union batches of records by column name. Duplicates are kept; the load rejects them."""
    return reduce(DataFrame.unionByName, batches)


def deduplicate_records(
    records: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Keep the first record read for each candidate and year, dropping null candidate IDs."""
    return first_per_key(
        records.filter(col("candidate_id").isNotNull()), CANDIDATE_KEY, order_by
    )


def split_rejected_records(
    records: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> tuple[DataFrame, DataFrame]:
    """Return the rows :func:`deduplicate_records` keeps, and the rejects with a ``reason``."""
    return split_duplicates(records, CANDIDATE_KEY, order_by)


def resolve_appeals(
    records: DataFrame, subjects: Sequence[Subject] = SUBJECTS
) -> DataFrame:
    """Add each subject's effective mark and, as ``<subject>_initial``, the mark it replaced."""
    columns = {}
    for subject in subjects:
        columns[subject.name] = mark_after_appeal(subject)
        columns[f"{subject.name}_initial"] = when(
            has_final_mark(subject), col(subject.initial)
        )
    return records.withColumns(columns)


def flag_presence(candidates: DataFrame) -> DataFrame:
    """Add ``is_present``, which is never null."""
    return candidates.withColumn("is_present", is_present("grade"))


def to_candidates(records: DataFrame) -> DataFrame:
    """Convert records to the candidates schema. The published grade is never recomputed."""
    resolved = resolve_appeals(flag_presence(records.withColumnRenamed("mev", "grade")))
    return resolved.select(*IDENTITY_COLUMNS, "grade", "is_present", *PAPER_FIELDS)


def load_candidates(
    records: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Build the candidates table by deduplicating records and resolving appeals."""
    return to_candidates(deduplicate_records(records, order_by))


def audit_appeals(
    records: DataFrame,
    order_by: Sequence[str] = RECORD_ORDER,
    subjects: Sequence[Subject] = SUBJECTS,
) -> DataFrame:
    """Return records where a final mark differs from the appeal mark, with a flag per subject."""
    flags = {
        f"{subject.name}_differs": has_appeal_mismatch(subject) for subject in subjects
    }
    mismatches = records.filter(any_of(flags.values()))
    return mismatches.withColumns(flags).select(*order_by, *IDENTITY_COLUMNS, *flags)


def filter_scope(
    df: DataFrame, county: str | None = None, area: str | None = None
) -> DataFrame:
    """Filter rows by county, area, or both."""
    for column, value in (("county", county), ("area", area)):
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def county_totals(df: DataFrame, grade_col: str = "grade") -> DataFrame:
    """Compute control totals per year and county, for reconciling stored data with the source."""
    grade_sum = F.sum(when(is_present(grade_col), col(grade_col)).otherwise(0))
    return df.groupBy("exam_year", or_empty("county").alias("county")).agg(
        count("*").alias("stored_rows"),
        count_if(is_present(grade_col)).alias("present"),
        grade_sum.cast(MARK_TOTAL_TYPE).alias("grade_sum"),
    )
