"""Pre-load data quality checks for raw records and registry entries."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    when,
)

from examtally.domain import (
    CANDIDATE_KEY,
    MARK_FIELDS,
    RURAL,
    SCHOOL_KEY,
    SUBJECTS,
    URBAN,
)
from examtally.folders import materialize
from examtally.functions.marks import (
    is_out_of_range,
    is_present,
    mark_after_appeal,
    mean_from_total,
    to_points,
)
from examtally.functions.rules import matching_condition_names
from examtally.operators.candidates import audit_appeals
from examtally.operators.constraints import check_constraints, check_values
from examtally.operators.counties import lookup_county_name
from examtally.operators.patches import LISTED, append_schools, remap_school_codes
from examtally.operators.skew import salted_join
from examtally.sources.raw_tables import RawTables


def find_code_collisions(
    entries: DataFrame, remaps: DataFrame, extra_schools: DataFrame
) -> DataFrame:
    """Find school codes that are duplicated after patching, where at least one row is patched."""
    entries_with_code = entries.filter(col("school_id").isNotNull())
    registry_counts = entries_with_code.groupBy(*SCHOOL_KEY).agg(
        count("*").alias("row_count")
    )
    extra_counts = extra_schools.select(*SCHOOL_KEY, lit(1).alias("row_count"))
    return (
        append_schools(remap_school_codes(registry_counts, remaps), extra_counts)
        .groupBy(*SCHOOL_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            bool_or(col("origin") != LISTED).alias("is_patched"),
        )
        .filter(col("is_patched") & (col("row_count") > 1))
        .select(
            lit("code_collision").alias("rule"),
            "exam_year",
            col("school_id").cast("string").alias("bad_value"),
            "row_count",
        )
    )


def constraint_violations(
    records: DataFrame,
    entries: DataFrame,
    remaps: DataFrame,
    extra_schools: DataFrame,
    counties: DataFrame,
) -> DataFrame:
    """Count the rows that violate key, lookup and range rules, per table, rule, year and value."""
    area, locality = col("area"), col("locality")
    unknown_county_rule = ("county", col("county_name").isNull())
    record_rules = {
        "unknown_county": unknown_county_rule,
        "grade_range": ("mev", is_out_of_range("mev")),
    }
    entry_rules = {
        "unknown_county": unknown_county_rule,
        "bad_area": ("area", area.isNull() | ~area.isin(URBAN, RURAL)),
        "reserved_locality": ("locality", locality.isin(URBAN, RURAL)),
    }
    violations = [
        ("candidate_results", check_constraints(records, "candidate_id")),
        (
            "candidate_results",
            check_values(lookup_county_name(records, counties), record_rules),
        ),
        ("school_registry", check_constraints(entries, "school_id")),
        (
            "school_registry",
            check_values(lookup_county_name(entries, counties), entry_rules),
        ),
        ("patches", find_code_collisions(entries, remaps, extra_schools)),
    ]
    labelled_dfs = (
        df.select(lit(table).alias("source_table"), "*") for table, df in violations
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def conflicting_records(records: DataFrame) -> DataFrame:
    """Return candidates with conflicting duplicate records, and the fields that differ.

    A load keeps the first record and quarantines the rest. Exact duplicates are harmless, but for
    these candidates the result depends on read order, so they need manual review. Duplicate keys
    are found first, using only the key columns, and only their records are compared.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    key_counts = (
        records.filter(col("candidate_id").isNotNull()).groupBy(*CANDIDATE_KEY).count()
    )
    duplicate_keys = materialize(
        key_counts.filter(col("count") > 1).drop("count"), "repeated-keys"
    )
    differing_fields = matching_condition_names(
        {name: has_conflict(name) for name in ("county", "school_id", *MARK_FIELDS)}
    )
    return (
        salted_join(
            records, duplicate_keys, CANDIDATE_KEY, "left_semi", spread_by=["record_id"]
        )
        .groupBy("exam_year", "candidate_id")
        .agg(
            count("*").alias("records"),
            F.min("record_id").alias("loaded_record_id"),
            min_by("mev", "record_id").alias("loaded_grade"),
            max_by("mev", "record_id").alias("last_grade"),
            array_join(differing_fields, ",").alias("differing_fields"),
        )
        .filter(col("differing_fields") != "")
    )


def overall_grade_check(records: DataFrame) -> DataFrame:
    """Return graded records that are missing a paper or whose grade is not their papers' mean.

    The native-language paper is optional, so only an explicit absence from it is flagged.
    Differences below 0.01 are tolerated, because the published grade may be truncated.
    """
    marks = [mark_after_appeal(subject) for subject in SUBJECTS]
    romanian, math, native = marks
    is_missing_paper = (
        ~is_present(romanian) | ~is_present(math) | coalesce(native < 0, lit(False))
    )
    graded_records = records.filter(col("mev") > 0).withColumns(
        {
            "lacks_paper": is_missing_paper,
            "papers": sum(is_present(mark).cast("int") for mark in marks),
            "total": sum(coalesce(to_points(mark), lit(0)) for mark in marks),
        }
    )
    paper_count = col("papers")
    is_mismatch = F.abs(col("total") - paper_count * to_points("mev")) >= paper_count
    problem = when(col("lacks_paper"), "missing_paper").when(is_mismatch, "mismatch")
    return graded_records.filter(problem.isNotNull()).select(
        "record_id",
        "exam_year",
        "candidate_id",
        "mev",
        when(~col("lacks_paper"), mean_from_total("total", paper_count)).alias(
            "paper_mean"
        ),
        problem.alias("problem"),
    )


def profile_marks(records: DataFrame) -> DataFrame:
    """Profile each mark column per year, to detect new sentinel values for "absent"."""
    mark = col("mark")
    conditions = {
        "null_marks": mark.isNull(),
        "negative_marks": mark < 0,
        "zero_marks": mark == 0,
        "in_range": mark.between(1, 10),
        "out_of_range": is_out_of_range(mark),
    }
    unpivoted = records.unpivot("exam_year", list(MARK_FIELDS), "mark_column", "mark")
    frequencies = unpivoted.groupBy("exam_year", "mark_column", "mark").count()
    return frequencies.groupBy("exam_year", "mark_column").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        count(mark).alias("distinct_marks"),
        F.min(mark).alias("lowest"),
        F.max(mark).alias("highest"),
    )


def run_audit_appeals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose appeal mark and final mark differ in any subject."""
    return audit_appeals(RawTables(spark, data_dir).records)


def run_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, lookup and range violations in the raw tables."""
    raw = RawTables(spark, data_dir)
    return constraint_violations(
        raw.records, raw.entries, raw.remaps, raw.extra_schools, raw.counties
    )


def run_conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate candidates whose result depends on which record is loaded."""
    return conflicting_records(RawTables(spark, data_dir).records)


def run_overall_grade_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published grades that are inconsistent with the paper marks."""
    return overall_grade_check(RawTables(spark, data_dir).records)


def run_profile_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every mark column per year."""
    return profile_marks(RawTables(spark, data_dir).records)
