"""Run each load step in isolation, to trace a stored row back to the step that changed it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from examtally.domain import MARK_FIELDS, PAPER_FIELDS, RURAL
from examtally.operators import candidates, patches, schools
from examtally.operators.candidates import FILE_ORDER, IDENTITY_COLUMNS
from examtally.operators.constraints import check_constraints
from examtally.operators.counties import lookup_county_name
from examtally.plans.exam_data import ExamData
from examtally.sources.candidate_json import read_candidate_files
from examtally.sources.registry_csv import project_schools, split_registry_files
from examtally.sources.warehouse import Warehouse, scan_year, write_tables


def run_project_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the registry export fields used by the load into named, typed columns."""
    fields = split_registry_files(ExamData(spark, data_dir).registry_files)
    return project_schools(fields).drop(*FILE_ORDER)


def run_project_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity columns and overall grade of each record in the result files."""
    data = ExamData(spark, data_dir)
    records = read_candidate_files(data.candidate_files, data.counties)
    return records.select(*FILE_ORDER, *IDENTITY_COLUMNS, col("mev").alias("grade"))


def run_union_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the county records of all years, from both decoded lists and raw files."""
    data = ExamData(spark, data_dir)
    batches = (data.records, read_candidate_files(data.candidate_files, data.counties))
    return candidates.union_counties(
        *(batch.select(*IDENTITY_COLUMNS, *MARK_FIELDS) for batch in batches)
    )


def run_normalize_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry entry's location, with the capital's sector names shortened."""
    entries = patches.normalize_sector(ExamData(spark, data_dir).entries)
    return entries.select("entry_id", "exam_year", "county", "locality", "village")


def run_classify_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each registry entry's school type from its name."""
    entries = patches.classify_school(ExamData(spark, data_dir).entries)
    return entries.select("entry_id", "exam_year", "school_name", "school_type")


def run_remap_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered school's remapped code, before key collisions are resolved."""
    data = ExamData(spark, data_dir)
    remapped = patches.remap_school_codes(
        patches.deduplicate_entries(data.entries), data.remaps
    )
    return remapped.select("entry_id", "exam_year", "school_id", "origin")


def run_append_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manually maintained schools to the registry entries."""
    data = ExamData(spark, data_dir)
    registry_entries = data.entries.withColumn("origin", lit(patches.LISTED))
    all_schools = patches.append_schools(registry_entries, data.extra_schools)
    return all_schools.select("exam_year", "school_id", "school_name", "origin")


def run_resolve_appeals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's final mark per paper, along with the mark it replaced."""
    resolved = candidates.resolve_appeals(ExamData(spark, data_dir).records)
    return resolved.select("record_id", *PAPER_FIELDS)


def run_flag_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each record as present or absent."""
    records = ExamData(spark, data_dir).records
    grades = records.select("record_id", "exam_year", col("mev").alias("grade"))
    return candidates.flag_presence(grades)


def run_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a null or duplicate candidate ID, or a missing county or school."""
    records = ExamData(spark, data_dir).records
    return check_constraints(records, "candidate_id", required=["county", "school_id"])


def run_lookup_county_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the county name for each record."""
    data = ExamData(spark, data_dir)
    enriched = lookup_county_name(data.records, data.counties)
    return enriched.select("record_id", "county", "county_name")


def run_join_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join candidates to their school's attributes, dropping those with an unknown school."""
    data = ExamData(spark, data_dir)
    candidate_grades = data.candidates.select(*IDENTITY_COLUMNS, "grade")
    return schools.join_schools(candidate_grades, data.patched, profile=data.records)


def run_tag_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each record with its area, including rejected records."""
    data = ExamData(spark, data_dir)
    tagged = schools.tag_area(data.records, data.patched, row_id="record_id")
    return tagged.select("record_id", "exam_year", "school_id", "area")


def run_filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rural candidates of all years."""
    rural = candidates.filter_scope(
        ExamData(spark, data_dir).tagged_candidates, area=RURAL
    )
    return rural.select(*IDENTITY_COLUMNS, "grade", "area")


def run_school_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and absent candidates per school code, including unregistered codes."""
    attendance = schools.school_attendance(ExamData(spark, data_dir).candidates)
    return attendance.select("exam_year", "school_id", "present", "absent")


def run_attach_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every patched school with its attendance, which is null if it has no candidates."""
    data = ExamData(spark, data_dir)
    with_attendance = schools.attach_attendance(
        data.patched, schools.school_attendance(data.candidates)
    )
    return with_attendance.select(*data.patched.columns, "present", "absent")


def run_find_orphan_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patched schools that have no candidates."""
    data = ExamData(spark, data_dir)
    return schools.find_orphan_schools(data.patched, data.candidates).select(
        *data.patched.columns
    )


def run_prune_orphan_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patched schools that have at least one candidate."""
    data = ExamData(spark, data_dir)
    return schools.prune_orphan_schools(data.patched, data.candidates).select(
        *data.patched.columns
    )


def run_write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both base tables and return their row counts per year."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    write_tables(data.schools, data.candidates, warehouse.root, data.years)
    school_rows, candidate_rows = (
        warehouse.table(name)
        .read()
        .select(lit(name).alias("stored_table"), "exam_year")
        for name in ("schools", "candidates")
    )
    return (
        school_rows.union(candidate_rows)
        .groupBy(*school_rows.columns)
        .agg(count("*").alias("stored_rows"))
    )


def run_scan_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidates of all years and read back the latest year."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load = warehouse.begin_load()
    load.candidates.replace(data.candidates, data.years)
    warehouse.commit(load, data.years)
    return scan_year(spark, warehouse.root, "candidates", max(data.years, default=0))
