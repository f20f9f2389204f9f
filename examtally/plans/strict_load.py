"""All-or-nothing load per year, for teams that prefer fixing a delivery to a partial load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from examtally.folders import materialize
from examtally.operators.candidates import to_candidates
from examtally.operators.constraints import check_constraints
from examtally.plans.exam_data import ExamData
from examtally.plans.load import LOADED, stage_schools
from examtally.session import run_concurrently
from examtally.sources.warehouse import Warehouse

REJECTED, EMPTY = "rejected", "empty"


def _count_rows_per_year(**tables: DataFrame) -> DataFrame:
    """Sum each table's ``row_count`` per year, into a column named after the table."""
    labelled_dfs = (
        df.select("exam_year", lit(name).alias("table"), "row_count")
        for name, df in tables.items()
    )
    totals = (
        F.sum(when(col("table") == name, col("row_count")).otherwise(0)).alias(name)
        for name in tables
    )
    return reduce(DataFrame.unionByName, labelled_dfs).groupBy("exam_year").agg(*totals)


def _with_unit_row_count(df: DataFrame) -> DataFrame:
    return df.withColumn("row_count", lit(1))


def load_years_strictly(
    warehouse: Warehouse,
    records: DataFrame,
    entries: DataFrame,
    patched_registry: DataFrame,
) -> DataFrame:
    """Load the years whose keys are all non-null and unique, and return each year's status.

    Every year is validated before any table is written. A year with no candidates or no schools is
    ``empty``, and one with an invalid key is ``rejected``. In both cases the stored data is left
    unchanged, and the invalid keys are written to the ``keys`` quarantine table.
    """
    candidate_violations, registry_violations = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            check_constraints(records, "candidate_id"), "bad-candidate-keys"
        ),
        lambda: materialize(
            check_constraints(entries, "school_id"), "bad-registry-keys"
        ),
    )
    counts = _count_rows_per_year(
        candidate_rows=_with_unit_row_count(records),
        registry_rows=_with_unit_row_count(entries),
        bad_candidate_rows=candidate_violations,
        bad_registry_rows=registry_violations,
    )
    status = (
        when(least("candidate_rows", "registry_rows") == 0, EMPTY)
        .when(greatest("bad_candidate_rows", "bad_registry_rows") > 0, REJECTED)
        .otherwise(LOADED)
    )
    counts_with_status = counts.select(
        "exam_year", status.alias("status"), *counts.columns[1:]
    )
    outcomes = materialize(counts_with_status, "outcomes")
    status_by_year = dict(outcomes.select("exam_year", "status").collect())
    valid_years = [
        year for year, outcome in status_by_year.items() if outcome == LOADED
    ]

    key_violations = candidate_violations.withColumn(
        "key", lit("candidate_id")
    ).unionByName(registry_violations.withColumn("key", lit("school_id")))
    load = warehouse.begin_load()
    run_concurrently(
        warehouse.spark,
        lambda: load.candidates.replace(to_candidates(records), valid_years),
        lambda: load.registry.replace(entries, valid_years),
        lambda: load.patched_registry.replace(patched_registry, valid_years),
        lambda: warehouse.quarantine("keys").record(
            key_violations, list(status_by_year)
        ),
    )
    stage_schools(load, valid_years)
    warehouse.commit(load, valid_years)

    stored_counts = _count_rows_per_year(
        stored_candidates=_with_unit_row_count(warehouse.candidates.read())
    )
    return outcomes.join(stored_counts, "exam_year", "left").fillna(
        0, ["stored_candidates"]
    )


def run_strict_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the all-or-nothing load into an empty warehouse and return each year's status."""
    data = ExamData(spark, data_dir)
    return load_years_strictly(
        Warehouse.temporary(spark), data.records, data.entries, data.patched
    )
