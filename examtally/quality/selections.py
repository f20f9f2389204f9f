"""Checks for saved dashboard selections that reference entities missing from the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    regexp_replace,
    trim,
    upper,
)

from examtally.folders import materialize
from examtally.operators.reports import rollup_attendance
from examtally.operators.years import distinct_years, find_missing_in_year
from examtally.plans.exam_data import ExamData

_ENTITY_JOIN_KEY = ["entity_id", "exam_year"]


def unresolved_selections(selections: DataFrame, entities: DataFrame) -> DataFrame:
    """Return selected ids that match no entity, with the number of ``selections`` affected.

    These ids leave gaps in dashboard charts. ``suggested_id`` is the entity matched after trimming,
    uppercasing and stripping a school code's leading zeros. ``last_reported_year`` is the latest
    earlier year with the exact id, which distinguishes a closed or recoded school from a typo.
    """
    known_ids = materialize(entities.select(*_ENTITY_JOIN_KEY).distinct(), "entity-ids")
    selection_counts = (
        selections.select(
            "exam_year", explode(array_distinct("entity_ids")).alias("entity_id")
        )
        .filter(col("entity_id").isNotNull())
        .groupBy(*_ENTITY_JOIN_KEY)
        .agg(count("*").alias("selections"))
    )
    unresolved = find_missing_in_year(
        selection_counts, known_ids, "entity_id", "last_reported_year"
    )
    normalized_id = regexp_replace(upper(trim("entity_id")), r"\A0+(?=[0-9]+\z)", "")
    suggestion_lookup = known_ids.withColumn(
        "tidied", col("entity_id")
    ).withColumnRenamed("entity_id", "suggested_id")
    return (
        unresolved.withColumn("tidied", normalized_id)
        .join(suggestion_lookup, ["tidied", "exam_year"], "left")
        .select(
            "exam_year", "entity_id", "selections", "suggested_id", "last_reported_year"
        )
    )


def run_unresolved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in saved selections that match no entity, and suggest corrections."""
    data = ExamData(spark, data_dir)
    entities = rollup_attendance(
        data.candidates, data.patched, distinct_years(data.records)
    )
    return unresolved_selections(data.selections, entities)
