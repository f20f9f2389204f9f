"""Analysis of how appeals affect marks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from examtally.domain import SUBJECTS
from examtally.functions.marks import to_bucket, percentage, to_points
from examtally.functions.rules import any_of
from examtally.operators.entities import (
    COUNTY,
    ENTITY_COLUMNS,
    NATION,
    explode_entities,
)
from examtally.schemas import MARK_TOTAL_TYPE
from examtally.sources.raw_tables import RawTables


def explode_papers(records: DataFrame) -> DataFrame:
    """Explode records into one row per paper taken.

    Adds ``subject``, ``initial`` and ``final``, which is null unless the paper was appealed.
    """
    paper_structs = (
        struct(
            lit(subject.name).alias("subject"),
            col(subject.initial).alias("initial"),
            when(col(subject.final) > 0, col(subject.final)).alias("final"),
        )
        for subject in SUBJECTS
    )
    return records.select("*", inline(array(*paper_structs))).filter(col("initial") > 0)


def get_appealed_papers(records: DataFrame) -> DataFrame:
    """Return appealed papers. The filter on records with appeals is pushed down to the scan."""
    appealed_records = records.filter(
        any_of(col(subject.final) > 0 for subject in SUBJECTS)
    )
    return explode_papers(appealed_records).filter(col("final").isNotNull())


def appeal_outcomes(records: DataFrame) -> DataFrame:
    """Aggregate papers, appeals and mark changes by subject, nationally and per county."""
    papers = explode_papers(records).withColumn("change", col("final") - col("initial"))
    change = col("change")
    return (
        explode_entities(papers, [NATION, COUNTY])
        .groupBy(*ENTITY_COLUMNS, "subject")
        .agg(
            count("*").alias("papers"),
            count(change).alias("appeals"),
            count_if(change > 0).alias("raised"),
            count_if(change < 0).alias("lowered"),
            count_if(change == 0).alias("unchanged"),
            coalesce(F.sum(change), lit(0)).cast(MARK_TOTAL_TYPE).alias("total_change"),
            F.min(change).alias("min_change"),
            F.max(change).alias("max_change"),
        )
    )


def appeal_bucket_moves(records: DataFrame) -> DataFrame:
    """Count appeals by initial and final bucket, with their share of the initial bucket's total."""
    transitions = get_appealed_papers(records).groupBy(
        "exam_year",
        "subject",
        to_bucket(to_points("initial")).alias("from_bucket"),
        to_bucket(to_points("final")).alias("to_bucket"),
    )
    bucket_total = F.sum("appeals").over(
        Window.partitionBy("exam_year", "subject", "from_bucket")
    )
    transition_counts = transitions.agg(count("*").alias("appeals"))
    return transition_counts.withColumn("share", percentage("appeals", bucket_total))


def run_appeal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report appeal counts and the resulting mark changes."""
    return appeal_outcomes(RawTables(spark, data_dir).records)


def run_appeal_bucket_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions of appealed papers between half-point buckets."""
    return appeal_bucket_moves(RawTables(spark, data_dir).records)
