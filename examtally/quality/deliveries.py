"""Completeness check that every county has delivered readable result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, sha2, when

from examtally.operators.years import list_years, year_array
from examtally.sources.candidate_json import decode_candidate_files
from examtally.sources.raw_tables import RawTables


def delivery_completeness(files: DataFrame, counties: DataFrame) -> DataFrame:
    """Return file counts, record counts and the delivery status for each year and county.

    Duplicate downloads are detected by their SHA-256 digest, to avoid grouping on the file text.
    """
    delivery_key = ["exam_year", "county"]
    file_stats = decode_candidate_files(files, counties).select(
        "exam_year",
        col("file_county").alias("county"),
        sha2("file_text", 256).alias("digest"),
        array_size("records").alias("records"),
    )
    distinct_files = file_stats.groupBy(*delivery_key, "digest", "records").agg(
        count("*").alias("copies")
    )
    is_readable = col("records").isNotNull()
    copies = col("copies")
    delivery_stats = distinct_files.groupBy(*delivery_key).agg(
        F.sum(copies).alias("files"),
        F.sum(when(~is_readable, copies)).alias("unreadable_files"),
        F.sum(when(is_readable, copies - 1)).alias("repeated_files"),
        F.sum("records").alias("records"),
    )

    exam_year = explode(year_array(list_years(files))).alias("exam_year")
    status = (
        when(col("files") == 0, "missing")
        .when(col("unreadable_files") > 0, "damaged")
        .when(col("records") == 0, "empty")
        .otherwise("complete")
    )
    expected = counties.select(exam_year, "county")
    return (
        expected.join(delivery_stats, delivery_key, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def run_delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each county's delivery for each year as complete, damaged, empty or missing."""
    raw = RawTables(spark, data_dir)
    return delivery_completeness(raw.candidate_files, raw.counties)
