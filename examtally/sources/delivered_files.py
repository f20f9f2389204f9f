"""Load delivered files into DataFrames from folders named after the exam year."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from examtally.folders import create_empty_df

# Files up to this size are parsed as a single value, which is faster. Larger files are split.
WHOLE_FILE_SETTING = "spark.examtally.wholeFileBytes"
WHOLE_FILE_BYTES = 32 << 20

_FILE_SCAN_SCHEMA = (
    "file_id string, exam_year int, file_name string, fetched_at timestamp, file_bytes bigint, "
    "split bigint, value string"
)


def _scan(
    spark: SparkSession, root: str, years: Sequence[int], pattern: str, **reader_options
) -> DataFrame:
    reader = spark.read.options(
        pathGlobFilter=pattern, recursiveFileLookup=True, **reader_options
    )
    yearly_dfs = (
        reader.load(f"{root}/{year}", "text").select(
            col("_metadata.file_path").alias("file_id"),
            lit(year).alias("exam_year"),
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_modification_time").alias("fetched_at"),
            col("_metadata.file_size").alias("file_bytes"),
            col("_metadata.file_block_start").alias("split"),
            "value",
        )
        for year in years
    )
    return reduce(
        DataFrame.unionByName, yearly_dfs, create_empty_df(spark, _FILE_SCAN_SCHEMA)
    )


def scan_files(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    pattern: str,
    delimiter: str,
    whole_file_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Recursively scan ``<root>/<year>`` for files whose name matches a glob pattern.

    The first DataFrame has one row per small file, with the columns of the raw file tables.
    ``file_id`` is the file's path, so files are read in path order, and ``fetched_at`` is its
    modification time. The second holds the large files, with one row per delimited ``piece``.
    Spark applies the size filter during file listing, so neither scan opens the other's files.
    """
    if whole_file_bytes is None:
        whole_file_bytes = int(
            spark.conf.get(WHOLE_FILE_SETTING, str(WHOLE_FILE_BYTES))
        )
    is_small = col("file_bytes") <= whole_file_bytes
    small_files = _scan(spark, root, years, pattern, wholetext=True).filter(is_small)
    large_file_pieces = _scan(spark, root, years, pattern, lineSep=delimiter).filter(
        ~is_small
    )
    return (
        small_files.drop("file_bytes", "split").withColumnRenamed("value", "file_text"),
        large_file_pieces.withColumnRenamed("value", "piece"),
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by file if there are fewer partitions than cores, as with compressed input."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.select("file_id").rdd.getNumPartitions() >= parallelism:
        return files
    return files.repartition(parallelism, "file_id")
