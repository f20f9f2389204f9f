"""Read the small, manually maintained CSV files stored next to the delivered year folders.

Each file is optional and has a header and the columns of the raw table of the same name. A
malformed row fails the job, because silently skipping a patch would drop a school.
"""

from pyspark.sql import DataFrame, SparkSession

from examtally import schemas
from examtally.folders import create_empty_df, exists
from examtally.operators.counties import official_counties
from examtally.sources.raw_tables import RawTables

_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
}


def _scan_patches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.csv(path, schema, **_STRICT_CSV_OPTIONS)


def scan_code_remaps(spark: SparkSession, root: str) -> DataFrame:
    """``code_remaps.csv``, or no remaps."""
    return _scan_patches(spark, f"{root}/code_remaps.csv", schemas.CODE_REMAPS)


def scan_extra_schools(spark: SparkSession, root: str) -> DataFrame:
    """``extra_schools.csv``, or no schools."""
    return _scan_patches(spark, f"{root}/extra_schools.csv", schemas.EXTRA_SCHOOLS)


def scan_counties(spark: SparkSession, root: str | None) -> DataFrame:
    """``counties.csv``, or else the raw table ``counties.parquet``, or else the built-in list."""
    if root is not None and exists(spark, f"{root}/counties.csv"):
        return spark.read.csv(
            f"{root}/counties.csv", schemas.COUNTIES, **_STRICT_CSV_OPTIONS
        )
    if root is not None and exists(spark, f"{root}/counties.parquet"):
        return RawTables(spark, root).counties
    return official_counties(spark)
