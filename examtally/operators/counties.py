"""The county lookup table and joins against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit, map_from_arrays

from examtally.domain import COUNTY_NAMES


def official_counties(spark: SparkSession) -> DataFrame:
    """Return the built-in county list as a DataFrame of ``county`` and ``county_name``."""
    name_map = map_from_arrays(
        lit(list(COUNTY_NAMES)), lit(list(COUNTY_NAMES.values()))
    )
    return spark.range(1, numPartitions=1).select(
        explode(name_map).alias("county", "county_name")
    )


def join_counties(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left join a lookup table that has one row per official county.

    There are 42 counties regardless of data volume, so the table is broadcast. This also avoids
    the skew of shuffling all of the capital's rows to one task.
    """
    return df.join(broadcast(lookup_df), on, "left")


def lookup_county_name(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add ``county_name``, which is null unless ``county`` exactly matches a known code."""
    return join_counties(df, counties.select("county", "county_name"), "county")
