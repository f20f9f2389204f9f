"""Tables partitioned by exam year. Reloads always replace whole partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from examtally.errors import EmptyDeliveryError
from examtally.folders import create_empty_df, list_names
from examtally.operators.years import filter_years

_YEAR_PARTITION_PREFIX = "exam_year="

# Parquet writes a CRC per page but skips verification by default, so corruption can go unnoticed.
_VERIFY_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


def get_year_partition_path(path: str, year: int) -> str:
    """Return the path of a year's partition under ``path``."""
    return f"{path}/{_YEAR_PARTITION_PREFIX}{year}"


def list_stored_years(spark: SparkSession, path: str) -> list[int]:
    """List the years that have a partition under ``path``."""
    partition_names = (
        name
        for name in list_names(spark, path)
        if name.startswith(_YEAR_PARTITION_PREFIX)
    )
    return sorted(
        int(name.removeprefix(_YEAR_PARTITION_PREFIX)) for name in partition_names
    )


@dataclass(frozen=True)
class YearTable:
    """A Parquet table partitioned by ``exam_year``."""

    spark: SparkSession
    path: str
    schema: str

    def years(self) -> list[int]:
        """List the stored years."""
        return list_stored_years(self.spark, self.path)

    def read(self, years: Sequence[int] | None = None, **options) -> DataFrame:
        """Read the given years (all by default), pruning all other partitions.

        A page checksum mismatch fails the read. ``options`` are passed to the Parquet reader.
        """
        if years is not None and not years:
            return create_empty_df(self.spark, self.schema)
        schema = StructType.fromDDL(self.schema)
        reader = self.spark.read.schema(schema).options(
            **_VERIFY_CHECKSUM_OPTIONS, **options
        )
        df = reader.parquet(self.path).select(*schema.names)
        return df if years is None else filter_years(df, years)

    def replace(self, df: DataFrame, years: Sequence[int]) -> None:
        """Overwrite the given years' partitions with ``df``, leaving other years unchanged.

        Spark swaps a partition only after the whole job has succeeded, so a failed write preserves
        the old data. A stored year with no rows in ``df`` is also preserved, and raises
        :class:`EmptyDeliveryError` after the other years are written. The swap is not atomic, so
        tables with concurrent readers are published as a ``ReleasedTable`` instead.
        """

        def list_partition_files(year: int) -> list[str]:
            return list_names(self.spark, get_year_partition_path(self.path, year))

        old_files = {
            year: list_partition_files(year) for year in self.years() if year in years
        }
        writer = filter_years(df, years).write.partitionBy("exam_year")
        writer.save(self.path, "parquet", "overwrite", partitionOverwriteMode="dynamic")

        if unchanged_years := [
            year
            for year, files in old_files.items()
            if files and files == list_partition_files(year)
        ]:
            raise EmptyDeliveryError(
                f"no rows came for {unchanged_years}; {self.path} keeps the old ones"
            )
