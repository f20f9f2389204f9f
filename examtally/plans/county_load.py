"""A resumable load that commits one county at a time."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5

from examtally import schemas
from examtally.folders import (
    create_empty_df,
    list_names,
    allocate_temp_folder,
    write_marker,
)
from examtally.functions.text import or_empty
from examtally.operators.candidates import county_totals
from examtally.operators.skew import salted_join

_LEDGER_SCHEMA = (
    "exam_year int, county string, run_no int, stored_rows bigint, present bigint, "
    f"grade_sum {schemas.MARK_TOTAL_TYPE}"
)

# A failure loses at most one batch of counties. More batches mean less rework but more Spark jobs.
NUM_BATCHES = 6


def _folder_name() -> Column:
    """Return the county partition key, hashed so that any value is a valid directory name."""
    return md5(or_empty("county"))


def _write_by_county(candidates: DataFrame, path: str) -> DataFrame:
    keyed_df = candidates.withColumn("county_key", _folder_name())
    keyed_df.hint("rebalance", "county_key").write.parquet(
        path, partitionBy="county_key"
    )
    return candidates.sparkSession.read.schema(keyed_df.schema).parquet(path)


def partition_by_county(candidates: DataFrame) -> DataFrame:
    """Materialize the candidates partitioned by county, so a load reads each county only once."""
    return _write_by_county(
        candidates, f"{allocate_temp_folder(candidates.sparkSession, 'counties')}/rows"
    )


class CountyStore:
    """Candidates stored in (year, county) partitions, with a ledger of the committed partitions.

    Each attempt writes a batch of counties and their ledger rows to a new directory, then commits
    each county by writing a marker file. Data without a marker is never read, so a partition is
    either committed in full exactly once or still pending. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def candidates(self) -> DataFrame:
        """Return the candidates in all committed partitions."""
        return self._committed("candidates", schemas.CANDIDATES)

    def ledger(self) -> DataFrame:
        """Return one row per committed partition, with the run that wrote it and its totals."""
        return self._committed("ledger", _LEDGER_SCHEMA)

    def load(
        self,
        candidates: DataFrame,
        run_no: int,
        *,
        batches: int = NUM_BATCHES,
        should_stop: Callable[[str], bool] = lambda county: False,
    ) -> list[str]:
        """Write the pending partitions in county order and return the counties committed.

        ``candidates`` must contain only complete partitions. It is scanned once per batch, so it
        should come from :func:`partition_by_county`. ``run_no`` is only a label in the ledger.
        ``should_stop`` is called before each commit, so that a run can stop at a deadline.
        """
        if "county_key" not in candidates.columns:
            candidates = candidates.withColumn("county_key", _folder_name())
        join_keys = ["exam_year", "county_key"]
        committed_keys = self.ledger().select(
            "exam_year", _folder_name().alias("county_key")
        )
        pending = salted_join(
            candidates,
            committed_keys,
            join_keys,
            "left_anti",
            spread_by=["candidate_id"],
        )
        counties = sorted(
            pending.select(or_empty("county"), "county_key").distinct().collect()
        )

        committed_counties = []
        batch_size = max(math.ceil(len(counties) / batches), 1)
        for start in range(0, len(counties), batch_size):
            batch = counties[start : start + batch_size]
            batch_df = pending.filter(col("county_key").isin([key for _, key in batch]))
            attempt_id = self._attempt(batch_df, run_no)
            for county, key in batch:
                if should_stop(county):
                    return committed_counties
                write_marker(self.spark, f"{self.root}/committed/{attempt_id}.{key}")
                committed_counties.append(county)
        return committed_counties

    def _attempt(self, candidates: DataFrame, run_no: int) -> str:
        attempt_id = f"run-{run_no}-{uuid.uuid4().hex}"
        attempt_dir = f"{self.root}/attempts/{attempt_id}"
        totals = county_totals(
            _write_by_county(candidates, f"{attempt_dir}/candidates")
        )
        metadata_cols = {"run_no": lit(run_no), "county_key": _folder_name()}
        totals.withColumns(metadata_cols).write.parquet(f"{attempt_dir}/ledger")
        return attempt_id

    def _committed(self, table: str, schema: str) -> DataFrame:
        keys_by_attempt = defaultdict(list)
        for marker in list_names(self.spark, f"{self.root}/committed"):
            attempt_id, key = marker.split(".")
            keys_by_attempt[attempt_id].append(key)
        reader = self.spark.read.schema(f"{schema}, county_key string")
        attempt_dfs = (
            reader.parquet(f"{self.root}/attempts/{attempt_id}/{table}")
            .filter(col("county_key").isin(keys))
            .drop("county_key")
            for attempt_id, keys in keys_by_attempt.items()
        )
        return reduce(DataFrame.union, attempt_dfs, create_empty_df(self.spark, schema))
