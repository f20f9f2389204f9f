"""The revision table, which stores the latest update for each candidate."""

from pyspark.sql import SparkSession

from examtally import schemas
from examtally.domain import CANDIDATE_KEY
from examtally.sources.commit_log import partition_by_year_and_bucket
from examtally.sources.keyed_table import KeyedTable

_REVISION_SCHEMA = (
    f"{schemas.RESULT}, published_at timestamp, update_id bigint, is_withdrawn boolean, "
    f"replaced struct<county: string, school_id: bigint, mev: {schemas.MARK_TYPE}>"
)


def get_candidate_table_layout(spark: SparkSession) -> dict:
    """Return the partitioning and sort order for tables queried by ``candidate_id``."""
    return {
        "partitions": partition_by_year_and_bucket(spark, "candidate_id"),
        "sorted_by": "candidate_id",
    }


def get_revision_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the revision table under ``root``. Each row also has the candidate's previous values."""
    return KeyedTable(
        spark,
        f"{root}/results",
        _REVISION_SCHEMA,
        CANDIDATE_KEY,
        **get_candidate_table_layout(spark),
    )
