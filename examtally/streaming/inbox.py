"""Deduplication of feed updates across batches, however late a duplicate arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from examtally.operators.dedupe import first_per_key
from examtally.sources.commit_log import CommitLog


def deduplicate_updates(updates: DataFrame, seen_updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_id`` and drop those already in ``seen_updates``.

    ``dropDuplicates`` without a watermark would keep every ID in the state store forever, look
    each one up individually, and send all duplicates of an update to one task. Here duplicates are
    reduced before the shuffle, and seen IDs are found by a columnar scan that skips other ID ranges.
    """
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    seen_in_range = seen_updates.filter(
        col("update_id").between(lit(min_id), lit(max_id))
    )
    deduplicated = first_per_key(updates, ["update_id"], ["received_at"])
    return deduplicated.join(seen_in_range, "update_id", "left_anti")


class Inbox:
    """A deduplicated log of the updates a job has seen, limited to the columns it needs."""

    def __init__(self, spark: SparkSession, root: str, schema: str, **layout_options):
        self.log = CommitLog(spark, f"{root}/inbox", schema, **layout_options)

    def earlier(self, batch_id: int, near: DataFrame) -> DataFrame:
        """Read the updates stored before a batch, pruned to the partitions ``near`` maps to."""
        return self.log.read_near(near, before=batch_id).drop("_version")

    def admit(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's updates that were not seen in any earlier batch."""
        new_updates = deduplicate_updates(updates, self.earlier(batch_id, near=updates))
        return self.log.append(new_updates, batch_id)
