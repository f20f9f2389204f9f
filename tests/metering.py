"""Test helpers for collecting shuffle metrics and counting the rows that jobs read."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from examtally.sources.year_table import YearTable


class Shuffle(NamedTuple):
    """Column names, row count and output partition count of a shuffle."""

    columns: set[str]
    rows: int
    tasks: int


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _find_shuffles(node) -> Iterator[Shuffle]:
    if node.nodeName() == "Exchange":
        rows_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(
            {attr.name() for attr in _seq_to_list(node.output())},
            rows_written,
            node.numPartitions(),
        )
    is_stage = node.nodeName().endswith("QueryStage")
    for child in [node.plan()] if is_stage else _seq_to_list(node.children()):
        yield from _find_shuffles(child)


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute a DataFrame and return metrics for each shuffle, starting with the last."""
    df.collect()
    return list(
        _find_shuffles(df._jdf.queryExecution().executedPlan().finalPhysicalPlan())
    )


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the rows unchanged, adding their count to the accumulator on every read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def track_table_reads(spark: SparkSession, monkeypatch, table_name: str) -> Accumulator:
    """Return an accumulator that counts the rows subsequently read from the named table."""
    accumulator = spark.sparkContext.accumulator(0)
    original_read = YearTable.read

    def tracked_read(table: YearTable, *args, **kwargs) -> DataFrame:
        df = original_read(table, *args, **kwargs)
        return (
            with_row_counter(df, accumulator)
            if table_name in table.path.split("/")
            else df
        )

    monkeypatch.setattr(YearTable, "read", tracked_read)
    return accumulator
