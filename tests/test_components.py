"""Test that connected components converges quickly when a hub's edges span many partitions."""

from itertools import count

import pytest
from pyspark.sql.functions import lit

from examtally.operators import graph
from tests.tables import collect_sorted_rows


@pytest.mark.parametrize("first", [0, 1 << 40])
def test_converges_when_hub_has_fewer_neighbours_than_partitions(
    spark, configure, monkeypatch, first
):
    def flatten_with_call_limit(edges, flatten=graph._flatten, call_counter=count(1)):
        assert next(call_counter) <= 2
        return flatten(edges)

    configure("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(graph, "_flatten", flatten_with_call_limit)
    edges_df = spark.range(first, first + 20).withColumn("hub", lit(first + 20))
    components_df = graph.connected_components(edges_df, "id", "hub")
    assert collect_sorted_rows(components_df) == [
        (first + offset, first) for offset in range(21)
    ]
