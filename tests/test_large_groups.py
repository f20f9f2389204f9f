"""Test skew-handling operators against equivalent unsalted or brute-force computations."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    spark_partition_id,
    when,
)

from examtally.folders import materialize
from examtally.operators.dedupe import first_per_key, split_duplicates
from examtally.operators.graph import connected_components
from examtally.operators.neighbours import assign_cells, nearest_neighbours
from examtally.operators.ranking import (
    with_row_number,
    top_n_per_group,
    with_local_rank,
    with_ranks,
)
from examtally.operators.skew import salted_join, two_sided_salted_join
from tests.comparing import assert_same_rows
from tests.tables import collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return skewed rows: a third share one key, a sixth have a null key, half share one value."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    value = when(row_id % 2 == 0, 50).otherwise(row_id % 97)
    return spark.range(60_000).select("id", key.alias("key"), value.alias("value"))


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    salted_df = salted_join(facts, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(
        salted_df, facts.join(lookup_df, "key", how).select(*salted_df.columns)
    )


def test_salted_join_matches_int_and_bigint_keys(spark, facts):
    lookup_df = spark.range(1000).select(col("id").cast("int").alias("key"))
    assert_same_rows(
        salted_join(facts, lookup_df, ["key"], spread_by=["id"]), facts.dropna()
    )


def test_salted_join_distributes_hot_and_null_keys(spark, facts):
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_share(facts.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(
            salted_join(facts, lookup_df, ["key"], "left", spread_by=["id"])
        )
        < 1 / 8
    )


def test_two_sided_salted_join_distributes_hot_key_on_either_side(spark, facts):
    uniform_df = spark.range(2000).select(
        (col("id") % 1000).alias("key"), col("id").alias("no")
    )
    for sides, id_cols in (
        ((facts, uniform_df), ("id", "no")),
        ((uniform_df, facts), ("no", "id")),
    ):
        joined_df = two_sided_salted_join(*sides, ["key"], *id_cols)
        assert_same_rows(
            joined_df, facts.join(uniform_df, "key").select(*joined_df.columns)
        )
        assert largest_partition_share(joined_df) < 1 / 6


def test_two_sided_salted_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    left_df = spark.range(1500, numPartitions=2).select("id", key)
    right_df = left_df.withColumnRenamed("id", "no")
    joined_df = two_sided_salted_join(left_df, right_df, ["key"], "id", "no")
    counts = joined_df.agg(count("*"), count_distinct("id", "no")).first()
    assert tuple(counts) == (500 * 500 + 1000,) * 2


def test_split_duplicates_keeps_first_rows_and_distributes_rejected_rows(facts):
    deduplicated_df, rejected_df = split_duplicates(facts, ["key"], ["id"])
    assert_same_rows(deduplicated_df, first_per_key(facts.dropna(), ["key"], ["id"]))
    assert_same_rows(deduplicated_df.union(rejected_df.drop("reason")), facts)
    assert largest_partition_share(rejected_df) < 1 / 8


def test_with_ranks_matches_window_rank(facts):
    ranked_df = with_ranks(facts, {"own": ["key"]}, "value", ["id"]).drop("own_size")
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_same_rows(ranked_df, facts.withColumn("own_rank", rank.cast("bigint")))


def test_with_local_rank_matches_window_rank_without_partition_skew(facts):
    ranked_df = with_local_rank(facts, "own", ["key"], "value", ["id"])
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_same_rows(ranked_df, facts.withColumn("own_rank", rank.cast("bigint")))
    assert largest_partition_share(ranked_df.where("own_rank > 0")) < 1 / 8


def test_row_numbers_continue_across_partitions(facts):
    non_null_df = facts.dropna()
    order_by = [desc("value"), "id"]
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("bigint")
    )
    assert_same_rows(
        with_row_number(non_null_df, ["key"], order_by),
        non_null_df.withColumn("place", row_number),
    )


def test_top_n_per_group_breaks_large_tie_at_cutoff(facts):
    non_null_df = facts.dropna()
    window = Window.partitionBy("key")
    top_df = top_n_per_group(
        non_null_df, ["key"], "value", ["id"], lambda size: floor(size / 2)
    )
    row_number = F.row_number().over(window.orderBy(desc("value"), "id")).cast("bigint")
    numbered_df = non_null_df.withColumns(
        {"group_size": count("*").over(window), "place": row_number}
    )
    assert_same_rows(top_df, numbered_df.where("place <= floor(group_size / 2)"))


def test_connected_components_handles_long_path_star_and_cycle(spark):
    path = np.random.default_rng(0).permutation(300).tolist()
    edges = list(zip(path, path[1:])) + [(5000, leaf) for leaf in range(1000, 3000)]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (9999, 9999)]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), "a", "b"
    )
    expected = dict.fromkeys(path, 0) | dict.fromkeys([5000, *range(1000, 3000)], 1000)
    assert collect_sorted_rows(components_df) == sorted(
        (expected | dict.fromkeys([-1, -2, -3], -3)).items()
    )


@pytest.mark.parametrize("cell_size, slack, share", [(1024, 1.0, 1.0), (40, 1.1, 0.9)])
def test_nearest_neighbours_are_complete_and_within_tolerance_of_exact(
    spark, cell_size, slack, share
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 6)) * [4, 2, 1, 1, 0.5, 0]
    vectors[:300] = vectors[0]
    vectors_by_year = {2021: vectors, 2022: rng.normal(size=(4, 6)), 2023: vectors[:1]}
    rows = [
        (year, *point)
        for year, matrix in vectors_by_year.items()
        for point in enumerate(matrix.tolist())
    ]
    points_df = table(spark, "exam_year int, id bigint, vector array<double>", rows)

    neighbours = nearest_neighbours(points_df, 5, cell_size=cell_size).toPandas()
    assert neighbours.groupby("exam_year").size().to_dict() == {
        2021: 900 * 5,
        2022: 4 * 3,
    }
    assert not neighbours.duplicated(["exam_year", "id", "peer_id"]).any()
    assert (neighbours.id != neighbours.peer_id).all()
    for year, peers in neighbours.groupby("exam_year"):
        distances = np.linalg.norm(
            vectors_by_year[year][:, None] - vectors_by_year[year], axis=2
        )
        exact_distances = np.sort(distances)[peers.id, peers.place]
        assert np.allclose(peers.distance, distances[peers.id, peers.peer_id])
        assert (peers.distance <= slack * exact_distances + 1e-9).mean() >= share


@pytest.mark.parametrize("size", [1500, 30_000])
def test_nearest_neighbours_scales_linearly_and_stays_accurate(spark, size):
    rng = np.random.default_rng(size)
    grades = rng.normal(rng.normal(6.5, 1, (size, 1)), 1.7, (size, 40))
    profiles = (grades[:, :, None] < np.arange(1.5, 10.1, 0.5)).mean(axis=1)
    rows = [(2024, *profile) for profile in enumerate(profiles.tolist())]
    schema = "exam_year int, id bigint, vector array<double>"
    points_df = materialize(table(spark, schema, rows), "profiles")

    cell_sizes_df = (
        assign_cells(points_df, tables=8, cell_size=256)
        .groupBy("table", "cell")
        .count()
    )
    assignment_count, max_cell_size = cell_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert assignment_count == 8 * size and max_cell_size <= 256

    neighbours = nearest_neighbours(points_df, 5, cell_size=256).toPandas()
    assert len(neighbours) == 5 * size
    peers = neighbours[neighbours.id < 300]
    exact_distances = np.sort(
        [np.linalg.norm(profiles - profile, axis=1) for profile in profiles[:300]]
    )
    assert (
        peers.distance <= 1.1 * exact_distances[peers.id, peers.place] + 1e-9
    ).mean() >= 0.97
