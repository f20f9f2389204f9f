"""Approximate nearest neighbour search within each year, at a fixed cost per point.

Each of several index tables sorts the vectors along a randomly rotated and shifted space-filling
curve and splits them into equal-sized cells. A vector is compared only with its own cell in each
table, so the replication factor is independent of the number of vectors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    flatten,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sort_array,
)

from examtally.folders import materialize
from examtally.functions.kernels import find_nearest_neighbors, compute_curve_positions
from examtally.functions.marks import floor_divide
from examtally.operators.ranking import with_row_number
from examtally.operators.skew import salted_join, repartition_evenly
from examtally.operators.years import join_per_year

NUM_TABLES = 8
CELL_SIZE = 1024

_CELL_KEY = ["exam_year", "table", "cell"]

# Number of principal axes per curve. Each table randomly rotates all but the main axes.
_AXES, _MAIN_AXES = 9, 2

# Rounding keeps the axes independent of floating-point summation order.
_MOMENT_DIGITS = 9


def _mean_and_covariance(targets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the vectors' mean and covariance, collecting only sums of pairwise products."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), np.stack(batch["vector"])]
            )
            sums = (augmented.T @ augmented).ravel()
            yield pd.DataFrame({"at": np.arange(len(sums)), "total": sums})

    partial_sums = targets.select("vector").mapInPandas(
        compute_partial_sums, "at bigint, total double"
    )
    sums = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("at").sum("total").collect())
        ]
    )
    moments = (
        (sums / sums[0]).round(_MOMENT_DIGITS).reshape(round(len(sums) ** 0.5), -1)
    )
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)


def _curve_positions(targets: DataFrame, tables: int) -> Column:
    """Return an array column with the vector's position on each table's curve."""
    mean, covariance = _mean_and_covariance(targets)
    rng, curves = np.random.default_rng(0), []
    principal_axes = np.linalg.eigh(covariance)[1][:, ::-1][:, :_AXES]
    main_axes = principal_axes[:, :_MAIN_AXES]
    minor_axes = principal_axes[:, _MAIN_AXES:]
    for _ in range(tables):
        rotation = np.linalg.qr(rng.normal(size=(minor_axes.shape[1],) * 2))[0]
        axes = np.hstack([main_axes, minor_axes @ rotation])
        variances = (
            (axes.T @ covariance @ axes).diagonal().clip(min=10.0**-_MOMENT_DIGITS)
        )
        curves.append(
            (axes, np.sqrt(variances), rng.uniform(-0.5, 0.5, len(variances)))
        )

    @pandas_udf("array<bigint>")
    def project_onto_curves(vectors: pd.Series) -> pd.Series:
        centred = np.stack(vectors) - mean
        positions = [
            compute_curve_positions(centred @ axes, *params) for axes, *params in curves
        ]
        return pd.Series(list(np.column_stack(positions)))

    return project_onto_curves("vector")


def assign_cells(targets: DataFrame, tables: int, cell_size: int) -> DataFrame:
    """Assign each target to one ``cell`` per ``table``, of at most ``cell_size`` same-year rows."""
    positions = lit([0]) if targets.isEmpty() else _curve_positions(targets, tables)
    exploded = targets.select("*", posexplode(positions).alias("table", "position"))
    numbered = with_row_number(exploded, ["exam_year", "table"], ["position", "id"])
    year_size = col("count")
    cell = floor_divide((col("place") - 1) * ceil(year_size / cell_size), year_size)
    with_counts = join_per_year(numbered, targets.groupBy("exam_year").count())
    return with_counts.select(*targets.columns, "table", cell.alias("cell"))


def nearest_neighbours(
    points: DataFrame, k: int, tables: int = NUM_TABLES, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours within the same year.

    ``points`` is a materialized table of ``exam_year``, ``id`` and ``vector``. Every point gets
    ``k`` neighbours if its year has that many, each with its rank (``place``) and exact
    ``distance``. More tables or larger cells improve recall. Identical vectors are queried once,
    and only ``k + 1`` of them need to be indexed.
    """
    if cell_size < 2 * (k + 1):
        raise ValueError("a cell must have room for twice a point and its neighbours")

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        queries = cell[cell["copy"] == 1]
        cell_vectors = np.stack(cell["vector"])
        query_vectors = cell_vectors[cell["copy"] == 1]
        indices = find_nearest_neighbors(query_vectors, cell_vectors, k + 1)
        distances = np.linalg.norm(
            query_vectors[:, None] - cell_vectors[indices], axis=2
        )
        peer_ids = cell["id"].to_numpy()[indices]
        return queries[["exam_year", "id"]].assign(
            distance=list(distances), peer_id=list(peer_ids)
        )

    vector_key = ["exam_year", "vector"]
    copy_number = row_number().over(Window.partitionBy(*vector_key).orderBy("id"))
    capped_points = points.withColumn("copy", copy_number).where(col("copy") <= k + 1)
    targets = materialize(
        capped_points.select("exam_year", "id", "vector", "copy"), "targets"
    )

    cells = repartition_evenly(
        assign_cells(targets, tables, cell_size), _CELL_KEY
    ).groupBy(*_CELL_KEY)
    schema = "exam_year int, id bigint, distance array<double>, peer_id array<bigint>"
    candidate_peers = array_distinct(
        flatten(collect_list(arrays_zip("distance", "peer_id")))
    )
    peers_by_vector = (
        cells.applyInPandas(search_cell, schema)
        .groupBy("id", "exam_year")
        .agg(F.slice(sort_array(candidate_peers), 1, k + 1).alias("peers"))
        .join(targets, ["id", "exam_year"])
        .select(*vector_key, "peers")
    )
    other_peers = F.slice(
        F.filter("peers", lambda peer: peer["peer_id"] != col("id")), 1, k
    )
    return (
        salted_join(points, peers_by_vector, vector_key, spread_by=["id"])
        .select("exam_year", "id", posexplode(other_peers).alias("before", "peer"))
        .withColumn("place", col("before") + 1)
        .select("exam_year", "id", "place", "peer.peer_id", "peer.distance")
    )
