"""Hamming-distance search over 64-bit fingerprints using the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to d - m + 1. Two fingerprints within distance d are then within the threshold on at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per
fingerprint, which avoids the partitions where it has many false-positive candidates.

Statistics affect only the cost. Any choice of partitions and thresholds finds the same matches.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from examtally.folders import materialize
from examtally.llm.batches import (
    Batches,
    run_start_mask,
    slice_by_weight,
    rebatch_by_key,
)
from examtally.operators.skew import salted_join, repartition_evenly

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as comparing this many candidates.
_PROBE_COST = 30

# Candidate counts are estimated from exact histograms over chunks of at most this many bits.
_HISTOGRAM_BITS = 16

# Skewed buckets are split into tiles of roughly TILE_SIZE entries by TILE_SIZE probes.
TILE_SIZE = 1024

_MAX_PAIRS_PER_BATCH = 1 << 20

BitPartition = Sequence[int]


def _to_fingerprint_array(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _extract_bits(values: np.ndarray, bits: BitPartition) -> np.ndarray:
    """Pack the selected bits of each value into the low bits of an integer."""
    return sum(
        (values >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _total(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a count matrix over all batches. Its fixed shape bounds the data sent to the driver."""

    def sum_batches(batches: Batches) -> Batches:
        counts = sum(
            (count_fn(_to_fingerprint_array(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    partial_sums = fingerprints.mapInArrow(sum_batches, "cell long, n long")
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def count_bit_pairs(values: np.ndarray) -> np.ndarray:
    """Count, for each pair of bits, the values in which both are set."""
    bits = (values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64)


def choose_partition_count(n_values: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniform data. More values need wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        budgets = (
            len(split)
            for split in np.array_split(range(max_distance + 1), n_partitions)
        )
        n_probes = sum(
            math.comb(width, n_flips) for budget in budgets for n_flips in range(budget)
        )
        return n_probes * (_PROBE_COST + n_values / 2**width)

    return min(
        range(2, min(max(max_distance + 1, 2), FINGERPRINT_BITS) + 1), key=estimate_cost
    )


def group_correlated_bits(
    bit_pairs: np.ndarray, n_values: int, n_partitions: int
) -> list[BitPartition]:
    """Build equal-width partitions by greedily adding the most correlated unassigned bit.

    This concentrates skew in a few partitions and keeps the others selective.
    """
    joint_probs = bit_pairs / max(n_values, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # Treat constant bits as fully correlated: like duplicated bits, they add no information.
    correlation = np.abs(
        np.divide(
            covariance,
            std_products,
            out=np.ones_like(joint_probs),
            where=std_products > 0,
        )
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for split in np.array_split(range(FINGERPRINT_BITS), n_partitions):
        members: list[int] = []
        while len(members) < len(split):
            scores = correlation[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        partitions.append(members)
    return partitions


def _split_into_chunks(partition: BitPartition) -> list[BitPartition]:
    starts = range(0, len(partition), _HISTOGRAM_BITS)
    return [partition[start : start + _HISTOGRAM_BITS] for start in starts]


def count_chunk_values(
    values: np.ndarray, partitions: Sequence[BitPartition]
) -> np.ndarray:
    """Return one histogram for each chunk of each partition."""
    keys = (
        _extract_bits(values, chunk)
        for bits in partitions
        for chunk in _split_into_chunks(bits)
    )
    return np.array([np.bincount(key, minlength=1 << _HISTOGRAM_BITS) for key in keys])


def _compute_distance_distribution(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return the fraction of all values at each Hamming distance from each chunk value."""
    fractions = np.zeros((max_distance + 1, 1 << width), np.float32)
    fractions[0] = histogram[: 1 << width] / max(histogram.sum(), 1)
    for bit in range(width):
        fractions[1:] += fractions[:-1, np.arange(1 << width) ^ 1 << bit]
    return fractions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the cheapest valid thresholds per partition and value using dynamic programming.

    ``costs[partition, budget, value]`` is the cost of the threshold ``budget - 1``. For each
    value, the budgets across partitions must sum to the maximum budget.
    """
    n_partitions, n_budgets, n_values = costs.shape
    min_costs = np.full((n_budgets, n_values), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for partition in range(n_partitions):
        for total in reversed(range(n_budgets)):
            options = costs[partition, : total + 1] + min_costs[total::-1]
            choices[partition, total], min_costs[total] = options.argmin(
                axis=0
            ), options.min(axis=0)

    budgets = np.zeros((n_partitions, n_values), np.int64)
    for partition in reversed(range(n_partitions)):
        remaining = n_budgets - 1 - budgets.sum(axis=0)
        budgets[partition] = choices[partition, remaining, np.arange(n_values)]
    return budgets - 1


class ProbePlanner:
    """Chooses the buckets each fingerprint is indexed in and probes. Its state is a few MB."""

    def __init__(
        self,
        partitions: Sequence[BitPartition],
        histograms: np.ndarray,
        max_distance: int,
    ):
        self._partitions = partitions
        self._max_distance = max_distance
        self._n_values = int(histograms[0].sum())
        histogram_iter = iter(histograms)
        self._shares = [
            [
                _compute_distance_distribution(
                    next(histogram_iter), len(chunk), max_distance
                )
                for chunk in _split_into_chunks(bits)
            ]
            for bits in partitions
        ]

    def _costs(self, values: np.ndarray, partition_id: int) -> np.ndarray:
        """Estimate the probe and candidate cost per budget, assuming independent chunks."""
        bits = self._partitions[partition_id]
        distances = range(self._max_distance + 1)
        n_candidates = np.zeros((len(distances), len(values)))
        n_candidates[0] = self._n_values
        for chunk, distribution in zip(
            _split_into_chunks(bits), self._shares[partition_id]
        ):
            fractions = distribution[:, _extract_bits(values, chunk)]
            n_candidates = np.array(
                [
                    (n_candidates[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in distances
                ]
            )
        n_probes = np.array(
            [[math.comb(len(bits), distance)] for distance in distances]
        )
        return np.pad(
            np.cumsum(n_candidates + _PROBE_COST * n_probes, axis=0), ((1, 0), (0, 0))
        )

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return each partition's threshold for each value, where -1 skips the partition."""
        partition_ids = range(len(self._partitions))
        return allocate_thresholds(
            np.array(
                [self._costs(values, partition_id) for partition_id in partition_ids]
            )
        )

    def _visits(
        self, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        for partition_id, (bits, thresholds) in enumerate(
            zip(self._partitions, self.thresholds(values))
        ):
            buckets = partition_id << FINGERPRINT_BITS // 2 | _extract_bits(
                values, bits
            )
            yield buckets, values, False
            for distance in range(thresholds.max() + 1):
                base_buckets = buckets[thresholds >= distance]
                probe_values = values[thresholds >= distance]
                for flipped in combinations(range(len(bits)), distance):
                    yield base_buckets ^ sum(
                        1 << position for position in flipped
                    ), probe_values, True

    def visit_buckets(self, batches: Batches) -> Batches:
        """Yield index entries and probes as rows of ``bucket``, ``fingerprint``, ``is_probe``."""
        for batch in batches:
            for buckets, values, is_probe in self._visits(_to_fingerprint_array(batch)):
                columns = [
                    buckets,
                    values.view(np.int64),
                    np.full(len(values), is_probe),
                ]
                yield pa.record_batch(
                    columns, names=["bucket", "fingerprint", "is_probe"]
                )


def _fit_probe_planner(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None
) -> ProbePlanner:
    n_values = fingerprints.count()
    partitions = group_correlated_bits(
        _total(fingerprints, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS)),
        n_values,
        n_partitions or choose_partition_count(n_values, max_distance),
    )
    shape = (
        sum(len(_split_into_chunks(bits)) for bits in partitions),
        1 << _HISTOGRAM_BITS,
    )
    histograms = _total(
        fingerprints, lambda values: count_chunk_values(values, partitions), shape
    )
    return ProbePlanner(partitions, histograms, max_distance)


def _assign_tiles(bucket_rows: DataFrame, tile_side: int) -> DataFrame:
    """Replicate rows across tiles so each probe-entry pair of a bucket is in exactly one tile."""
    is_probe = col("is_probe")
    grid_sizes = bucket_rows.groupBy("bucket").agg(
        ceil(count_if(is_probe) / tile_side).alias("probe_pieces"),
        ceil(count_if(~is_probe) / tile_side).alias("entry_pieces"),
    )
    skewed_buckets = materialize(
        grid_sizes.filter(greatest("probe_pieces", "entry_pieces") > 1), "crowded"
    )
    with_sizes = salted_join(
        bucket_rows, skewed_buckets, ["bucket"], "left", spread_by=["fingerprint"]
    ).fillna(1)
    with_sizes = with_sizes.filter(least("probe_pieces", "entry_pieces") > 0)

    n_salts = when(is_probe, col("probe_pieces")).otherwise(col("entry_pieces"))
    n_replicas = when(is_probe, col("entry_pieces")).otherwise(col("probe_pieces"))
    replicated = with_sizes.withColumn(
        "other", explode(sequence(lit(0), n_replicas - 1))
    )
    salt = pmod(xxhash64("fingerprint"), n_salts)
    tile = when(is_probe, xxhash64("bucket", salt, "other")).otherwise(
        xxhash64("bucket", "other", salt)
    )
    return replicated.select(tile.alias("tile"), "is_probe", "fingerprint")


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's probe-entry pairs. Entries must precede probes."""
    is_tile_start = run_start_mask(tiles["tile"].to_numpy())
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    tile_ids = np.cumsum(is_tile_start) - 1
    starts = np.flatnonzero(is_tile_start)
    probes = np.flatnonzero(is_probe)
    n_entries = np.bincount(tile_ids[~is_probe], minlength=len(starts))[
        tile_ids[probes]
    ]
    for probe_slice in slice_by_weight(n_entries, _MAX_PAIRS_PER_BATCH):
        counts = n_entries[probe_slice]
        offsets = np.repeat(
            starts[tile_ids[probes[probe_slice]]] - (np.cumsum(counts) - counts), counts
        )
        yield np.repeat(probes[probe_slice], counts), np.arange(len(offsets)) + offsets


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge new edges in place into ``roots``, the smallest node in each node's component."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for tiles in rebatch_by_key(batches, "tile"):
        values = _to_fingerprint_array(tiles)
        nodes, row_to_node = np.unique(values.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        for probes, entries in _iter_candidate_pairs(tiles):
            is_match = (
                np.bitwise_count(values[probes] ^ values[entries]) <= max_distance
            )
            _union_components(
                roots, row_to_node[probes[is_match]], row_to_node[entries[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"fingerprint": nodes[non_roots], "other": nodes[roots[non_roots]]}
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    n_partitions: int | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges connecting all values within ``max_distance``.

    The input must be a materialized table of distinct, non-null values. Each task reduces its
    verified edges to one per fingerprint, so a dense cluster of near duplicates never emits all
    its pairs. ``n_partitions`` (at least 2) overrides the count chosen from the table size.
    """
    fingerprints = fingerprints.select("fingerprint")
    planner = _fit_probe_planner(fingerprints, max_distance, n_partitions)
    bucket_rows = fingerprints.mapInArrow(
        lambda batches: planner.visit_buckets(batches),
        "bucket long, fingerprint long, is_probe boolean",
    )
    tiles = repartition_evenly(_assign_tiles(bucket_rows, tile_side), ["tile"])
    return tiles.sortWithinPartitions("tile", "is_probe").mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "fingerprint long, other long",
    )
