"""NumPy kernels that run on executors, each on a bounded batch of data."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Space-filling curve resolution; gives far more positions than any table has cells.
_CURVE_BITS = 48

# Base of the polynomial hash modulo 2**64. Any large odd number works.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def compute_deletion_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every single-character deletion of each ASCII string, followed by the string itself.

    Returns the offsets of each string's hashes and the flat array of hashes. Prefix sums of a
    polynomial hash keep the cost linear in string length; hashing each variant would be quadratic.
    """
    chars = np.frombuffer(
        "".join(f"{text}\0" for text in texts).encode("ascii"), np.uint8
    )
    sizes = np.array([len(text) + 1 for text in texts], dtype=int)
    offsets = np.concatenate([[0], sizes.cumsum()])
    indices = np.arange(len(chars))
    start = np.repeat(offsets[:-1], sizes)
    end = np.repeat(offsets[1:], sizes)
    powers = np.full(sizes.max(initial=0), _HASH_BASE).cumprod()
    sums = np.concatenate(
        [np.zeros(1, np.uint64), (chars * powers[indices - start]).cumsum()]
    )
    prefix_hashes = sums[indices] - sums[start]
    suffix_hashes = sums[end] - sums[indices + 1]
    return offsets, (prefix_hashes * _HASH_BASE + suffix_hashes).view(np.int64)


def compute_curve_positions(
    coordinates: np.ndarray, spreads: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Map points to a locality-preserving Z-order curve that repeatedly bisects the widest axis.

    Coordinates must be centred. Each is shifted by a fraction of its spread and mapped to [0, 1].
    """
    fractions = (1 + np.tanh(coordinates / spreads + shifts)) / 2
    widths = spreads.copy()
    positions = np.zeros(len(coordinates), np.int64)
    for _ in range(_CURVE_BITS):
        axis = widths.argmax()
        widths[axis] /= 2
        is_upper = fractions[:, axis] >= 0.5
        fractions[:, axis] = 2 * fractions[:, axis] - is_upper
        positions = positions << 1 | is_upper
    return positions


def find_nearest_neighbors(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of each query's ``k`` nearest targets, or all if there are fewer."""
    k = min(k, len(targets))
    distance_scores = (targets**2).sum(axis=1) - 2 * queries @ targets.T
    return np.argpartition(distance_scores, k - 1, axis=1)[:, :k]


def resample_frequencies(
    grades: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    replicates: int,
    seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bootstrapped top-N cutoffs and means per size, as ascending (table, replicate) arrays.

    Each row of ``grades`` is a frequency table in descending grade order. All have the same
    ``counts``, so they share their samples. The cost is independent of the number of candidates.
    """
    total = int(counts.sum())
    samples = np.random.default_rng([seed, total]).multinomial(
        total, counts / total, replicates
    )
    cumulative_counts = samples.cumsum(axis=1, out=samples)
    grade_gaps = grades[:, :-1] - grades[:, 1:]
    for size in map(int, sizes):
        cutoff_idx = np.sort((cumulative_counts >= size).argmax(axis=1))[::-1]
        # Sum the top N as N times the lowest cutoff, plus each gap above it times the count reaching it.
        capped_counts = np.minimum(cumulative_counts[:, : cutoff_idx[0]], size)
        sums = (
            grades[:, cutoff_idx[:1]] * size
            + grade_gaps[:, : cutoff_idx[0]] @ capped_counts.T
        )
        yield grades[:, cutoff_idx], np.sort(sums) / size


def bootstrap_top_share_bounds(
    tables: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    replicates: int,
    quantiles: Sequence[float],
    seed: int,
) -> list[np.ndarray]:
    """Return bootstrap quantiles of the top-N cutoffs and means for each (grades, counts, sizes) table.

    The sizes must be determined by the counts. Consecutive tables with equal counts are batched.
    """
    quantile_idx = np.quantile(np.arange(replicates), quantiles, method="inverted_cdf")
    bounds = []
    for _, group in groupby(tables, key=lambda table: table[1].tobytes()):
        grades, counts, sizes = zip(*group)
        grades = np.array(grades, np.int64)
        resampled = resample_frequencies(grades, counts[0], sizes[0], replicates, seed)
        group_bounds = np.hstack(
            [values[:, quantile_idx] for stats in resampled for values in stats]
        )
        bounds.extend(np.floor(group_bounds + 0.5).astype(np.int32))
    return bounds
