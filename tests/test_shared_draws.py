"""Tables that share their bootstrap draws get the bounds that each would get alone."""

from unittest.mock import patch

import numpy as np

from examtally.functions.kernels import bootstrap_top_share_bounds

TAIL_QUANTILES = [(1 - 0.95) / 2, (1 + 0.95) / 2]


def reference_bounds(
    grades: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> list[int]:
    total = int(counts.sum())
    draws = np.random.default_rng([7, total]).multinomial(total, counts / total, 400)
    samples = np.array([np.repeat(grades, drawn) for drawn in draws])
    figures = (
        it for n in sizes for it in (samples[:, n - 1], samples[:, :n].sum(axis=1) / n)
    )
    ends = (np.quantile(it, TAIL_QUANTILES, method="inverted_cdf") for it in figures)
    return [int(end + 0.5) for both in ends for end in both]


def test_tables_with_equal_counts_are_drawn_once_and_keep_their_bounds():
    random = np.random.default_rng(0)
    patterns = [[1], [5], [1, 1], [1] * 30, [1, 2, 1, 1], random.integers(1, 9, 200)]
    tables = [
        (
            np.sort(random.choice(1000, len(counts), replace=False))[::-1],
            np.array(counts),
            np.maximum((sum(counts) * np.array([10, 25, 50, 100]) + 50) // 100, 1),
        )
        for counts in patterns
        for _ in range(5)
    ]
    expected = [reference_bounds(*each) for each in tables]
    with patch.object(
        np.random, "default_rng", wraps=np.random.default_rng
    ) as generators:
        found = bootstrap_top_share_bounds(tables, 400, TAIL_QUANTILES, seed=7)
    assert [bounds.tolist() for bounds in found] == expected
    assert generators.call_count == len(patterns)
