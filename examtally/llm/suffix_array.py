"""NumPy suffix arrays for the small batches of text that a task holds in memory.

The last symbol must be a unique sentinel. Worst-case time is O(n log² n), and memory is linear.
"""

import numpy as np

from examtally.llm.batches import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling to resolve ties."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(positions):
        sort_order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, positions, 0))
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing blocks of increasing size."""
    lengths = np.zeros(len(left), np.int64)
    active, block_size = np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(block_size)
        left_block = symbols.take(left[active, None] + offsets, mode="clip")
        is_equal = left_block == symbols.take(
            right[active, None] + offsets, mode="clip"
        )
        is_full_match = is_equal.all(axis=1)
        lengths[active] += np.where(is_full_match, block_size, is_equal.argmin(axis=1))
        active = active[is_full_match]
        block_size = min(2 * block_size, len(symbols) // max(len(active), 1))
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Only irreducible pairs, which are preceded by different symbols, are compared. Any other pair's
    LCP is one less than that of the pair starting one position earlier (Kärkkäinen et al., 2009).
    """
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    is_irreducible = symbols[current - 1] != symbols[previous - 1]
    current = current[is_irreducible]
    previous = previous[is_irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[current] += _match_lengths(symbols, current, previous)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends of repeat occurrences not contained in a longer one, sorted by start.

    Suffixes that begin with the same repeat form an LCP interval. The deepest interval containing
    a suffix has the larger of its two adjacent LCP values, which is the length of the longest
    repeat at that offset.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    ends = np.arange(len(symbols)) + repeat_lengths
    starts = np.flatnonzero((repeat_lengths >= min_length) & run_start_mask(ends))
    return starts, ends[starts]
