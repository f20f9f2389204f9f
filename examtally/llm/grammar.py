"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many
pairs at once: every occurrence that is more frequent than the two pairs overlapping it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from examtally.llm.tokenizing import ID_TYPE

# A rule needs about three uses to offset the cost of storing it.
_MIN_USES = 3

# Stop after the first pass that shrinks the sequence by less than this fraction.
_MIN_GAIN = 0.02

# Large odd multipliers for hashing pairs.
_LEFT_FACTOR = np.uint32(0x85EBCA6B)
_PAIR_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A ``sequence`` of symbols that expands to the token ids of a shard.

    The lowest symbols are terminals and map to the ids in ``terminals``. The rest are nonterminals:
    each maps to the two symbols in its row of ``rules``, and ``lengths`` holds its expanded length.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols overlapping the range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        left, right = np.pad(self.rules.T.astype(np.intp), ((0, 0), (n_terminals, 0)))
        ends = np.cumsum(lengths[self.sequence])
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        symbols = self.sequence[first : last + 1].astype(np.intp)
        base_offset = ends[first] - lengths[symbols[0]]
        positions = ends[first : last + 1] - lengths[symbols] - base_offset

        # Write each symbol at the start of its expansion. Its left child overwrites it next round.
        expanded = np.empty(ends[last] - base_offset, np.intp)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
            symbols = symbols[nonterminal_idx]
            positions = positions[nonterminal_idx]
            left_children = left[symbols]
            symbols = np.concatenate([left_children, right[symbols]])
            positions = np.concatenate([positions, positions + lengths[left_children]])
        return self.terminals[
            expanded[start - base_offset : stop - base_offset]
        ].astype(ID_TYPE)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning the distinct values and each value's index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _select_pair_positions(sequence: np.ndarray) -> np.ndarray:
    """Return positions of pairs that outrank both overlapping pairs, and alternate pairs in runs.

    Pairs are ranked by the frequency of their hash. A collision can only change which of two
    overlapping pairs is replaced first, because rules are built from exact counts of the selected
    pairs.
    """
    hashes = (sequence[:-1] * _LEFT_FACTOR + sequence[1:]) * _PAIR_FACTOR
    buckets = (hashes >> 32 - len(sequence).bit_length()).astype(np.intp)
    counts = np.bincount(buckets).clip(max=0xFFFF).astype(np.uint16).take(buckets)
    rank = counts.astype(np.uint32) << 16 | hashes >> 16
    rank[np.flatnonzero(rank[1:] == rank[:-1]) | 1] = 0
    selected = counts >= _MIN_USES
    selected[1:] &= rank[1:] > rank[:-1]
    selected[:-1] &= rank[:-1] > rank[1:]
    return np.flatnonzero(selected)


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` into a grammar that expands back to them."""
    terminals, sequence = _factorize(ids)
    sequence = sequence.astype(np.uint32)
    lengths = np.ones(len(terminals), np.int64)
    rules = [np.empty((0, 2), np.int64)]
    while len(sequence) > 1:
        positions = _select_pair_positions(sequence)
        pairs, codes = _factorize(
            sequence[positions].astype(np.int64) << 32 | sequence[1:][positions]
        )
        frequent = np.bincount(codes) >= _MIN_USES
        replace_idx = np.flatnonzero(frequent.take(codes))
        positions = positions[replace_idx]
        codes = codes[replace_idx]

        sequence[positions] = (
            len(lengths) - 1 + np.cumsum(frequent, dtype=np.uint32)
        ).take(codes)
        keep_mask = np.ones(len(sequence), dtype=bool)
        keep_mask[1:][positions] = False
        sequence = sequence.compress(keep_mask)
        rules.append(np.column_stack(np.divmod(pairs[frequent], 1 << 32)))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])
        if len(positions) < _MIN_GAIN * len(sequence):
            break
    return Grammar(
        terminals, np.concatenate(rules), lengths[len(terminals) :], sequence
    )
