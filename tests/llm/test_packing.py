"""Test that sequence packing preserves all tokens, leaves no gaps and uses few extra sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np

from examtally.llm.packing import PackingConfig, assemble_sequences, pack_documents
from examtally.llm.tokenizing import ID_TYPE
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, token_ids

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def make_docs_with_lengths(lengths) -> list[tuple[int, str]]:
    """Build documents with the given token counts, including the EOS token."""
    return [(doc_id, "the " * (length - 1)) for doc_id, length in enumerate(lengths)]


def reference_pieces(texts, capacity: int):
    for doc_id, text in texts:
        ids = np.array([*token_ids(text), 0], ID_TYPE)
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids)


def validate_and_get_sequence_lengths(rows, texts, capacity: int) -> list[int]:
    """Assert that the packing is valid and return the sorted sequence lengths in tokens."""
    assert to_multiset(
        [row[name] for name in PIECE_COLUMNS] for row in rows
    ) == to_multiset(reference_pieces(texts, capacity))
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def test_single_group_matches_best_fit_decreasing_and_assembles_correctly(spark):
    texts = [
        *make_docs_with_lengths([2047, 2048, 2049, 4096, 700, 700, 700, 1300]),
        *EDGE_CASE_TEXTS,
    ]
    pieces_df = pack_documents(documents(spark, texts), keep_ids=True)
    rows = pieces_df.collect()
    assert validate_and_get_sequence_lengths(rows, texts, 2048) == best_fit_decreasing(
        [r.length for r in rows], 2048
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert zlib.crc32(ids[row.offset : row.offset + row.length]) == row.ids_crc32
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_merges_underfull_bins_across_multiple_levels(spark):
    texts = make_docs_with_lengths([2] * 64)
    rows = pack_documents(
        documents(spark, texts), PackingConfig(capacity=128, group_size=4)
    ).collect()
    assert validate_and_get_sequence_lengths(rows, texts, 128) == [128]


def test_multi_group_packing_is_near_optimal_and_independent_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    lengths = [1 + int(rng.lognormvariate(3.5, 1)) for _ in range(3000)]
    texts = make_docs_with_lengths(lengths)
    config = PackingConfig(capacity=128, group_size=300)
    docs_df = documents(spark, texts)
    rows = pack_documents(docs_df, config).collect()
    assert len(validate_and_get_sequence_lengths(rows, texts, 128)) <= 1.01 * math.ceil(
        sum(lengths) / 128
    )
    assert to_multiset(pack_documents(docs_df.repartition(2), config)) == to_multiset(
        rows
    )


def test_distributes_duplicate_rows_across_groups(spark):
    texts = [(7, "the " * 31)] * 1000
    rows = pack_documents(
        documents(spark, texts), PackingConfig(capacity=64, group_size=100)
    ).collect()
    assert validate_and_get_sequence_lengths(rows, texts, 64) == [64] * 500
    assert max(to_multiset([row.sequence_id >> 32] for row in rows).values()) < 200


def test_empty_input_returns_no_rows(spark):
    pieces_df = pack_documents(documents(spark, []), keep_ids=True)
    assert pieces_df.collect() == assemble_sequences(pieces_df).collect() == []
