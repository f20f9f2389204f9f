"""Test that token IDs round-trip losslessly through grammar compression and shard files."""

import numpy as np
import pytest

from examtally.llm.grammar import compress
from examtally.llm.token_files import Shard, TokenShardStore
from examtally.llm.tokenizing import ID_TYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    token_ids,
    vocabulary,
)


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, ID_TYPE).tolist()


@pytest.mark.parametrize("alphabet", [1, 2, 5, 2**32])
def test_serialized_grammar_expands_any_range_to_original_ids(alphabet):
    rng = np.random.default_rng(alphabet)
    for size in [*range(1, 40), 5000, 70_000]:
        ids = rng.integers(0, alphabet, size).astype(ID_TYPE)
        shard = Shard.from_bytes(
            Shard([None, -5], np.array([0, size]), compress(ids)).to_bytes()
        )
        assert shard.doc_ids == [None, -5]
        ranges = [
            (0, size),
            *(sorted(rng.choice(size + 1, 2, replace=False)) for _ in range(5)),
        ]
        for start, stop in ranges:
            assert np.array_equal(shard.grammar.expand(start, stop), ids[start:stop])


def test_repeated_passage_compresses_to_few_symbols():
    passage = np.random.default_rng(0).integers(0, 50_000, 500).astype(ID_TYPE)
    grammar = compress(np.tile(passage, 100))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 1200
    assert grammar.lengths.max() >= 500


def test_corrupt_shard_raises():
    data = bytearray(
        Shard([1], np.array([9]), compress(np.arange(9, dtype=ID_TYPE))).to_bytes()
    )
    data[-6] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(bytes(data))


TEXTS = [*EDGE_CASE_TEXTS, *((37 * n % 200, generate_text(n, n)) for n in range(200))]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory) -> TokenShardStore:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = TokenShardStore(session, str(tmp_path_factory.mktemp("token files")))
    store.write(documents(session, TEXTS), shard_tokens=3000)
    return store


def test_documents_round_trip_in_doc_id_order(files):
    rows = sorted(files.read_documents().collect(), key=lambda row: row.start)
    expected = ((doc_id, *token_ids(text), 1) for doc_id, text in TEXTS)
    assert to_multiset(
        (row.doc_id, *decode_token_ids(row)) for row in rows
    ) == to_multiset(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in TEXTS if doc_id is not None)
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None, None]
    end_offsets = np.cumsum([len(decode_token_ids(row)) for row in rows]).tolist()
    assert [row.start for row in rows] == [0, *end_offsets[:-1]]
    assert 1 < files.index().select("file").distinct().count() < files.index().count()


def test_random_access_by_document_and_by_token(files):
    rows = sorted(files.read_documents().collect(), key=lambda row: row.start)
    doc_ids = range(50, 120, 3)
    assert to_multiset(files.read_documents(doc_ids)) == to_multiset(
        row for row in rows if row.doc_id in doc_ids
    )
    token_stream = [token_id for row in rows for token_id in decode_token_ids(row)]
    chunks = sorted(files.read_tokens(2500, 9001).collect())
    assert chunks[0].start == 2500
    assert [
        token_id for chunk in chunks for token_id in decode_token_ids(chunk)
    ] == token_stream[2500:9001]


def test_files_are_never_overwritten(files):
    with pytest.raises(FileExistsError):
        files.write(documents(files.spark, []))


def test_custom_vocabulary_and_end_id(spark, tmp_path):
    store = TokenShardStore(spark, str(tmp_path))
    vocab_name = "byte_bpe_50k.json"
    store.write(
        documents(spark, [(1, "Two  Words\n")]),
        vocabulary=vocabulary(vocab_name),
        end_id=50256,
    )
    assert decode_token_ids(store.read_documents().first()) == [
        *token_ids("Two  Words\n", vocab_name),
        50256,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    store = TokenShardStore(spark, str(tmp_path))
    store.write(documents(spark, []))
    assert store.read_documents().collect() == []
