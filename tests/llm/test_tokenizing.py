"""Test that per-word encoding produces the same token IDs as encoding whole texts."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from examtally.llm.tokenizing import ID_TYPE, Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, token_ids, tokenizer

EDGE_CASE_FRAGMENTS = [
    *(
        "the",
        "The",
        "ÉTÉ",
        "straße",
        "it",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "漢字",
    ),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "12",
        "×",
        "😀",
        "\u00a0",
        "\u2028",
        "\x85",
        "\x00",
        "\x1c",
    ),
    *" \t\n\r\x0b\x0c  .,!'\"-<|;\u037e",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(small_dir, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(20)))
        for _ in range(5000)
    ]
    texts += [text for _, text in EDGE_CASE_TEXTS]
    texts += pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    encoder = Encoder(tokenizer(name), {})
    assert encoder.by_word == name.startswith("word")
    for batch in (texts, texts[::7], [None]):
        encoded = encoder.encode(pa.array(batch, pa.string()))
        actual = [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded]
        assert actual == [token_ids(text, name) for text in batch]
