"""Test tokenizer alignment against a reference that encodes full texts and aligns them by byte."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from examtally.llm.alignment import align_tokenizers
from examtally.llm.token_pairs import ID_BITS, VOCABULARY_A, VOCABULARY_B, Aligner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    vocabulary,
)

EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "the",
        "It's",
        "'s",
        "12",
        "3.5",
        "é",
        "naïve",
        "привет",
        "漢字",
        "😀",
        "ﬁ",
        ".",
        "!?",
    ),
    *(
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1f",
        "\x7f",
        "\x85",
        "\xa0",
    ),
    *(
        "\u2003",
        "\u3000",
        "\u0301",
        "\ufffd",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
    ),
]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(vocabulary(VOCABULARY_A))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=vocabulary(VOCABULARY_B))


@cache
def plain_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Return both token counts, the alignment groups and the token links for a full text."""
    tokenizer_a, tokenizer_b = tokenizers()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_a = encoding_a.ids
    ids_b = tokenizer_b.encode(text or "")
    token_bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, tokenizer_b.id_to_piece(ids_b))
    ]
    if not text or b"".join(token_bytes_b) != f" {text}".encode():
        return 0, 0, [], []
    # Each character of a byte-level token represents one byte.
    byte_to_token_a = [
        position for position, token in enumerate(encoding_a.tokens) for _ in token
    ]
    byte_to_token_b = [
        position for position, token in enumerate(token_bytes_b) for _ in token
    ]
    shared_boundaries = {*accumulate(map(len, encoding_a.tokens))} & {
        *accumulate(map(len, token_bytes_b))
    }
    groups, start = [], 0
    for end in sorted(shared_boundaries):
        spans = (
            ids[lookup[start] : lookup[end - 1] + 1]
            for ids, lookup in ((ids_a, byte_to_token_a), (ids_b, byte_to_token_b))
        )
        groups.append("|".join(",".join(map(str, span)) for span in spans))
        start = end
    return (
        len(ids_a),
        len(ids_b),
        groups,
        [
            (ids_a[i], ids_b[j])
            for i, j in set(zip(byte_to_token_a, byte_to_token_b, strict=True))
        ],
    )


def build_reference_corpus(texts) -> tuple[list[tuple], list[tuple]]:
    """Return the expected rows of the documents and pairs DataFrames."""
    doc_counts = Counter(
        pair for _, text in texts for pair in set(plain_alignment(text)[3])
    )
    max_counts = defaultdict(int)
    for (id_a, _), count in doc_counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    rows = []
    for doc_id, text in texts:
        n_a, n_b, groups, links = plain_alignment(text)
        n_best = sum(doc_counts[pair] == max_counts[pair[0]] for pair in links)
        total = sum(doc_counts[pair] for pair in links)
        rows.append(
            (doc_id, n_a, n_b, len(groups), len(links), n_best, total, ";".join(groups))
        )
    return rows, [
        (*pair, count, count == max_counts[pair[0]])
        for pair, count in doc_counts.items()
    ]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(13)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


def test_per_word_alignment_matches_full_text_alignment():
    vocab_paths = Path(vocabulary(VOCABULARY_A)), Path(vocabulary(VOCABULARY_B))
    aligner = Aligner(
        vocab_paths[0].read_text(encoding="utf-8"), vocab_paths[1].read_bytes()
    )
    assert aligner.by_word
    texts = generate_edge_case_texts(20_000)
    for batch in (texts[:10_000], [""], ["a ▁ b"], texts[10_000:]):
        for text, actual in zip(
            batch, aligner.align(pa.array(batch)).to_pylist(), strict=True
        ):
            n_a, n_b, groups, links = plain_alignment(text)
            pair_counts = {
                divmod(link["pair"], 1 << ID_BITS): link["times"]
                for link in actual.pop("links")
            }
            assert list(actual.values()) == [
                n_a,
                n_b,
                len(groups),
                ";".join(groups),
            ], repr(text)
            assert pair_counts == Counter(links), repr(text)


def test_matches_hand_computed_alignment(spark):
    aligned = align_tokenizers(
        documents(spark, [(1, "the 12"), (2, "the 12"), (3, "the")])
    )
    # Tokenizer A produces " the" and " 12". Tokenizer B produces " the", " ", "1" and "2".
    (the_id_a, number_id_a), (the_id_b, *number_ids_b) = (262, 1105), tokenizers()[
        1
    ].encode("the 12")
    groups = f"{the_id_a}|{the_id_b};{number_id_a}|{number_ids_b[0]},{number_ids_b[1]},{number_ids_b[2]}"
    assert sorted(map(tuple, aligned.documents.collect())) == [
        (1, 2, 4, 2, 4, 4, 9, groups),
        (2, 2, 4, 2, 4, 4, 9, groups),
        (3, 1, 1, 1, 1, 1, 3, f"{the_id_a}|{the_id_b}"),
    ]
    expected = [
        (the_id_a, the_id_b, 3, True),
        *((number_id_a, id_b, 2, True) for id_b in number_ids_b),
    ]
    assert to_multiset(aligned.pairs) == to_multiset(expected)


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_handles_edge_cases_and_many_duplicates(spark, as_if_large, max_broadcast):
    duplicates = [(2000 + n, generate_text(1, 30)) for n in range(150)]
    texts = [
        *enumerate(generate_edge_case_texts(200)),
        *duplicates,
        *EDGE_CASE_TEXTS,
        (999, "not ▁ spelled exactly"),
    ]
    aligned = align_tokenizers(documents(spark, texts), max_broadcast=max_broadcast)
    expected_docs, expected_pairs = build_reference_corpus(texts)
    assert (999, 0, 0, 0, 0, 0, 0, "") in expected_docs
    assert to_multiset(aligned.documents) == to_multiset(expected_docs)
    assert to_multiset(aligned.pairs) == to_multiset(expected_pairs)


def test_empty_input_returns_no_rows(spark):
    aligned = align_tokenizers(documents(spark, []))
    assert aligned.documents.collect() == aligned.pairs.collect() == []
