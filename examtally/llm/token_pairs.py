"""Tokenize texts with two vocabularies and align the tokens by byte offset.

Tokenizer A is a byte-level BPE from the ``tokenizers`` library. Tokenizer B is a SentencePiece
model that prepends a space to each text, so the same space is prepended to A's input.
"""

import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from examtally.llm.batches import group_values_by_row

VOCABULARY_A = "byte_bpe_50k.json"
VOCABULARY_B = "piece_bpe_32k.model"

# A link packs two token ids into one integer: A's in the high bits, B's in the low ID_BITS bits.
ID_BITS = 20

ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups string, "
    "links array<struct<pair: bigint, times: int>>"
)

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups")

# Size limit for each worker's cache of word alignments.
_MAX_CACHE_BYTES = 32 << 20

_PROBE_TEXT = "It's  déjà vu, in the\tend:\r\n\n (naïve) 12 345 of a.b 😀  "


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes.

    Printable Latin-1 characters map to their own byte. The remaining bytes are assigned
    consecutive code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted({*range(0x100)} - {*printable})
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): b for n, b in enumerate(non_printable)
    }


def _to_list_array(lists: Sequence[Sequence[int]]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(lists), np.int64)
    )


def _group_by_offsets(
    values: pa.Array, ends: np.ndarray, group_ends: np.ndarray
) -> pa.ListArray:
    """Group values into lists, given the end byte offset of each value and of each group."""
    offsets = np.append(0, np.searchsorted(ends, group_ends, side="right"))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _end_offsets(values: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow a printable one- or two-byte UTF-8 character."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    last_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    return spaces[
        (last_byte > 0x20) & (last_byte < 0x7F)
        | (lead_byte > 0xC2) & (lead_byte < 0xE0)
    ]


class Aligner:
    """Aligns two tokenizations, caching results per word if no token crosses a word boundary."""

    def __init__(self, vocabulary_a: str, vocabulary_b: bytes):
        self._a = Tokenizer.from_str(vocabulary_a)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=vocabulary_b)
        self._spellings = pa.array(self._spell_a()), pa.array(self._spell_b())
        if max(map(len, self._spellings)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have up to {1 << ID_BITS} tokens")
        self._known = self._align_words(pa.array([], pa.binary()))

        cross_word_masks = (
            pc.match_substring_regex(vocab, r"[!-~] ") for vocab in self._spellings
        )
        probe = pa.array([_PROBE_TEXT])
        self.by_word = not any(pc.any(mask).as_py() for mask in cross_word_masks) and (
            self._align(probe, by_word=True) == self._align(probe, by_word=False)
        )

    def _spell_a(self) -> list[bytes]:
        alphabet = _byte_level_alphabet()
        tokens = (
            self._a.id_to_token(token_id) or ""
            for token_id in range(self._a.get_vocab_size())
        )
        return [
            bytes(alphabet[char] for char in token if char in alphabet)
            for token in tokens
        ]

    def _spell_b(self) -> list[bytes]:
        pieces = enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in pieces
        ]

    def _encode(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids_a = [
            self._a.encode(word, add_special_tokens=False).ids for word in word_strings
        ]
        ids_b = (
            self._b.encode([word[1:] for word in word_strings], num_threads=1)
            if len(words)
            else []
        )
        return _to_list_array(ids_a), _to_list_array(ids_b)

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Align space-prefixed text segments. Segments that do not round-trip get no tokens."""
        encoded = self._encode(words)
        decoded = (
            pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values)), b""
            )
            for ids, vocab in zip(encoded, self._spellings)
        )
        is_exact = pc.and_(
            *(pc.equal(decoded_words, words) for decoded_words in decoded)
        )
        ids_a, ids_b = (ids.filter(is_exact).flatten() for ids in encoded)
        ends_a, ends_b = (
            _end_offsets(vocab.take(ids))
            for vocab, ids in zip(self._spellings, (ids_a, ids_b))
        )
        word_ends = _end_offsets(pc.if_else(is_exact, words, b""))

        boundaries, boundary_counts = np.unique(
            np.append(ends_a, ends_b), return_counts=True
        )
        group_ends = boundaries[boundary_counts == 2]
        links = ids_a.to_numpy()[np.searchsorted(ends_a, boundaries)] << ID_BITS
        links |= ids_b.to_numpy()[np.searchsorted(ends_b, boundaries)]
        group_tokens = (
            pc.binary_join(
                _group_by_offsets(ids.cast(pa.string()), ends, group_ends), ","
            )
            for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))
        )
        groups = _group_by_offsets(
            pc.binary_join_element_wise(*group_tokens, "|"), group_ends, word_ends
        )
        per_word_lists = (
            _group_by_offsets(ids_a, ends_a, word_ends),
            _group_by_offsets(ids_b, ends_b, word_ends),
            groups,
        )
        return pa.record_batch(
            {
                "word": words,
                "is_exact": is_exact,
                **{
                    name: pc.list_value_length(lists)
                    for name, lists in zip(_COUNT_COLUMNS, per_word_lists)
                },
                "groups": pc.binary_join(groups, ";"),
                "links": _group_by_offsets(pa.array(links), boundaries, word_ends),
            }
        )

    def _look_up(self, words: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the alignments of the distinct words and each input word's index into them."""
        words = words.dictionary_encode()
        cached = self._known.filter(pc.is_in(self._known["word"], words.dictionary))
        is_cache_miss = pc.invert(pc.is_in(words.dictionary, cached["word"]))
        computed = self._align_words(words.dictionary.filter(is_cache_miss))
        if self._known.nbytes + computed.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_batches([self._known, computed])
        alignments = pa.concat_batches([cached, computed])
        indices = pc.index_in(words.dictionary, alignments["word"]).take(words.indices)
        return alignments, indices.to_numpy()

    def _align(self, texts: pa.Array, by_word: bool) -> pa.StructArray:
        non_empty_rows = np.flatnonzero(pc.binary_length(texts).to_numpy())
        prefixed = pc.binary_join_element_wise(
            b" ", texts.take(non_empty_rows).cast(pa.binary()), b""
        )
        text_ends = _end_offsets(prefixed)
        data = prefixed.buffers()[2]
        ends = text_ends
        if by_word and len(non_empty_rows):
            word_ends = _word_ends(np.frombuffer(data, np.uint8, text_ends[-1]))
            # B emits no tokens for a lone space, so keep a trailing space attached to the last word.
            word_ends = word_ends[
                ~np.isin(word_ends, np.append(text_ends, text_ends - 1))
            ]
            ends = np.sort(np.append(word_ends, text_ends))
        offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data])

        alignments, indices = self._look_up(words)
        row_indices = non_empty_rows[np.searchsorted(text_ends, ends)]
        is_exact = alignments["is_exact"].to_numpy(zero_copy_only=False)[indices]
        is_valid = ~np.isin(row_indices, row_indices[~is_exact])
        word_alignments = alignments.drop_columns("word").take(indices[is_valid])
        return _merge_word_alignments(
            word_alignments, row_indices[is_valid], len(texts)
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return an ``ALIGNMENT_SCHEMA`` struct per text, with distinct id pairs in ``links``."""
        return self._align(texts, self.by_word)


def _merge_word_alignments(
    word_alignments: pa.RecordBatch, row_indices: np.ndarray, n_rows: int
) -> pa.StructArray:
    """Aggregate ordered word-level alignments into one alignment per text."""
    counts = {
        name: np.bincount(row_indices, word_alignments[name].to_numpy(), n_rows).astype(
            np.int64
        )
        for name in _COUNT_COLUMNS
    }
    groups = pc.binary_join(
        group_values_by_row(word_alignments["groups"], row_indices, n_rows), ";"
    )
    link_rows = np.repeat(
        row_indices, pc.list_value_length(word_alignments["links"]).to_numpy()
    )
    packed_keys = (
        link_rows << 2 * ID_BITS | word_alignments["links"].flatten().to_numpy()
    )
    distinct_keys, pair_counts = np.unique(packed_keys, return_counts=True)
    pair_rows, pairs = np.divmod(distinct_keys, 1 << 2 * ID_BITS)
    links = pa.StructArray.from_arrays(
        [pairs, pair_counts.astype(np.int32)], ["pair", "times"]
    )
    fields = counts | {
        "groups": groups,
        "links": group_values_by_row(links, pair_rows, n_rows),
    }
    return pa.record_batch(fields).to_struct_array()


def broadcast_vocabularies(
    spark: SparkSession, path_a: str | None = None, path_b: str | None = None
) -> Broadcast:
    """Broadcast both vocabulary files. The default files are read from ``TOKENIZER_DIR``."""
    path_a, path_b = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], default))
        for path, default in ((path_a, VOCABULARY_A), (path_b, VOCABULARY_B))
    )
    files = path_a.read_text(encoding="utf-8"), path_b.read_bytes()
    return spark.sparkContext.broadcast({"files": files})


def get_cached_aligner(vocabularies: Broadcast) -> Aligner:
    """Return this worker's aligner, which is created on first use and reused across tasks."""
    cache = vocabularies.value
    if "aligner" not in cache:
        cache["aligner"] = Aligner(*cache["files"])
    return cache["aligner"]
