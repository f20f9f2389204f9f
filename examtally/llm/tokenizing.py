"""Encode texts as token ids using a vocabulary from the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers.
"""

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from examtally.llm.batches import Batches, slice_texts

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Together, these limits cap tokenization memory at about 150 MB per worker.
_PART_BYTES = 4 << 20
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 24

_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))))
_PUNCTUATION = "!\"#$%&'()*+,-./:;?"
_PROBE_TEXT = f"It's  Déjà\tvu,\r\n\nNAÏVE (words)!! 12.5 a.b c?! {_LETTERS} "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a tokenizer, for use as ``Encoder(*broadcast.value)``.

    The default is ``word_bpe_49k.json`` in ``TOKENIZER_DIR``. The broadcast also includes an empty
    dictionary, which each worker uses to cache encoded words across tasks.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast((tokenizer, {}))


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Produces the same token ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that ignores case and whitespace encodes a word the same way in any context, so each
    distinct word is encoded only once, which is several times faster. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, word_cache: dict[str, bytes]):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._known = word_cache
        self._spelling = {ord(letter): self._as_modelled(letter) for letter in _LETTERS}
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + " ".join(added_tokens)
        self.by_word = self._encode_by_word(pa.array([probe])) == [self._encode(probe)]

    def _as_modelled(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter

    def _encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_letters(self, word: str) -> bytes:
        """Encode lowercase Latin letters directly with the model, as they need no splitting."""
        normalized = word if word.isascii() else word.translate(self._spelling)
        return _pack_ids([token.id for token in self._tokenize(normalized)])

    def _look_up(self, words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        """Return each word's token ids, calling ``encode`` on a cache miss. Nulls are preserved."""
        words = words.dictionary_encode()
        cache = self._known

        def encode_and_cache(word: str) -> bytes:
            ids = encode(word)
            if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = ids
            return ids

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = [cache.get(word) or encode_and_cache(word) for word in distinct_words]
        return pa.array(ids, pa.binary()).take(words.indices)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Encode words, reusing stem ids across variants in case or trailing punctuation."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_alphabetic = pc.match_substring_regex(stems, f"^[{_LETTERS}]+$")
        lowercase_stems = pc.if_else(is_alphabetic, pc.ascii_lower(stems), None)
        remainders = pc.if_else(is_alphabetic, pc.utf8_ltrim(words, _LETTERS), words)
        ids = self._look_up(lowercase_stems, self._encode_letters), self._look_up(
            remainders, self._encode
        )
        return pc.binary_join_element_wise(*ids, b"", null_handling="replace")

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, treating null as an empty string."""
        for chunk_slice in slice_texts(texts, _PART_BYTES):
            chunk = texts[chunk_slice].fill_null("")
            if self.by_word:
                yield from self._encode_by_word(chunk)
            else:
                yield from map(self._encode, chunk.to_pylist())

    def encode_documents(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield each row's ``doc_id`` and the token ids of its ``text``, followed by ``end_id``."""
        end_token = _pack_ids([end_id])
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), self.encode(batch["text"])
            ):
                yield doc_id, ids + end_token
