"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "row document spans blob holder found kept n_words fingerprint identity component_id group "
    "item bin offset length start piece ids domain epoch n_tokens budget turn tie origin host path "
    "signatures rule verdict listed canonical_url payload content keeper _hash _block _piece "
    "edition key keys line_no owner dropped split n_lines n_dropped entry shard depth node parent "
    "segment earlier block high low copies aligned groups links pair n_a n_docs"
).split()

_COMMON_WORDS = ("the", "of", "and", "a", "is", "to")
_SYLLABLES = ("ka", "lo", "mi", "nu", "pré", "rö", "si", "tu", "vy", "zo")


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text that mixes synthetic words with common stop words."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, n_changes: int, seed: int) -> str:
    """Return the text with `n_changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


# Covers null and duplicate IDs, duplicate rows, and null, empty, blank, non-BMP and very long texts.
EDGE_CASE_TEXTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "😀 naïve\u00a0word\u2028İ \x00 \x1c"),
    (904, generate_text(904, 60_000)),
    (905, "x" * 100_000),
    (906, generate_text(906, 40)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 40)),
    (None, generate_text(908, 40)),
    (None, generate_text(909, 40)),
    (None, None),
    (-(2**62), generate_text(910, 40)),
    (2**63 - 1, generate_text(911, 40)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in CLASHING_COLUMNS, using its name as a literal value."""
    missing_columns = (name for name in CLASHING_COLUMNS if name not in df.columns)
    return df.select("*", *(lit(name).alias(name) for name in missing_columns))


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with null metadata and clashing columns."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    return with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a Counter of row tuples, so comparisons ignore order but not duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def brute_force_connected_components(
    values: Sequence, are_linked: Callable[..., bool]
) -> list[int]:
    """Label each value with the lowest index in its connected component."""
    labels = list(range(len(values)))
    for left, right in combinations(range(len(values)), 2):
        if labels[left] != labels[right] and are_linked(values[left], values[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def min_doc_ids_by_label(
    doc_ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """For each document, return the minimum non-null ID among documents with the same label."""
    labeled_ids = [
        (label, doc_id) for label, doc_id in zip(labels, doc_ids) if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    return [min_id_by_label.get(label) for label in labels]


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public vocabulary file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    """Load a tokenizer from a public vocabulary file."""
    return Tokenizer.from_file(vocabulary(name))


@cache
def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Encode the full text directly with the tokenizer and return its token IDs."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
