"""Quality filters that reject texts that are too short or too repetitive.

Maximal repeats are found with a suffix array over each text's words. Their union is the part of the
text that occurs more than once. Each text is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from examtally.llm.batches import (
    group_values_by_row,
    map_texts,
    run_start_mask,
    split_words,
)
from examtally.llm.suffix_array import find_maximal_repeats

_SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Filter thresholds. A repeat is a run of at least ``min_repeat`` words that occurs twice.

    The percentages cap the share of words, and of word characters, covered by repeats.
    ``max_repeat`` caps the words in a single repeat, which catches a pasted section in a long text.
    """

    min_words: int = 20
    min_repeat: int = 8
    max_word_percent: int = 30
    max_char_percent: int = 30
    max_repeat: int = 200


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_maximal_repeats(
    words: pa.DictionaryArray, row_ids: np.ndarray, n_rows: int, min_repeat: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal repeats as index ranges into ``words``.

    All texts share one suffix array. Each gets its own alphabet and end sentinel so that matches
    never cross texts.
    """
    alphabet_size = len(words.dictionary) + 1
    symbol_row_ids = np.repeat(
        np.arange(n_rows), np.bincount(row_ids, minlength=n_rows) + 1
    )
    symbols = symbol_row_ids * alphabet_size
    symbols[np.arange(len(row_ids)) + row_ids] += words.indices.to_numpy() + 1
    starts, ends = find_maximal_repeats(symbols, min_repeat)
    return starts - symbol_row_ids[starts], ends - symbol_row_ids[starts]


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Starts and ends must both be sorted."""
    is_group_start = run_start_mask(row_ids[starts])
    is_group_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]


def _compute_metrics(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    def aggregate_by_row(
        ufunc: np.ufunc, indices: np.ndarray, values: np.ndarray | int
    ) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        ufunc.at(totals, indices, values)
        return totals

    words, row_ids = split_words(texts)
    word_lengths = (
        pc.utf8_length(words.dictionary).take(words.indices).to_numpy().astype(np.int64)
    )
    char_offsets = np.concatenate([[0], np.cumsum(word_lengths)])
    repeat_starts, repeat_ends = _find_maximal_repeats(
        words, row_ids, len(texts), min_repeat
    )
    starts, ends = _merge_spans(repeat_starts, repeat_ends, row_ids)
    row_offsets = np.searchsorted(row_ids, row_ids[starts])
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], ["start", "end"]
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    metrics = {
        "n_words": aggregate_by_row(np.add, row_ids, 1),
        "word_chars": aggregate_by_row(np.add, row_ids, word_lengths),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": aggregate_by_row(np.add, row_ids[starts], ends - starts),
        "repeat_chars": aggregate_by_row(
            np.add, row_ids[starts], char_offsets[ends] - char_offsets[starts]
        ),
        "longest_repeat": aggregate_by_row(
            np.maximum, row_ids[repeat_starts], repeat_ends - repeat_starts
        ),
        "repeats": group_values_by_row(spans, row_ids[starts], len(texts)),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _metrics_column(text_column: str, limits: RepetitionLimits) -> Column:
    return map_texts(
        text_column,
        lambda texts: _compute_metrics(texts, limits.min_repeat),
        _METRICS_SCHEMA,
    )


def _fails_word_limits(metrics: Column, limits: RepetitionLimits) -> Column:
    too_repetitive = (
        100 * metrics["n_repeat_words"] > limits.max_word_percent * metrics["n_words"]
    )
    return (metrics["n_words"] < limits.min_words) | too_repetitive


def _passes_limits(metrics: Column, limits: RepetitionLimits) -> Column:
    return (
        ~_fails_word_limits(metrics, limits)
        & (
            100 * metrics["repeat_chars"]
            <= limits.max_char_percent * metrics["word_chars"]
        )
        & (metrics["longest_repeat"] <= limits.max_repeat)
    )


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return each ``doc_id`` with the repetition metrics and filter result for its ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, and ``n_dup_lines`` the non-blank lines that duplicate an earlier line.
    ``repeats`` lists the word ranges covered by repeats, including first occurrences, and
    ``n_repeat_words`` and ``repeat_chars`` are their totals. ``longest_repeat`` is 0 if there are
    no repeats. ``base_failed`` is true if ``min_words`` or ``max_word_percent`` is violated, and
    ``kept`` is true if all limits are met. Limits are inclusive.

    A null or empty text has all-zero metrics and is rejected. Long texts are not truncated. Ids may
    be null or duplicated: each input row produces one output row, and an empty table produces none.
    Other columns are ignored.
    """
    metrics = col("found")
    return docs.select("doc_id", _metrics_column("text", limits).alias("found")).select(
        "doc_id",
        "found.*",
        _fails_word_limits(metrics, limits).alias("base_failed"),
        _passes_limits(metrics, limits).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that ``evaluate_repetition`` marks as kept, with all columns unchanged.

    Null and empty texts are dropped, duplicate rows are kept or dropped together, and an empty
    table produces no rows.
    """
    with_metrics = docs.select(
        struct("*").alias("row"), _metrics_column("text", limits).alias("found")
    )
    return with_metrics.filter(_passes_limits(col("found"), limits)).select("row.*")
