"""Column expressions for text spans, represented as structs of ``kind``, ``start`` and ``end``.

Offsets are zero-based and measured in code points, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Spark locates an offset by scanning from the start of a string, so split long texts into blocks.
_BLOCK_CHARS = 1024


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def span(kind: Column, offsets: Column) -> Column:
    """Build a span of the given kind from any struct with ``start`` and ``end`` fields."""
    return struct(
        kind.alias("kind"), offsets["start"].alias("start"), offsets["end"].alias("end")
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the order of ``kinds``."""

    def with_sort_key(s: Column) -> Column:
        rank = array_position(lit(list(kinds)).cast("array<string>"), s["kind"])
        return struct(s["start"], rank, span(s["kind"], s).alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Keep only the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used inside an array lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _prefix_scan(
    combine: Callable[[Column, Column], Column], values: Column, count: Column
) -> Column:
    """Compute an inclusive prefix scan by doubling the stride, avoiding quadratic array appends."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost, non-overlapping matches of a regex, which must not match an empty string.

    Each match has its ``value``, ``start`` and ``end``, plus the text ``before`` and ``after`` it
    up to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(_prefix_scan(add, segment_lengths, size(values)), build_match)

    def build_matches_or_empty(values: Column) -> Column:
        matches = _evaluate_once(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return _evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from a text split into ``blocks``, reading only the blocks it covers."""
    first_block = (start / _BLOCK_CHARS).cast("int")
    last_block = (end / _BLOCK_CHARS).cast("int")
    block_text = concat_ws(
        "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
    )
    return substr(block_text, start % _BLOCK_CHARS + 1, end - start)


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each group of overlapping spans with a placeholder. Spans must be sorted by start.

    ``placeholder`` receives the kind of the first span in the group. Runtime is linear in the text
    length regardless of the number of spans. Text without spans is returned unchanged.
    """

    def rebuild_text(blocks: Column, max_ends: Column) -> Column:
        def build_segment(s: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                _substring_from_blocks(blocks, prev_end, s["start"]),
                placeholder(s["kind"]),
            )
            return when(s["start"] >= prev_end, segment)

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat_ws("", transform(spans, build_segment), suffix)

    blocks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    max_ends_expr = _prefix_scan(greatest, spans["end"], size(spans))
    rebuilt = _evaluate_once(
        blocks_expr,
        lambda blocks: _evaluate_once(
            max_ends_expr, lambda max_ends: rebuild_text(blocks, max_ends)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)
