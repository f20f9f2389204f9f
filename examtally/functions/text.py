"""Parsing, normalization and formatting of text in registries and result files."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    array_union,
    coalesce,
    concat,
    equal_null,
    length,
    lit,
    lpad,
    overlay,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    translate,
    when,
    zip_with,
)

from examtally.functions.marks import as_column
from examtally.schemas import MARK_TYPE

CODE_DIGITS = 10

# Up to 18 digits always fit in a bigint.
_SCHOOL_CODE_PATTERN = r"\A[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"

# Romanian letters with diacritics (cedilla and comma-below forms) and their ASCII equivalents.
_ACCENTED = "ăâîşșţțĂÂÎŞȘŢȚ"
_UNACCENTED = "aaissttaaisstt"


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(as_column(text), lit(""))


def parse_school_code(text: Column) -> Column:
    """Parse a code of ASCII digits as a bigint, dropping leading zeros. Return null if invalid."""
    return when(text.rlike(_SCHOOL_CODE_PATTERN), text.try_cast("bigint"))


def parse_mark(text: Column) -> Column:
    """Parse a mark, rounded to two decimals. Return null for non-numeric text or on overflow."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(MARK_TYPE))


def format_decimal(value: Column | str) -> Column:
    """Format a two-place decimal for charts, without trailing zeros: ``7.2``, ``10``."""
    return regexp_replace(as_column(value).cast("string"), r"\.?0+$", "")


def format_percent(value: Column | str) -> Column:
    """Format a percentage for charts: ``95.5%``."""
    return concat(format_decimal(value), lit("%"))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to ``a-z`` and ``0-9`` so that spelling variants compare equal."""
    lowered = translate(
        as_column(name),
        _ACCENTED + string.ascii_uppercase,
        _UNACCENTED + string.ascii_lowercase,
    )
    return regexp_replace(lowered, "[^a-z0-9]+", "")


def is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two strings have a Levenshtein distance of exactly 1.

    Compares the suffixes after the first mismatch, because Spark's ``levenshtein`` takes
    quadratic time even with a threshold.
    """
    char_matches = zip_with(split(left, ""), split(right, ""), equal_null)
    diff_pos = array_position(char_matches, False).cast("int")

    def suffix(text: Column, other: Column) -> Column:
        return substr(text, diff_pos + (length(text) >= length(other)).cast("int"))

    return (diff_pos > 0) & (suffix(left, right) == suffix(right, left))


def trigram_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two strings' character trigrams, from 0 to 1."""
    trigrams = [
        regexp_extract_all(concat(lit(" "), text, lit("  ")), lit("(?s)(?=(...))"))
        for text in (left, right)
    ]
    return array_size(array_intersect(*trigrams)) / array_size(array_union(*trigrams))


def pad_school_code(code: Column | str) -> Column:
    """Zero-pad a school code to the official ten digits. Return null if it is out of range."""
    code = as_column(code)
    in_range = code.between(0, 10**CODE_DIGITS - 1)
    return when(in_range, lpad(code.cast("string"), CODE_DIGITS, "0"))


def digit_masks(code: Column | str) -> Column:
    """Mask each digit of the padded code in turn. Codes that differ in one digit share one mask."""
    padded = pad_school_code(code)
    return array(*(overlay(padded, lit("?"), pos + 1) for pos in range(CODE_DIGITS)))
