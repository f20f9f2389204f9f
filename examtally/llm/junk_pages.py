"""Detect junk pages in a web crawl by their content and list their URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    explode,
    length,
    lit,
    regexp_count,
    size,
    split,
    trim,
)

from examtally.llm.spans import text_or_empty

# Natural prose has a low symbol-to-word ratio (Rae et al., "Scaling Language Models", 2021).
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_SHARE = 0.5

# Shorter text segments are menu items and table cells, which can legitimately repeat.
_MIN_PASSAGE_CHARS = 20

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
_SYMBOL_PATTERN = r"[*$%]|(?<!&)#"


def find_junk_pages(pages: DataFrame) -> DataFrame:
    """Return the ``url`` of each page whose visible text is symbol-heavy or mostly repetitive.

    The ``html`` is not truncated, and the URL does not affect the result. A page whose html is null
    or has no text is not junk. Duplicate rows are preserved, and empty input returns no rows. Other
    columns are ignored.
    """
    # Wrap the split in a generator so Spark does not inline it into every condition below.
    split_expr = explode(array(split(text_or_empty("html"), _MARKUP_PATTERN)))
    split_df = pages.select("url", split_expr.alias("runs"))
    segments = col("runs")
    text = array_join(segments, " ")
    n_symbols, n_words = (
        regexp_count(text, lit(pattern)) for pattern in (_SYMBOL_PATTERN, r"\S+")
    )
    passages = F.filter(
        segments, lambda segment: length(trim(segment)) >= _MIN_PASSAGE_CHARS
    )
    n_duplicates = size(passages) - size(array_distinct(passages))
    is_symbol_heavy = (n_symbols > 0) & (n_symbols > MAX_SYMBOLS_PER_WORD * n_words)
    return split_df.filter(
        is_symbol_heavy | (n_duplicates > MAX_REPEATED_SHARE * size(passages))
    ).select("url")
