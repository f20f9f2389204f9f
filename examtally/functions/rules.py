"""Helpers for building and combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, lit, when

# Spark pushes longer IN lists to Parquet as a set, and the page index only uses its min and max.
_IN_FILTER_PUSHDOWN_THRESHOLD = 10


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def isin_with_pushdown(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` filter as a binary search, so Parquet can skip pages between the values."""

    def to_sql(items: Sequence[int]) -> str:
        if len(items) <= _IN_FILTER_PUSHDOWN_THRESHOLD:
            return f"{column} IN ({', '.join(map(str, items))})" if items else "false"
        low = items[: len(items) // 2]
        high = items[len(items) // 2 :]
        below = f"{column} < {high[0]}"
        above = f"{column} >= {high[0]}"
        return f"({below} AND {to_sql(low)} OR {above} AND {to_sql(high)})"

    return expr(to_sql(sorted({*values})))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true for the row."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
