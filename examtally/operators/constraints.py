"""Primary-key, not-null and value constraint checks that report their violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from examtally.errors import ConstraintError
from examtally.functions.rules import any_of
from examtally.functions.text import or_empty

_MAX_EXAMPLES = 5


def check_values(df: DataFrame, rules: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Count the rows that violate each rule, per year and invalid value.

    ``rules`` maps a rule name to a column and the condition under which its value is invalid.
    """
    violations = (
        when(
            is_invalid,
            struct(lit(rule).alias("rule"), _to_string(column).alias("bad_value")),
        )
        for rule, (column, is_invalid) in rules.items()
    )
    return (
        df.filter(any_of(is_invalid for _, is_invalid in rules.values()))
        .select("exam_year", inline(array_compact(array(*violations))))
        .groupBy("rule", "exam_year", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def check_constraints(
    df: DataFrame, key: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return violations of the primary-key and not-null constraints.

    ``key`` must be non-null and unique within a year, and ``required`` columns must be non-null.
    The result has one row per ``rule``, ``exam_year`` and ``bad_value``, with its ``row_count``.
    """
    is_null = col(key).isNull()
    violations = (
        df.groupBy(key, "exam_year")
        .agg(count("*").alias("row_count"))
        .filter(is_null | (col("row_count") > 1))
        .select(
            when(is_null, "null_key").otherwise("duplicate_key").alias("rule"),
            "exam_year",
            _to_string(key).alias("bad_value"),
            "row_count",
        )
    )
    if not required:
        return violations
    not_null_rules = {
        f"null_{column}": (column, col(column).isNull()) for column in required
    }
    return violations.unionByName(check_values(df, not_null_rules))


def enforce_constraints(df: DataFrame, key: str, required: Sequence[str] = ()) -> None:
    """Raise :class:`ConstraintError` with a few examples if any constraint is violated."""
    examples = check_constraints(df, key, required).take(_MAX_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{row.rule} {row.bad_value!r} in {row.exam_year}" for row in examples
        )
        raise ConstraintError(f"rows keyed by {key} break their constraints: {details}")


def _to_string(column: str) -> Column:
    return or_empty(col(column).cast("string"))
