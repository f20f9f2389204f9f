"""Exact fixed-point arithmetic on marks.

Marks have two decimal places, so they are summed as integer hundredths ("points") and divided once.
Averaging doubles would misround ties such as 8.005, and averaging decimals would round twice.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, greatest, lit, when

from examtally.domain import Subject
from examtally.schemas import MARK_TYPE, PERCENTAGE_TYPE

_HUNDREDTH = Decimal("0.01")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_present(mark: Column | str) -> Column:
    """Return whether a mark is positive. Negative, zero and null marks all mean absent."""
    return coalesce(as_column(mark) > 0, lit(False))


def is_out_of_range(mark: Column | str) -> Column:
    """Return whether a positive mark is outside the valid range of 1 to 10."""
    return is_present(mark) & ~as_column(mark).between(1, 10)


def to_points(mark: Column | str) -> Column:
    """Convert a mark to integer hundredths, or null if the candidate was absent."""
    mark = as_column(mark)
    return when(mark > 0, (mark * 100).cast("int"))


def from_points(points: Column | str, data_type: str = MARK_TYPE) -> Column:
    """Convert integer hundredths to a decimal with two places."""
    return (as_column(points).cast("int") * lit(_HUNDREDTH)).cast(data_type)


def floor_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer part of a quotient without using floating point."""
    return call_function("div", numerator, lit(denominator))


def divide_half_up(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers, rounding half up. Return null on division by zero."""
    denominator = lit(denominator)
    return when(
        denominator > 0, floor_divide(2 * numerator + denominator, 2 * denominator)
    )


def mean_from_total(total_points: Column | str, count: Column | str) -> Column:
    """Return the mean of ``count`` marks that sum to ``total_points``, rounded half up."""
    return from_points(divide_half_up(as_column(total_points), as_column(count)))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` rounded half up to two places, or null if ``total`` is zero."""
    return from_points(
        divide_half_up(as_column(part) * 10000, as_column(total)), PERCENTAGE_TYPE
    )


def top_share_size(
    count: Column | str, percent: Column | int, at_least: int = 1
) -> Column:
    """Return the size of the top ``percent`` of ``count`` candidates, rounded half up."""
    rounded_size = floor_divide(as_column(count) * percent + 50, 100)
    return greatest(rounded_size, lit(at_least))


def to_bucket(points: Column | str, width: int = 50) -> Column:
    """Assign a mark to a bucket of ``width`` points, labeled by ten times its lower-bound mark."""
    if width <= 0 or width % 10:
        raise ValueError("buckets must be a whole number of tenths wide")
    return (floor_divide(as_column(points), width) * (width // 10)).cast("int")


def has_final_mark(subject: Subject) -> Column:
    """Return whether a paper was regraded. Sources use null or 0 when it was not."""
    return coalesce(col(subject.final) != 0, lit(False))


def mark_after_appeal(subject: Subject) -> Column:
    """Return a paper's effective mark: the final mark if there is one, otherwise the initial mark."""
    return when(has_final_mark(subject), col(subject.final)).otherwise(
        col(subject.initial)
    )


def has_appeal_mismatch(subject: Subject) -> Column:
    """Return whether a paper's final mark differs from its appeal mark, treating null as 0."""
    return coalesce(subject.appeal, lit(0)) != coalesce(subject.final, lit(0))
