"""Track registry entries across years. Each window partition has only one or two rows per year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from examtally.domain import SCHOOL_KEY
from examtally.errors import EmptyDeliveryError
from examtally.folders import materialize, allocate_temp_folder
from examtally.functions.rules import any_of, matching_condition_names
from examtally.operators.patches import deduplicate_entries
from examtally.operators.years import latest_year, list_years, previous_year_value
from examtally.plans.exam_data import ExamData
from examtally.schemas import columns_ddl
from examtally.sources.keyed_table import KeyedTable

VERSIONED_COLUMNS = ("county", "locality", "area", "school_type", "school_name")

_HISTORY_SCHEMA = (
    "school_id bigint, version int, first_year int, last_year int, is_current boolean, "
    f"{columns_ddl(VERSIONED_COLUMNS, 'string')}"
)

_CHANGE_FLAGS = {
    "renamed": ("school_name",),
    "moved": ("county", "locality", "village"),
    "area_changed": ("area",),
}


def registry_as_of(records: DataFrame, entries: DataFrame) -> DataFrame:
    """As-of join the school codes used each year to their latest registry entry up to that year."""
    records_by_school = records.filter(col("school_id").isNotNull()).groupBy(
        *SCHOOL_KEY
    )
    entry = struct(
        col("exam_year").alias("registry_year"),
        "county",
        "locality",
        "area",
        "school_name",
    )
    registry = deduplicate_entries(entries).select(*SCHOOL_KEY, entry.alias("entry"))
    timeline = records_by_school.agg(count("*").alias("records")).join(
        registry, SCHOOL_KEY, "full"
    )
    school_window = Window.partitionBy("school_id").orderBy("exam_year")
    return (
        timeline.withColumn(
            "entry", F.last("entry", ignorenulls=True).over(school_window)
        )
        .filter(col("records").isNotNull())
        .select("exam_year", "school_id", "records", "entry.*")
    )


def registry_changes(entries: DataFrame) -> DataFrame:
    """Return the school codes added, removed or changed since the previous year's registry."""
    years = list_years(entries.filter(col("school_id").isNotNull()))
    year = col("exam_year")
    previous = col("previous")
    tracked_fields = {flag: struct(*columns) for flag, columns in _CHANGE_FLAGS.items()}
    entry = struct(*(fields.alias(flag) for flag, fields in tracked_fields.items()))
    lag_lead_columns = {
        "previous": previous_year_value(entry, ["school_id"]),
        "next_year": lead(year).over(
            Window.partitionBy("school_id").orderBy("exam_year")
        ),
    }
    diff_flags = {
        flag: previous[flag] != fields for flag, fields in tracked_fields.items()
    }
    change_conditions = {
        "added": previous.isNull() & (year - 1).isin(years),
        "changed": any_of(diff_flags.values()),
        "removed": ~col("next_year").eqNullSafe(year + 1) & (year + 1).isin(years),
    }
    change = col("change")
    return (
        deduplicate_entries(entries)
        .withColumns(lag_lead_columns)
        .withColumn("change", explode(matching_condition_names(change_conditions)))
        .select(
            when(change == "removed", year + 1).otherwise(year).alias("exam_year"),
            "school_id",
            change,
            *(
                ((change == "changed") & differs).alias(flag)
                for flag, differs in diff_flags.items()
            ),
        )
    )


def _to_year_ranges(schools: DataFrame) -> DataFrame:
    bounds = (col("exam_year").alias(name) for name in ("first_year", "last_year"))
    return schools.select("school_id", *VERSIONED_COLUMNS, *bounds)


def _exclude_year_from_ranges(ranges: DataFrame, year: int) -> DataFrame:
    """Split each range into the parts before and after ``year``, dropping empty parts."""

    def make_range(first: Column, last: Column) -> Column:
        return struct(first.alias("first_year"), last.alias("last_year"))

    first = col("first_year")
    last = col("last_year")
    before = make_range(first, least(last, lit(year - 1)))
    after = make_range(greatest(first, lit(year + 1)), last)
    split_ranges = ranges.select(
        "school_id", *VERSIONED_COLUMNS, inline(array(before, after))
    )
    return split_ranges.filter(first <= last)


def _merge_adjacent_ranges(ranges: DataFrame, current_year: int | None) -> DataFrame:
    """Merge adjacent year ranges with equal attributes into numbered versions."""
    window = Window.partitionBy("school_id").orderBy("first_year")
    attributes = struct(*VERSIONED_COLUMNS)
    is_adjacent = lag("last_year").over(window) == col("first_year") - 1
    is_same_version = is_adjacent & (lag(attributes).over(window) == attributes)
    is_current = (col("last_year") == lit(current_year)).alias("is_current")
    return (
        ranges.withColumn("starts", when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(window).cast("int"))
        .groupBy("school_id", "version", *VERSIONED_COLUMNS)
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .select(
            "school_id",
            "version",
            "first_year",
            "last_year",
            is_current,
            *VERSIONED_COLUMNS,
        )
    )


class SchoolHistory:
    """SCD Type 2 table of schools, with the range of years in which each version was valid."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _HISTORY_SCHEMA, ["school_id", "version"])

    def read(self) -> DataFrame:
        """Read all stored school versions."""
        return self.table.read()

    def rebuild(self, patched_registry: DataFrame) -> None:
        """Rebuild the history from all years in the patched registry."""
        history = _merge_adjacent_ranges(
            _to_year_ranges(patched_registry), latest_year(patched_registry)
        )
        self.table.replace(history, self.table.next_version())

    def merge_year(self, patched_registry: DataFrame, year: int) -> None:
        """Merge one year's registry into the history, extending, closing and opening versions.

        The year is first removed from the existing ranges, so the merge is idempotent and can
        correct an earlier year. A year without schools is rejected, as it would close every version.
        """
        history = self.read()
        incoming = _to_year_ranges(patched_registry.filter(col("exam_year") == year))
        if incoming.isEmpty():
            raise EmptyDeliveryError(
                f"no school is listed for {year}; the history is unchanged"
            )
        current_year = max(year, history.agg(F.max("last_year")).first()[0] or year)
        merged = _merge_adjacent_ranges(
            _exclude_year_from_ranges(history, year).unionByName(incoming), current_year
        )
        self.table.replace(merged, self.table.next_version())


def run_registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each year's school codes against the latest registry that lists them by that year."""
    data = ExamData(spark, data_dir)
    return registry_as_of(data.records, data.entries)


def run_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between consecutive yearly registries."""
    return registry_changes(ExamData(spark, data_dir).entries)


def run_school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from the earlier years, merge in the latest year and return the result."""
    patched_registry = materialize(ExamData(spark, data_dir).patched, "patched")
    history = SchoolHistory(spark, allocate_temp_folder(spark, "history"))
    year = latest_year(patched_registry)
    if year is not None:
        history.rebuild(patched_registry.filter(col("exam_year") < year))
        history.merge_year(patched_registry, year)
    return history.read()
