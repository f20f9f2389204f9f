"""Data series for the dashboard's charts.

Each series accepts a full report or a subset of its rows, for any number of years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from examtally.domain import (
    BUCKET_FIELDS,
    BUCKETS,
    DEFAULT_ENTITIES,
    GRADE_FIELDS,
    TOP_PERCENTS,
)
from examtally.functions.marks import percentage
from examtally.functions.text import format_percent, format_decimal
from examtally.operators.entities import ENTITY_COLUMNS, addressable_entities
from examtally.operators.skew import salted_join

DEFAULT_METRIC = "mean"

_PERCENT_CHARTS = ("attendance", "distribution")


def select_entities(
    report: DataFrame, entity_ids: Sequence[str] = DEFAULT_ENTITIES
) -> DataFrame:
    """Select the given entities in every year, with their ``position``. Unknown ids leave gaps."""
    selected = addressable_entities(
        report.filter(col("entity_id").isin(list(entity_ids)))
    )
    indexed_ids = posexplode(lit(list(entity_ids)).cast("array<string>")).alias(
        "position", "listed_id"
    )
    with_position = selected.select("*", indexed_ids).filter(
        col("listed_id") == col("entity_id")
    )
    return with_position.drop("listed_id")


def resolve_selections(selections: DataFrame, report: DataFrame) -> DataFrame:
    """Look up the selected metric for each entity in users' saved lists, with its list position.

    Nearly every list includes the nation, making it a hot key, so the join is salted.
    """
    requests = selections.select(
        "selection_id",
        "exam_year",
        coalesce("metric", lit(DEFAULT_METRIC)).alias("metric"),
        posexplode("entity_ids").alias("position", "entity_id"),
    )
    entities = addressable_entities(
        report.select(*ENTITY_COLUMNS, "name", *GRADE_FIELDS)
    )
    request_key = ["selection_id", "position"]
    matched = salted_join(
        requests, entities, ["entity_id", "exam_year"], spread_by=request_key
    )
    value = coalesce(*(when(col("metric") == name, col(name)) for name in GRADE_FIELDS))
    return matched.select(
        *request_key,
        "exam_year",
        "entity_id",
        "level",
        "name",
        "metric",
        value.alias("value"),
    )


def metric_series(report: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Select one report metric per entity, as ``value``."""
    return report.select(*ENTITY_COLUMNS, "name", col(metric).alias("value"))


def top_series(report: DataFrame, percents: Sequence[int] = TOP_PERCENTS) -> DataFrame:
    """Unpivot the top-percent means and cutoffs to one row per entity and ``percent``."""
    top_structs = (
        struct(
            lit(percent).alias("percent"),
            col(f"m{percent}").alias("top_mean"),
            col(f"n{percent}").alias("cutoff"),
        )
        for percent in percents
    )
    return report.select(*ENTITY_COLUMNS, "name", inline(array(*top_structs)))


def _attendance_percentage() -> Column:
    return percentage("present", col("present") + col("absent"))


def attendance_rate(report: DataFrame) -> DataFrame:
    """Compute the percentage of each entity's candidates who sat the exam, with a chart label."""
    rates = report.select(
        *ENTITY_COLUMNS,
        "name",
        "present",
        "absent",
        _attendance_percentage().alias("rate"),
    )
    return rates.withColumn("label", format_percent("rate"))


def range_label(bucket: int) -> str:
    """Format a bucket's grade range as an axis label: ``9 - 9.49``, or ``10`` for the top one."""
    lower_bound = bucket / 10
    return (
        f"{lower_bound:g}"
        if bucket == BUCKETS[0]
        else f"{lower_bound:g} - {lower_bound + 0.49:.2f}"
    )


def distribution_series(report: DataFrame) -> DataFrame:
    """Compute each bucket's share of an entity's grades, top bucket first, with chart labels."""
    counts = posexplode(array(*BUCKET_FIELDS)).alias("position", "grades")
    position = col("position")
    shares = report.select(*ENTITY_COLUMNS, "name", "present", counts).select(
        *ENTITY_COLUMNS,
        "name",
        get(lit(list(BUCKETS)), position).alias("bucket"),
        position,
        get(lit([range_label(bucket) for bucket in BUCKETS]), position).alias(
            "range_label"
        ),
        "grades",
        percentage("grades", "present").alias("share"),
    )
    return shares.withColumn("share_label", format_percent("share"))


def dashboard_charts(
    report: DataFrame, entity_ids: Sequence[str] = DEFAULT_ENTITIES
) -> DataFrame:
    """Return one row per chart data point for the given entities, with its bar annotation."""
    data_points = [
        ("mean", "mean", col("mean")),
        *(
            (f"top{p}", f"{prefix}{p}", col(f"{prefix}{p}"))
            for p in TOP_PERCENTS
            for prefix in "mn"
        ),
        ("attendance", "rate", _attendance_percentage()),
        *(
            ("distribution", field, percentage(field, "present"))
            for field in BUCKET_FIELDS
        ),
    ]
    point_structs = (
        struct(
            lit(chart).alias("chart"), lit(point).alias("point"), value.alias("value")
        )
        for chart, point, value in data_points
    )
    chart_data = select_entities(report, entity_ids).select(
        "exam_year", "position", "entity_id", "name", inline(array(*point_structs))
    )
    percent_label = when(col("chart").isin(*_PERCENT_CHARTS), format_percent("value"))
    return chart_data.withColumn(
        "annotation", percent_label.otherwise(format_decimal("value"))
    )
