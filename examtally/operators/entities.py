"""Reporting entities: the nation, counties, localities and schools.

An entity is identified within a year by its ``level`` and its ``entity_id``, such as ``RO``,
``RO:RURAL``, ``AB``, ``AB:URBAN``, ``AB:AIUD`` or a school code.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    nullif,
    struct,
    substr,
    when,
    xxhash64,
)

from examtally.domain import (
    ALL_AREAS,
    CAPITAL_COUNTY,
    ENTITY_KEY,
    NATION_ID,
    NATION_NAME,
    SCHOOL_KEY,
)
from examtally.functions.text import or_empty
from examtally.operators.counties import lookup_county_name
from examtally.operators.dedupe import first_per_key

NATION_LEVEL, COUNTY_LEVEL, LOCALITY_LEVEL, SCHOOL_LEVEL = range(4)

# The leading columns of every table with one or more rows per entity.
ENTITY_COLUMNS = ("exam_year", "level", "entity_id")

# The key after repartitioning by entity. Sorting by the hash first avoids most string comparisons.
ENTITY_PARTITION_KEY = ["entity_hash", *ENTITY_KEY]


class Grouping(NamedTuple):
    """A grouping set that aggregates candidates into entities."""

    level: int
    columns: tuple[str, ...]

    def entity_id(self) -> Column:
        """Build the entity id. Null locations become empty strings; a null school gives null."""
        if self.level == SCHOOL_LEVEL:
            return col("school_id").cast("string")
        prefix = [lit(NATION_ID)] if self.level == NATION_LEVEL else []
        return concat_ws(":", *prefix, *map(or_empty, self.columns))


NATION = Grouping(NATION_LEVEL, ())
NATION_AREA = Grouping(NATION_LEVEL, ("area",))
COUNTY = Grouping(COUNTY_LEVEL, ("county",))
COUNTY_AREA = Grouping(COUNTY_LEVEL, ("county", "area"))
LOCALITY = Grouping(LOCALITY_LEVEL, ("county", "locality"))
SCHOOL = Grouping(SCHOOL_LEVEL, ("school_id",))

UPPER_GROUPINGS = (NATION, NATION_AREA, COUNTY, COUNTY_AREA)
ALL_GROUPINGS = (*UPPER_GROUPINGS, LOCALITY, SCHOOL)


def explode_entities(df: DataFrame, groupings: Sequence[Grouping]) -> DataFrame:
    """Explode each row into one per entity it belongs to, as grouping sets do before aggregating.

    Adds ``level``, ``entity_id`` and ``by_area``, which flags the urban and rural breakdowns.
    Grouping by the id rather than its parts keeps keys unique even if a place name has a colon.
    """
    memberships = (
        struct(
            lit(grouping.level).alias("level"),
            grouping.entity_id().alias("entity_id"),
            lit("area" in grouping.columns).alias("by_area"),
        )
        for grouping in groupings
    )
    return df.select("*", inline(array(*memberships))).filter(
        col("entity_id").isNotNull()
    )


def move_entity_key_first(df: DataFrame) -> DataFrame:
    """Move the entity key columns to the front."""
    return df.select(
        *ENTITY_COLUMNS, *(name for name in df.columns if name not in ENTITY_COLUMNS)
    )


def explode_entity_members(df: DataFrame, groupings: Sequence[Grouping]) -> DataFrame:
    """Apply :func:`explode_entities` and add ``county_length``, the id's county prefix length.

    Colons in names can make two entity ids collide. Such entities are merged and reported under
    the name and area of the one with the longer county prefix.
    """
    has_county_prefix = col("level").isin(COUNTY_LEVEL, LOCALITY_LEVEL)
    prefix_length = when(has_county_prefix, length(or_empty("county"))).otherwise(0)
    return explode_entities(df, groupings).withColumn("county_length", prefix_length)


def representative_school_aggs() -> list[Column]:
    """Return the aggregates that :func:`label_entities` needs to label an entity after grouping.

    The lowest school code represents the entity, which keeps strings out of the aggregation.
    """
    return [
        F.min("school_id").alias("school_id"),
        bool_and("by_area").alias("by_area"),
        F.max("county_length").alias("county_length"),
    ]


def repartition_by_entity(
    df: DataFrame,
    *order_by: Column,
    tasks: int | None = None,
    among: DataFrame | None = None
) -> DataFrame:
    """Repartition by entity and prepare the rows for :func:`representative_school_aggs`.

    Each entity must have few rows, as they all go to one task. Only schools with the entity's
    longest county prefix may represent it, so other school codes are set to null. Spark chooses
    the partition count unless ``tasks`` is given. ``among`` optionally holds the distinct keys of
    the entities to keep.
    """
    df = df.repartition(tasks, *ENTITY_KEY) if tasks else df.repartition(*ENTITY_KEY)
    df = df.withColumn("entity_hash", xxhash64(*ENTITY_KEY))
    if among is not None:
        df = df.join(among.hint("shuffle_hash"), ENTITY_KEY)
    entity_window = Window.partitionBy(*ENTITY_PARTITION_KEY).orderBy(
        *order_by or ["school_id"]
    )
    full_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_longest_county = col("county_length") == F.max("county_length").over(
        full_window
    )
    return df.withColumn("school_id", when(has_longest_county, col("school_id")))


def with_entity_attributes(entities: DataFrame, schools: DataFrame) -> DataFrame:
    """Add the ``area``, ``locality`` and ``school_name`` of each entity's representative school."""
    attributes = schools.select(*SCHOOL_KEY, "area", "locality", "school_name")
    return entities.join(attributes, SCHOOL_KEY, "left")


def label_entities(entities: DataFrame, counties: DataFrame) -> DataFrame:
    """Set the display ``name``, ``area`` and ``county`` of entities that have school attributes."""
    level = col("level")
    by_area = col("by_area")
    entity_id = col("entity_id")
    prefix_length = when(level == NATION_LEVEL, len(NATION_ID)).otherwise(
        col("county_length")
    )
    id_suffix = substr(entity_id, prefix_length + 2)
    county = when(
        level.isin(COUNTY_LEVEL, LOCALITY_LEVEL), left(entity_id, prefix_length)
    )
    with_county = lookup_county_name(entities.withColumn("county", county), counties)

    territory = when(level == NATION_LEVEL, NATION_NAME).otherwise(
        or_empty("county_name")
    )
    county_suffix = nullif(col("county"), lit(CAPITAL_COUNTY))
    name = (
        when(level == SCHOOL_LEVEL, col("school_name"))
        .when(level == LOCALITY_LEVEL, concat_ws(", ", id_suffix, county_suffix))
        .when(by_area, concat(territory, lit(" ("), id_suffix, lit(")")))
        .otherwise(territory)
    )
    area = when(level > COUNTY_LEVEL, or_empty("area")).when(by_area, id_suffix)
    return with_county.withColumns({"name": name, "area": area.otherwise(ALL_AREAS)})


def addressable_entities(report: DataFrame, *partition_cols: str) -> DataFrame:
    """Return one row per entity id and year, resolving id collisions to the lowest ``level``.

    For example, a locality named ``URBAN`` has the same id as the urban part of its county. Input
    already partitioned by ``partition_cols``, which must be derived from the id and year, is not
    shuffled again.
    """
    return first_per_key(report, ["entity_id", "exam_year", *partition_cols], ["level"])


def shadowed_entities(report: DataFrame) -> DataFrame:
    """Return the entities whose id resolves to a lower level, given as ``hidden_by_level``."""
    min_level = F.min("level").over(Window.partitionBy("entity_id", "exam_year"))
    entities = report.select(
        *ENTITY_COLUMNS, "name", min_level.alias("hidden_by_level")
    )
    return entities.filter(col("level") > col("hidden_by_level"))
