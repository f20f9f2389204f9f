"""Candidate-level tables for ad hoc analysis."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from examtally.domain import CAPITAL_COUNTY, NATION_ID, RURAL, URBAN
from examtally.operators.candidates import IDENTITY_COLUMNS, filter_scope
from examtally.operators.counties import lookup_county_name
from examtally.operators.schools import join_schools, tag_area
from examtally.plans.exam_data import ExamData
from examtally.plans.load import recount_schools
from examtally.sources.warehouse import Warehouse, scan_year

# Standard extract scopes as (county, area): the capital, all rural areas, the capital's urban area.
STANDARD_YEAR = 2024
STANDARD_SCOPES = ((CAPITAL_COUNTY, None), (None, RURAL), (CAPITAL_COUNTY, URBAN))

_SCHOOL_COLUMNS = ("locality", "village", "area", "school_type", "school_name")


def candidates_with_schools(
    candidates: DataFrame,
    schools: DataFrame,
    counties: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return one row per candidate of a known school, with school attributes and county name."""
    enriched = lookup_county_name(join_schools(candidates, schools, profile), counties)
    return enriched.select(
        "exam_year",
        "candidate_id",
        "county",
        "county_name",
        "school_id",
        "grade",
        *_SCHOOL_COLUMNS,
    )


def store_area_tags(warehouse: Warehouse, years: Sequence[int]) -> None:
    """Rebuild the tagged candidates for the given years from the stored base tables."""
    recount_schools(warehouse, years)
    tagged = tag_area(warehouse.candidates.read(years), warehouse.schools.read(years))
    warehouse.tagged_candidates.replace(tagged, years, warehouse.bases(years))


def extract_scope(
    warehouse: Warehouse, year: int, county: str | None = None, area: str | None = None
) -> DataFrame:
    """Return one stored year's tagged candidates, filtered by county, area or both.

    Only that year's partition is scanned, and the filters are pushed down to the Parquet reader.
    """
    candidates = scan_year(warehouse.spark, warehouse.root, "tagged_candidates", year)
    region_id = NATION_ID if county is None else county
    scope = lit(region_id if area is None else f"{region_id}:{area}").alias("scope")
    return filter_scope(candidates, county, area).select(
        scope, "candidate_id", "exam_year", "county", "area", "school_id", "grade"
    )


def run_candidates_with_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates enriched with school attributes and county name."""
    data = ExamData(spark, data_dir)
    return candidates_with_schools(
        data.candidates, data.patched, data.counties, data.records
    )


def run_tag_candidate_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the candidates with an urban or rural tag and return them."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.tagged_candidates.replace(data.tagged_candidates, data.years)
    return warehouse.tagged_candidates.read().select(*IDENTITY_COLUMNS, "grade", "area")


def run_scope_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one year's tagged candidates and return the union of the standard extracts."""
    data = ExamData(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.tagged_candidates.replace(data.tagged_candidates, [STANDARD_YEAR])
    extracts = (
        extract_scope(warehouse, STANDARD_YEAR, *scope) for scope in STANDARD_SCOPES
    )
    return reduce(DataFrame.unionByName, extracts)
