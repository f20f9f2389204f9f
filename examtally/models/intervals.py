"""Bootstrap confidence intervals for top-share statistics, which are noisy for small schools."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from examtally.domain import ENTITY_KEY, TOP_PERCENTS
from examtally.functions.kernels import bootstrap_top_share_bounds
from examtally.functions.marks import from_points, top_share_size
from examtally.operators.entities import (
    ENTITY_COLUMNS,
    representative_school_aggs,
    with_entity_attributes,
    label_entities,
)
from examtally.operators.reports import hierarchy_counts
from examtally.operators.skew import repartition_evenly
from examtally.operators.statistics import grade_statistics
from examtally.plans.exam_data import ExamData

_BOUND_COLUMNS = ("cutoff_low", "cutoff_high", "top_mean_low", "top_mean_high")


def _make_bounds_udf(replicates: int, confidence: float, seed: int):
    """Build a Pandas UDF mapping a frequency table and share sizes to interval bounds in points."""
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("array<int>")
    def compute_bounds(
        points: pd.Series, counts: pd.Series, sizes: pd.Series
    ) -> pd.Series:
        return pd.Series(
            bootstrap_top_share_bounds(
                zip(points, counts, sizes), replicates, quantiles, seed
            )
        )

    return compute_bounds


def _colocate_by_counts(entities: DataFrame) -> DataFrame:
    """Repartition and sort so entities with equal ``counts``, which share draws, are adjacent.

    Entities with very few distinct grades or without ties are numerous and cheap to resample, so
    they are spread across all partitions to avoid skew.
    """
    is_hot_key = (size("counts") < 3) | (size("counts") == col("present"))
    partition_key = when(is_hot_key, F.hash(*ENTITY_KEY)).otherwise(F.hash("counts"))
    repartitioned = repartition_evenly(
        entities.withColumn("place", partition_key), ["place"]
    )
    return repartitioned.sortWithinPartitions(xxhash64("counts")).drop("place")


def bootstrap_top_intervals(
    candidates: DataFrame,
    schools: DataFrame,
    counties: DataFrame,
    percents: Sequence[int] = TOP_PERCENTS,
    replicates: int = 400,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return top-share cutoffs and means with percentile intervals, for all entities with grades.

    Each entity is resampled from its frequency table, which has one item per distinct grade even
    at national level. Its draws depend only on the seed and its own grades, so results are
    reproducible. Resampling only draws observed grades, so small samples give intervals that are
    too narrow.
    """
    frequencies = hierarchy_counts(candidates.where(col("grade") > 0), schools)
    freq_table = sort_array(collect_list(struct("points", "candidates")), asc=False)
    statistics = grade_statistics(
        frequencies,
        ENTITY_KEY,
        freq_table.alias("table"),
        *representative_school_aggs(),
        percents=percents,
    )
    entities = statistics.selectExpr(
        "*", "`table`.points AS grades", "`table`.candidates AS counts"
    )
    sizes = array(*(top_share_size("present", percent) for percent in percents))
    bounds = _make_bounds_udf(replicates, confidence, seed)("grades", "counts", sizes)
    resampled = _colocate_by_counts(entities).withColumn("bounds", bounds)

    share_structs = (
        struct(
            lit(percent).alias("percent"),
            col(f"n{percent}").alias("cutoff"),
            col(f"m{percent}").alias("top_mean"),
            *(
                from_points(col("bounds")[bound_idx]).alias(name)
                for bound_idx, name in enumerate(
                    _BOUND_COLUMNS, start=share_idx * len(_BOUND_COLUMNS)
                )
            ),
        )
        for share_idx, percent in enumerate(percents)
    )
    labelled = label_entities(with_entity_attributes(resampled, schools), counties)
    return labelled.select(
        *ENTITY_COLUMNS, "name", "present", inline(array(*share_structs))
    )


def run_bootstrap_top_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for every entity's top-share cutoffs and means."""
    data = ExamData(spark, data_dir)
    return bootstrap_top_intervals(*data.report_inputs(), data.counties)
