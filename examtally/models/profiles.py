"""Similarity search and clustering of schools by grade distribution."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from examtally.domain import SCHOOL_KEY
from examtally.folders import materialize, allocate_temp_folder
from examtally.functions.marks import to_points
from examtally.operators.neighbours import nearest_neighbours
from examtally.plans.exam_data import ExamData

# A profile is a cumulative distribution: the shares of grades below 1.5, 2, and so on up to 10.
PROFILE_STEPS = range(150, 1001, 50)

# Profiles based on fewer grades are too noisy to compare.
MIN_PROFILE_GRADES = 20

_PROFILES_PER_TASK = 50_000
_CLUSTERING_ATTEMPTS = 20


def school_profiles(
    grades: DataFrame, min_grades: int = MIN_PROFILE_GRADES
) -> DataFrame:
    """Return the grade count, ``mean`` and ``profile`` per school and year with enough grades."""
    points, count = col("points"), F.count("*")
    cumulative_shares = array(
        *(count_if(points < threshold) / count for threshold in PROFILE_STEPS)
    )
    return (
        grades.filter(col("school_id").isNotNull())
        .withColumn("points", to_points("grade"))
        .groupBy(*SCHOOL_KEY)
        .agg(
            count.alias("grades"),
            (F.sum(points) / count / 100).alias("mean"),
            cumulative_shares.alias("profile"),
        )
        .filter(col("grades") >= min_grades)
    )


def similar_schools(grades: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each school's nearest neighbours by profile within the same year.

    The search is approximate. Nearly all neighbours are within 10% of the optimal distance.
    """
    vectors = school_profiles(grades).select(
        "exam_year", col("school_id").alias("id"), col("profile").alias("vector")
    )
    neighbours = nearest_neighbours(materialize(vectors, "profiles"), num_neighbours)
    return neighbours.withColumnRenamed("id", "school_id")


def _euclidean_distance(profile: Column, centroid: Column) -> Column:
    diffs = (profile[i] - centroid[i] for i in range(len(PROFILE_STEPS)))
    return sqrt(sum(diff * diff for diff in diffs))


def _assign_cluster_labels(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means ``label`` to each profile, capping k at the number of distinct profiles.

    K-means samples its initial centroids per partition. It is trained on distinct profiles with
    deterministic partitioning and ordering, so the result does not depend on the input row order
    or the size of the Spark cluster.
    """
    distinct_profiles = materialize(
        profiles.groupBy("profile").count(), "distinct-profiles"
    )
    num_profiles = distinct_profiles.count()
    num_clusters = min(num_clusters, num_profiles)
    if num_clusters < 2:
        return profiles.withColumn("label", lit(0))

    features = array_to_vector(col("profile"))
    num_partitions = math.ceil(num_profiles / _PROFILES_PER_TASK)
    repartitioned = distinct_profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    train_df = repartitioned.withColumn("features", features)
    k_means = KMeans(
        k=num_clusters, weightCol="count", predictionCol="label", maxIter=100, tol=1e-3
    )
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = k_means.setSeed(seed).setInitSteps(2 + seed).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(profiles.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"k-means left a cluster empty in all {_CLUSTERING_ATTEMPTS} attempts"
    )


def cluster_school_profiles(
    grades: DataFrame, profiles_path: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster schools, number the clusters by ascending mean grade, and save their centroids."""
    spark = grades.sparkSession
    labelled = _assign_cluster_labels(
        materialize(school_profiles(grades), "profiles"), num_clusters
    )
    centroid = array(*(avg(col("profile")[i]) for i in range(len(PROFILE_STEPS))))
    cluster_stats = labelled.groupBy("label").agg(
        avg("mean").alias("average_mean"),
        F.count("*").alias("schools"),
        centroid.alias("centre"),
    )
    cluster_struct = struct("average_mean", "centre", "schools", "label")
    sorted_clusters = sort_array(collect_list(cluster_struct))
    numbered = cluster_stats.agg(sorted_clusters.alias("types")).select(
        posexplode("types")
    )
    numbered.select((col("pos") + 1).alias("cluster"), "col.*").write.parquet(
        profiles_path
    )

    # Safe to broadcast: one row per cluster.
    centroids = broadcast(spark.read.parquet(profiles_path))
    distance = _euclidean_distance(col("profile"), col("centre")).alias("distance")
    return labelled.join(centroids, "label").select(
        "exam_year", "school_id", "grades", "mean", "cluster", distance
    )


def run_similar_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar schools for each school."""
    return similar_schools(ExamData(spark, data_dir).grades)


def run_cluster_school_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group schools into five clusters by grade distribution."""
    profiles_path = f"{allocate_temp_folder(spark, 'clusters')}/profiles"
    return cluster_school_profiles(ExamData(spark, data_dir).grades, profiles_path)
