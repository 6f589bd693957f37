"""Cluster schools by their grade trajectories."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, max_by, min_by

from gradetrail.models.training import WEIGHT, to_weighted_patterns
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store

FEATURES = ("first_grade", "mean_grade", "last_grade")
MIN_INSPECTIONS = 3
NUM_CLUSTERS = 5

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITS = 3


def build_trajectories(sequence: DataFrame) -> DataFrame:
    """Return the first, mean and last grade of each school with at least MIN_INSPECTIONS rows."""
    return (
        sequence.groupBy("urn")
        .agg(
            min_by("grade", "seq_no").alias("first_grade"),
            avg("grade").alias("mean_grade"),
            max_by("grade", "seq_no").alias("last_grade"),
            count("*").alias("inspections"),
        )
        .filter(col("inspections") >= MIN_INSPECTIONS)
        .select("urn", *FEATURES)
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))


def _fit(points: DataFrame, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=NUM_CLUSTERS,
        seed=seed,
        maxIter=50,
        weightCol=WEIGHT,
        predictionCol="cluster_id",
    )
    return kmeans.fit(points)


def assign_clusters(schools: DataFrame) -> DataFrame:
    """Add `cluster_id` to each school using k-means on distinct points weighted by school count."""
    points = _with_features(to_weighted_patterns(schools.select(*FEATURES)))
    if points.isEmpty():
        return schools.withColumn("cluster_id", lit(0))
    models = run_concurrently(
        schools.sparkSession,
        *(partial(_fit, points, seed) for seed in range(NUM_INITS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(schools)).drop("features")


def school_trajectory_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster schools by trajectory (e.g. strong, improving, declining) and write the centroids."""
    clustered = assign_clusters(
        materialize(build_trajectories(Stages(spark, input_dir).sequence))
    )
    with Store(spark, output_dir).commit() as txn:
        schools = txn.write("school_clusters", clustered)
        centroids = schools.groupBy("cluster_id").agg(
            *(avg(name).alias(name) for name in FEATURES), count("*").alias("schools")
        )
        txn.write("cluster_centres", centroids)
    return schools
