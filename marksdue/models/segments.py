"""Cluster teachers by the size, persistence and open share of their backlog."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.history.ledger import build_ledger_rows
from marksdue.history.listings import read_history
from marksdue.operators.grouping import count_by
from marksdue.runtime import run_concurrently, materialize, resolve_output_dir
from marksdue.sinks.tables import StoredTable

NUM_SEGMENTS = 4
FEATURES = ["log_sessions", "mean_times_seen", "open_share"]
NUM_RESTARTS = 3


def build_backlog_features(ledger: DataFrame) -> DataFrame:
    """Compute the three ``FEATURES`` for each teacher."""
    return ledger.groupBy("teacher").agg(
        F.log(F.count("*")).alias("log_sessions"),
        F.avg("times_seen").alias("mean_times_seen"),
        F.avg(F.col("cleared_on").isNull().cast("int")).alias("open_share"),
    )


def with_scaled_features(teachers: DataFrame) -> DataFrame:
    """Add ``point``: features standardized to mean 0 and variance 1. Constant features become 0."""
    stats = teachers.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
    ]
    return teachers.withColumn("point", F.array(scaled))


def fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means with several seeds; select by fewest empty clusters, then lowest cost."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="weight", maxIter=100, tol=1e-2, seed=seed
        ).fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    models = run_concurrently(
        points.sparkSession, [partial(fit, seed) for seed in range(NUM_RESTARTS)]
    )
    return min(models, key=selection_key)


def segment_teachers(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add ``segment`` to the output of ``build_backlog_features``.

    K-means runs on deduplicated points weighted by teacher count. This is an equivalent but
    smaller problem, and it prevents duplicate initial centroids.
    """
    teachers = with_scaled_features(materialize(features_df))
    points = materialize(count_by(teachers, ["point"], "weight"))
    sample_points = sorted(row.point for row in points.take(num_segments + 1))
    if len(sample_points) <= num_segments:
        position = F.array_position(
            F.lit(sample_points).cast("array<array<double>>"), F.col("point")
        )
        return teachers.select(
            *features_df.columns, (position - 1).cast("int").alias("segment")
        )
    feature_vector = array_to_vector(F.col("point"))
    model = fit_best_kmeans(points.withColumn("features", feature_vector), num_segments)
    segmented = model.transform(teachers.withColumn("features", feature_vector))
    return segmented.select(*features_df.columns, F.col("prediction").alias("segment"))


@job
def teacher_backlog_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign teachers to four segments, and write each segment's size and feature means."""
    segmented = segment_teachers(
        build_backlog_features(build_ledger_rows(*read_history(spark, data_dir)))
    )
    StoredTable(spark, resolve_output_dir(spark, out, "segments")).replace(
        segmented.groupBy("segment").agg(
            F.count("*").alias("teachers"),
            *[F.avg(name).alias(name) for name in FEATURES]
        )
    )
    return segmented
