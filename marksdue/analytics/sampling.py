"""Deterministic report samples for manually verifying that the listed sessions are open."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.operators.grouping import count_by, with_running_counts
from marksdue.plans.detail import clean_sessions
from marksdue.runtime import broadcast_if_small

SAMPLING_INTERVAL = 50
# Each stratum is split into 2**SAMPLE_BUCKET_BITS buckets by the leading bits of the row hash.
SAMPLE_BUCKET_BITS = 12


def stratified_sample(
    detail: DataFrame, interval: int = SAMPLING_INTERVAL, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly ceil(n / interval) of the n rows in each snapshot and area.

    Rows are hashed by row number and those with the lowest hashes are selected. Bucket counts
    identify the buckets containing those rows, so only these buckets are shuffled and ranked,
    each in its own window partition.
    """
    bucket_keys = ["stratum", "lot"]
    row_hash = F.xxhash64(F.lit(seed), "snapshot_date", "row_no")
    bucketed_rows = detail.withColumns(
        {
            "stratum": F.struct("snapshot_date", "teacher_area"),
            "ticket": row_hash,
            "lot": F.shiftright(row_hash, 64 - SAMPLE_BUCKET_BITS),
        }
    )
    bucket_quotas = (
        with_running_counts(
            count_by(bucketed_rows, bucket_keys, "size"), ["stratum"], "lot", "size"
        )
        .withColumn("quota", F.expr(f"(total_count + {interval - 1}) div {interval}"))
        .withColumn("wanted", F.expr("quota - (running_count - size)"))
        .filter("wanted > 0")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("ticket", "row_no")
    return (
        bucketed_rows.join(broadcast_if_small(bucket_quotas), bucket_keys)
        .withColumn("place", F.row_number().over(bucket_window))
        .filter("place <= wanted")
        .selectExpr(
            *detail.columns,
            "total_count AS stratum_rows",
            "total_count / quota AS weight",
        )
    )


@job
def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one in fifty rows per run and area, with sampling weights for estimating totals."""
    return stratified_sample(clean_sessions(spark, data_dir), seed=seed).select(
        "snapshot_date",
        "row_no",
        "teacher_area",
        "teacher",
        "class_ts",
        "start_time",
        "class_type",
        "stratum_rows",
        "weight",
    )
