"""Statistics over all student rows, computed from compact, mergeable sketches and histograms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import age_days
from marksdue.history.listings import filter_trackable_rows
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by, percentile, with_running_counts
from marksdue.operators.joins import join_lookup, with_clean_names
from marksdue.runtime import materialize, resolve_output_dir
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import read_exports, read_tables

# 2**14 registers keep a sketch under 16 KiB and its standard error under 1%.
SKETCH_BITS = 14
AGE_PERCENTILES = [50, 90, 99]
HEAVY_HITTER_PERCENT = 10


def student_sketches(exports: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of student codes per center and snapshot."""
    # Hash the codes first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("code"), SKETCH_BITS)
    return (
        drop_null_keys(exports, "code", "center_name")
        .groupBy("center_name", "snapshot_date")
        .agg(F.count("*").alias("export_rows"), sketch.alias("sketch"))
    )


def estimate_distinct_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students over a center and snapshot cube; rolled-up columns are null."""
    return sketches.cube("center_name", "snapshot_date").agg(
        F.sum("export_rows").alias("export_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
    )


def compute_age_percentiles(exports: DataFrame) -> DataFrame:
    """Compute listing age percentiles per snapshot and class type.

    Ages are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    keys = ["snapshot_date", "class_type"]
    age = age_days(F.col("class_ts"), F.col("snapshot_date")).alias("age_days")
    histogram = count_by(filter_trackable_rows(exports), [*keys, age], "export_rows")
    percentile_ages = F.array(
        [percentile("age_days", percent) for percent in AGE_PERCENTILES]
    )
    age_by_percentile = F.map_from_arrays(F.lit(AGE_PERCENTILES), "ages")
    return (
        with_running_counts(histogram, keys, "age_days", "export_rows")
        .groupBy(*keys)
        .agg(F.sum("export_rows").alias("export_rows"), percentile_ages.alias("ages"))
        .select("*", F.explode(age_by_percentile).alias("percentile", "age_days"))
        .select(*keys, "percentile", "export_rows", "age_days")
    )


def find_heavy_hitter_teachers(
    exports: DataFrame, aliases: DataFrame, min_percent: int = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Find cleaned teacher names that account for at least ``min_percent`` of a center's rows.

    A teacher may reach the threshold only after their name variants are merged, which a sketch
    over raw names would miss. Pre-aggregating by raw name reduces the shuffle just as much and
    is exact.
    """
    keys = ["center_name", "teacher"]
    raw_name_counts = materialize(
        count_by(drop_null_keys(exports, *keys), keys, "export_rows")
    )
    center_totals = raw_name_counts.groupBy("center_name").agg(
        F.sum("export_rows").alias("center_rows")
    )
    return (
        with_clean_names(raw_name_counts, aliases)
        .groupBy(*keys)
        .agg(F.sum("export_rows").alias("teacher_rows"))
        .transform(join_lookup, center_totals, ["center_name"])
        .filter(F.col("teacher_rows") * 100 >= F.col("center_rows") * min_percent)
        .select(*keys, "center_rows", "teacher_rows")
    )


@job
def approx_waiting_students(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a sketch per center and snapshot, and estimate the number of waiting students."""
    table = StoredTable(spark, resolve_output_dir(spark, out, "student-sketches"))
    table.replace(student_sketches(read_exports(spark, data_dir)))
    return estimate_distinct_students(table.read())


@job
def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile of student wait times."""
    return compute_age_percentiles(read_exports(spark, data_dir))


@job
def approx_heavy_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teachers or shared accounts with at least 10 percent of a center's export rows."""
    return find_heavy_hitter_teachers(
        *read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    )
