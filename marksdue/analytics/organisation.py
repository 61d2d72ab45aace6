"""Backlog analytics by area and center: subtotals, aging, workload and trend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import age_days, date_array, month_key
from marksdue.functions.values import fill_default
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by
from marksdue.plans.detail import detail_rows, read_detail, read_inputs
from marksdue.runtime import materialize
from marksdue.sources.tables import Runs, periods, read_area_routes

LEVELS = ["bucket_name", "teacher_area", "teacher_center", "teacher"]
# Maps each age bucket to its inclusive upper bound in days.
AGE_BUCKETS = {"future": -1, "0-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}
MOVING_AVERAGE_WINDOW = 4


def compute_subtotals(routed_detail: DataFrame) -> DataFrame:
    """Compute subtotals and share of parent from snapshot (``depth`` 0) to teacher level (4)."""
    teacher_totals = routed_detail.groupBy("snapshot_date", *LEVELS).agg(
        F.count("*").alias("sessions"), F.min("class_ts").alias("oldest_class_ts")
    )
    grouping_sets = [
        ["snapshot_date", *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)
    ]
    subtotals = materialize(
        teacher_totals.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
            (len(LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("sessions").alias("sessions"),
            F.count_distinct("teacher").alias("teachers"),
            F.min("oldest_class_ts").alias("oldest_class_ts"),
        )
    )
    parent_totals = subtotals.filter(F.col("depth") < len(LEVELS)).select(
        "snapshot_date",
        (F.col("depth") + 1).alias("depth"),
        F.array(LEVELS).alias("parent"),
        F.col("sessions").alias("parent_sessions"),
    )
    parent_key = [
        F.when(F.col("depth") > depth, F.col(level))
        for depth, level in enumerate(LEVELS, 1)
    ]
    return (
        subtotals.withColumn("parent", F.array(parent_key))
        .join(parent_totals, ["snapshot_date", "depth", "parent"], "left")
        .selectExpr(
            "snapshot_date",
            "depth",
            *LEVELS,
            "sessions",
            "teachers",
            "oldest_class_ts",
            "sessions / parent_sessions AS parent_share",
        )
    )


def count_by_age_bucket(detail: DataFrame) -> DataFrame:
    """Count sessions per area and age bucket, including undated ones and any past the lookback."""
    age = age_days(F.col("class_ts"), F.col("snapshot_date"))
    age_bucket = F.when(age.isNull(), "unknown")
    for label, max_age in AGE_BUCKETS.items():
        age_bucket = age_bucket.when(age <= max_age, label)
    area_keys = ["snapshot_date", "teacher_area"]
    area_sessions = F.sum("sessions").over(Window.partitionBy(*area_keys))
    return (
        detail.groupBy(*area_keys, age_bucket.otherwise("over_365").alias("age_band"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("teacher").alias("teachers"),
        )
        .withColumn("area_share", F.col("sessions") / area_sessions)
    )


def workload(detail: DataFrame, roster: DataFrame, runs: Runs) -> DataFrame:
    """Compute open sessions per working day in the roster month, for each run and center."""
    staffing = (
        drop_null_keys(runs.select_months(roster), "roster_name", "teacher_center")
        .groupBy("roster_month", "teacher_center")
        .agg(
            F.count_distinct("roster_name").alias("teachers"),
            F.sum("teacher_working_days").alias("working_days"),
        )
    )
    center_keys = ["snapshot_date", "teacher_center"]
    backlog = (
        detail.filter(month_key("class_ts") == F.col("roster_month"))
        .groupBy(*center_keys)
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("teacher").alias("teachers_behind"),
        )
    )
    sessions_per_day = F.when(
        F.col("working_days") > 0, F.col("sessions") / F.col("working_days")
    )
    return (
        staffing.join(runs.table(detail.sparkSession), "roster_month")
        .join(backlog, center_keys, "left")
        .fillna(0)
        .withColumn("sessions_per_day", sessions_per_day)
        .drop("roster_month")
    )


def compute_center_trend(detail: DataFrame) -> DataFrame:
    """Compute each center's zero-filled backlog per snapshot, with growth and moving average."""
    counts = materialize(count_by(detail, ["snapshot_date", "teacher_center"]))
    sessions_by_date = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "sessions"))
    )
    dense_counts = (
        drop_null_keys(counts, "teacher_center")
        .groupBy("teacher_center")
        .agg(sessions_by_date.alias("by_date"))
        .withColumn("snapshot_date", F.explode(date_array(periods(counts))))
        .withColumn(
            "sessions", fill_default(F.try_element_at("by_date", "snapshot_date"), 0)
        )
    )
    sessions = F.col("sessions")
    center_window = Window.partitionBy("teacher_center").orderBy("snapshot_date")
    rolling_window = center_window.rowsBetween(1 - MOVING_AVERAGE_WINDOW, 0)
    previous_max = F.max(sessions).over(
        center_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return dense_counts.select(
        "snapshot_date",
        "teacher_center",
        sessions,
        (sessions - F.lag(sessions).over(center_window)).alias("growth"),
        F.avg(sessions).over(rolling_window).alias("moving_average"),
        fill_default(sessions > previous_max, False).alias("new_high"),
    )


@job
def backlog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's grand total and subtotals by bucket, area, center and teacher."""
    routes = read_area_routes(spark, data_dir)
    return compute_subtotals(routes.route(read_detail(spark, data_dir), "teacher_area"))


@job
def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each area's backlog by how long the sessions have been open."""
    return count_by_age_bucket(read_detail(spark, data_dir))


@job
def backlog_per_working_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open sessions per working day, so centers of different sizes are comparable."""
    exports, rules = read_inputs(spark, data_dir)
    return workload(detail_rows(exports, rules), rules.roster, rules.runs)


@job
def backlog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each center's backlog across snapshots."""
    return compute_center_trend(read_detail(spark, data_dir))
