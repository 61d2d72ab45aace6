"""Teacher backlog analytics: recent summaries, rankings, outliers and reminder digests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.values import fill_default, sum_if
from marksdue.operators.crosstab import ROW_KEY
from marksdue.operators.grouping import (
    count_by,
    top_n_per_key,
    percentile,
    with_running_counts,
)
from marksdue.operators.joins import join_lookup, exclude_listed
from marksdue.plans.detail import read_detail
from marksdue.plans.summary import read_summary_counts
from marksdue.runtime import materialize, resolve_output_dir
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import read_table

AREA = ["snapshot_date", "teacher_area"]
TOP_TEACHERS = 10
IQR_MULTIPLIER = 1.5
DIGEST_LINES = 20


def build_recent_crosstab(monthly_counts: DataFrame) -> DataFrame:
    """Pivot the summary into fixed columns for teachers with sessions in the last three months."""
    months_back = F.expr(
        "12 * (year(snapshot_date) - year(month_end)) + month(snapshot_date) - month(month_end)"
    )
    crosstab = monthly_counts.groupBy(*ROW_KEY).agg(
        sum_if(months_back < 0, "sessions").alias("later"),
        sum_if(months_back == 0, "sessions").alias("this_month"),
        sum_if(months_back == 1, "sessions").alias("month_1"),
        sum_if(months_back == 2, "sessions").alias("month_2"),
        sum_if(months_back > 2, "sessions").alias("earlier"),
        F.sum("sessions").alias("total"),
    )
    return crosstab.filter("this_month + month_1 + month_2 > 0")


def rank_largest_backlogs(totals: DataFrame, max_rank: int = TOP_TEACHERS) -> DataFrame:
    """Rank summary rows by ``sessions`` within each area and keep ranks up to ``max_rank``.

    Ties share a rank. Ranks are computed from a histogram of backlog sizes, which avoids
    shuffling all of an area's teachers into a single task, even if they all tie.
    """
    totals = materialize(totals)
    area_window = Window.partitionBy(*AREA)
    higher_ranked_count = F.sum("teachers").over(
        area_window.orderBy(F.desc("sessions"))
    ) - F.col("teachers")
    area_sessions = F.sum(F.col("sessions") * F.col("teachers")).over(area_window)
    rank_lookup = (
        count_by(totals, [*AREA, "sessions"], "teachers")
        .withColumn("backlog_rank", higher_ranked_count + 1)
        .withColumn("area_share", F.col("sessions") / area_sessions)
        .filter(F.col("backlog_rank") <= max_rank)
    )
    return join_lookup(totals, rank_lookup, [*AREA, "sessions"], "inner").select(
        *ROW_KEY, "sessions", F.col("backlog_rank").cast("int"), "area_share"
    )


def find_backlog_outliers(totals: DataFrame) -> DataFrame:
    """Return summary rows whose ``sessions`` exceed their area's upper Tukey fence."""
    totals = materialize(totals)
    histogram = count_by(totals, [*AREA, "sessions"], "teachers")
    fences = (
        with_running_counts(histogram, AREA, "sessions", "teachers")
        .groupBy(*AREA)
        .agg(
            percentile("sessions", 25).alias("q1"),
            percentile("sessions", 75).alias("q3"),
        )
        .withColumn(
            "upper_fence", F.col("q3") + IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
        )
    )
    return join_lookup(totals, fences, AREA).filter("sessions > upper_fence")


def reminders(
    detail: DataFrame,
    excluded_teachers: DataFrame | None,
    max_lines: int = DIGEST_LINES,
) -> DataFrame:
    """Build a text digest of the oldest unmarked past classes for each snapshot and teacher."""
    keys = ["teacher", "snapshot_date"]
    digest_line = F.concat_ws(
        " ",
        "class_day",
        fill_default("start_time", "?"),
        fill_default("class_type", "?"),
    )
    digest_lines = materialize(
        detail.withColumn("class_day", F.to_date("class_ts"))
        .filter("class_day < snapshot_date")
        .select(*keys, "class_day", digest_line.alias("line"))
        .distinct()
    )
    digests = (
        top_n_per_key(digest_lines, keys, ["line"], max_lines)
        .groupBy(*keys)
        .agg(
            F.min("class_day").alias("oldest_day"),
            F.array_join(F.sort_array(F.collect_list("line")), "\n").alias("digest"),
        )
    )
    all_reminders = count_by(digest_lines, keys).join(digests, keys)
    omitted_count = F.greatest(F.col("sessions") - max_lines, F.lit(0))
    return exclude_listed(all_reminders, "teacher", excluded_teachers).select(
        "snapshot_date",
        "teacher",
        "sessions",
        "oldest_day",
        "digest",
        omitted_count.alias("not_shown"),
    )


@job
def backlog_recent_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compact summary of teachers with open sessions from the last three months."""
    return build_recent_crosstab(read_summary_counts(spark, data_dir))


@job
def top_backlog_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trailing-year backlogs for each area and run."""
    return rank_largest_backlogs(read_summary_counts(spark, data_dir, ROW_KEY))


@job
def backlog_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teachers whose backlog is unusually high for their area."""
    return find_backlog_outliers(read_summary_counts(spark, data_dir, ROW_KEY))


@job
def teacher_reminder_digest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return one reminder per teacher and run, partitioned by snapshot date."""
    reminders_df = reminders(
        read_detail(spark, data_dir), read_table(spark, data_dir, "excluded_teachers")
    )
    table = StoredTable(
        spark, resolve_output_dir(spark, out, "reminders"), split_by="snapshot_date"
    )
    table.replace(reminders_df.hint("rebalance", "snapshot_date"))
    return table.read()
