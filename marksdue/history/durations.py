"""Survival and turnaround statistics on how long sessions stay open."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.values import sum_if
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.ledger import build_ledger_rows
from marksdue.history.listings import read_history
from marksdue.operators.grouping import count_by, percentile, with_running_counts

PROMPT_CLEARANCE_DAYS = 14


def compute_survival_curves(ledger: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Compute a Kaplan-Meier curve per class type: the share still open after ``days_open``.

    Sessions in the first snapshot are excluded because their true first-seen date is unknown.
    Sessions still open in the last snapshot are right-censored at that date.
    """
    is_cleared = F.col("cleared_on").isNotNull()
    days_open = F.datediff(F.coalesce("cleared_on", calendar.last), "first_seen")
    outcomes = (
        ledger.filter(F.col("first_seen") > calendar.first)
        .groupBy("class_type", days_open.alias("days_open"))
        .agg(
            F.count_if(is_cleared).alias("cleared"),
            F.count_if(~is_cleared).alias("censored"),
        )
    )
    asc_window = Window.partitionBy("class_type").orderBy("days_open")
    desc_window = Window.partitionBy("class_type").orderBy(F.desc("days_open"))
    return (
        outcomes.withColumn(
            "at_risk", F.expr("sum(cleared + censored)").over(desc_window)
        )
        .withColumn(
            "still_open", F.product(F.expr("1 - cleared / at_risk")).over(asc_window)
        )
        .select(
            "class_type", "days_open", "at_risk", "cleared", "censored", "still_open"
        )
    )


def compute_turnaround_percentiles(ledger: DataFrame) -> DataFrame:
    """Compute exact per-teacher percentiles of the days from class to clearance."""
    days_to_clear = F.datediff("cleared_on", "class_day")
    clamped_days = F.when(days_to_clear < 0, 0).otherwise(days_to_clear)
    histogram = count_by(ledger, ["teacher", clamped_days.alias("days")])
    cleared_count = sum_if(F.col("days").isNotNull(), "sessions")
    prompt_count = sum_if(F.col("days") <= PROMPT_CLEARANCE_DAYS, "sessions")
    return (
        with_running_counts(histogram, ["teacher"], "days", "sessions")
        .groupBy("teacher")
        .agg(
            F.sum("sessions").alias("sessions"),
            cleared_count.alias("cleared"),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
            F.try_divide(prompt_count, cleared_count).alias(
                f"share_within_{PROMPT_CLEARANCE_DAYS}"
            ),
        )
    )


@job
def clearance_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of new sessions still open, by class type and days elapsed."""
    sessions, calendar = read_history(spark, data_dir)
    return compute_survival_curves(build_ledger_rows(sessions, calendar), calendar)


@job
def teacher_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each teacher takes to clear a session."""
    return compute_turnaround_percentiles(
        build_ledger_rows(*read_history(spark, data_dir))
    )
