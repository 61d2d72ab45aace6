"""Streaming jobs that emit one-time alerts for new sessions, unmapped teachers and escalations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.sessions import session_identifier
from marksdue.functions.values import lookup
from marksdue.history.listings import distinct_listings
from marksdue.operators.joins import join_roster, with_clean_names
from marksdue.plans.detail import filter_taught_sessions
from marksdue.schemas import RAW_SESSION_KEY, SESSION_KEY
from marksdue.sources.streams import Arrivals, stream_table
from marksdue.sources.tables import Runs, read_table, read_tables
from marksdue.streaming.job import StreamJob

# Escalation level by the number of snapshots that list a session after its class date.
ESCALATION_LEVELS = {2: "remind", 4: "warn", 8: "escalate"}


def emit_new_sessions(
    stream: StreamJob, exports: Arrivals, aliases: DataFrame
) -> DataFrame:
    """Append each tracked session when first seen and return all sessions emitted so far."""
    get_sessions = partial(distinct_listings, aliases=aliases)
    new_sessions = stream.condense(
        exports, RAW_SESSION_KEY, get_sessions
    ).dropDuplicates()
    return stream.append(
        new_sessions.withColumn("session_id", session_identifier("class_day"))
    )


def alert_unmapped_teachers(
    stream: StreamJob,
    exports: Arrivals,
    aliases: DataFrame,
    roster: DataFrame,
    runs: Runs,
) -> DataFrame:
    """Append one alert per roster month and teacher without an area; return all alerts so far."""

    def build_alerts(batch: DataFrame) -> DataFrame:
        raw_names = (
            filter_taught_sessions(runs.select(batch))
            .select("snapshot_date", "teacher")
            .distinct()
        )
        teachers = runs.with_roster_month(with_clean_names(raw_names, aliases))
        reason = F.when(F.col("listed"), "blank_area").otherwise("not_listed")
        return (
            join_roster(teachers, runs.select_months(roster))
            .filter(F.col("teacher_area").isNull())
            .select("roster_month", "teacher", reason.alias("reason"))
            .distinct()
        )

    alerts = stream.condense(
        exports, ["snapshot_date", "teacher", "class_type"], build_alerts
    )
    return stream.append(alerts.dropDuplicates())


def escalate(stream: StreamJob, exports: Arrivals, aliases: DataFrame) -> DataFrame:
    """Append a row when a session reaches one of ``ESCALATION_LEVELS``; return all rows so far."""

    def get_overdue_listings(batch: DataFrame) -> DataFrame:
        return distinct_listings(batch, aliases, "snapshot_date").filter(
            "snapshot_date > class_day"
        )

    # In a streaming query this is the micro-batch timestamp, which is stable on replay. Session
    # state stores it once per snapshot to distinguish this batch's snapshots from earlier ones.
    batch_ts = F.current_timestamp()
    previous_count = F.size(F.array_remove("arrivals", batch_ts))
    escalations = (
        stream.condense(
            exports, ["snapshot_date", *RAW_SESSION_KEY], get_overdue_listings
        )
        .dropDuplicates()
        .withColumn("arrival", batch_ts)
        .groupBy(*SESSION_KEY)
        .agg(F.collect_list("arrival").alias("arrivals"))
        .withColumn("threshold", F.explode(F.lit(list(ESCALATION_LEVELS))))
        .filter(F.col("threshold").between(previous_count + 1, F.size("arrivals")))
        .select(
            *SESSION_KEY,
            "threshold",
            lookup("threshold", ESCALATION_LEVELS).alias("escalation"),
        )
    )
    return stream.append_batches(escalations)


@job
def stream_new_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None, every: int | None = None
) -> DataFrame:
    """Emit each open session once, deduplicating across exports."""
    return emit_new_sessions(
        StreamJob(spark, out, "new-sessions", every),
        stream_table(spark, data_dir, "raw_export"),
        read_table(spark, data_dir, "teacher_aliases"),
    )


@job
def stream_unmapped_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, every: int | None = None
) -> DataFrame:
    """Alert on teachers without an area as soon as they appear, before they block a report."""
    return alert_unmapped_teachers(
        StreamJob(spark, out, "unmapped-alerts", every),
        stream_table(spark, data_dir, "raw_export"),
        *read_tables(spark, data_dir, "teacher_aliases", "roster"),
        Runs.read(spark, data_dir),
    )


@job
def stream_escalations(
    spark: SparkSession, data_dir: str, out: str | None = None, every: int | None = None
) -> DataFrame:
    """Escalate an overdue session as the number of exports listing it reaches each threshold."""
    return escalate(
        StreamJob(spark, out, "escalations", every),
        stream_table(spark, data_dir, "raw_export"),
        read_table(spark, data_dir, "teacher_aliases"),
    )
