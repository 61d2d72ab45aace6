"""Report audits: row counts per pipeline stage, rule usage and reconciliation between reports."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import is_within_lookback
from marksdue.operators.columns import union_by_name
from marksdue.operators.joins import (
    flag_listed,
    with_clean_names,
    with_normalized_names,
)
from marksdue.plans.branch import count_sessions_by_raw_teacher
from marksdue.plans.detail import (
    CleaningRules,
    detail_rows,
    flag_excluded,
    enrich_sessions,
    raw_sessions,
    read_inputs,
)
from marksdue.runtime import materialize
from marksdue.schemas import STAFF_APPOINTMENT
from marksdue.sources.tables import read_table


def compute_row_funnel(
    exports: DataFrame, rules: CleaningRules, excluded_teachers: DataFrame
) -> DataFrame:
    """Count each run's remaining rows after every stage from the export to the summary."""
    sessions = materialize(raw_sessions(rules.runs.select(exports)).drop("src_order"))
    not_staff = ~F.col("class_type").eqNullSafe(STAFF_APPOINTMENT)
    pre_join_counts = sessions.groupBy("snapshot_date").agg(
        F.sum("export_rows").alias("export_rows"),
        F.count("*").alias("distinct_sessions"),
        F.count_if(not_staff).alias("without_staff"),
        F.count_if(not_staff & F.col("teacher").isNotNull()).alias("with_teacher"),
    )
    stage_filters = {
        "joined_rows": F.lit(True),
        "detail_rows": ~F.col("excluded"),
        "not_resigned": ~F.col("resigned"),
        "in_lookback": is_within_lookback(F.col("class_ts"), F.col("snapshot_date")),
        "summary_sessions": F.col("teacher_area").isNotNull(),
    }
    enriched = flag_excluded(enrich_sessions(sessions, rules), rules)
    flagged = flag_listed(enriched, "teacher", excluded_teachers, "resigned")
    cumulative_filters = zip(stage_filters, accumulate(stage_filters.values(), and_))
    post_join_counts = flagged.groupBy("snapshot_date").agg(
        *[F.count_if(condition).alias(stage) for stage, condition in cumulative_filters]
    )
    return (
        rules.runs.table(exports.sparkSession)
        .select("snapshot_date")
        .join(pre_join_counts, "snapshot_date", "left")
        .join(post_join_counts, "snapshot_date", "left")
        .fillna(0)
    )


def audit_rule_usage(
    exports: DataFrame, rules: CleaningRules, excluded_teachers: DataFrame
) -> DataFrame:
    """Return the matched row count and last match date for each alias and exclusion entry."""
    group_keys = ["list_name", "entry"]
    entries = union_by_name(
        rules.aliases.selectExpr("'alias' AS list_name", "alias_name AS entry"),
        excluded_teachers.selectExpr("'teacher' AS list_name", "teacher AS entry"),
        rules.excluded_sessions.selectExpr(
            "'session' AS list_name", "session_id AS entry"
        ),
    )
    raw_name_counts = exports.groupBy("teacher").agg(
        F.count("*").alias("hits"), F.max("snapshot_date").alias("snapshot_date")
    )
    alias_hits = with_normalized_names(raw_name_counts).selectExpr(
        "'alias' AS list_name", "tidy_name AS entry", "hits", "snapshot_date"
    )
    # Attribute each row to the session entry that excludes it, or otherwise to its teacher.
    detail_hits = flag_excluded(
        enrich_sessions(raw_sessions(exports), rules), rules
    ).selectExpr(
        "IF(excluded, 'session', 'teacher') AS list_name",
        "IF(excluded, session_id, teacher) AS entry",
        "1L AS hits",
        "snapshot_date",
    )
    return (
        union_by_name(entries, alias_hits, detail_hits)
        .groupBy(*group_keys)
        .agg(
            F.count_if(F.col("hits").isNull()).alias("times_listed"),
            F.sum("hits").alias("hits"),
            F.max("snapshot_date").alias("last_hit"),
        )
        .filter("times_listed > 0")
        .fillna(0)
    )


def reconcile(
    exports: DataFrame, rules: CleaningRules, branch_roster: DataFrame
) -> DataFrame:
    """Compare area and branch report row counts per run and cleaned teacher name."""
    area_rows = detail_rows(exports, rules).selectExpr(
        "snapshot_date", "teacher", "1L AS area_rows"
    )
    raw_counts = count_sessions_by_raw_teacher(
        rules.runs.select(exports), branch_roster
    ).selectExpr("snapshot_date", "raw_teacher AS teacher", "sessions AS branch_rows")
    branch_counts = with_clean_names(raw_counts, rules.aliases).select(
        *raw_counts.columns
    )
    return (
        union_by_name(area_rows, branch_counts)
        .groupBy("snapshot_date", "teacher")
        .agg(
            F.sum("area_rows").alias("area_rows"),
            F.sum("branch_rows").alias("branch_rows"),
        )
        .fillna(0)
        .withColumn("difference", F.col("branch_rows") - F.col("area_rows"))
    )


@job
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each run's row count changes at every stage from export to summary."""
    exports, rules = read_inputs(spark, data_dir)
    return compute_row_funnel(
        exports, rules, read_table(spark, data_dir, "excluded_teachers")
    )


@job
def rule_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each alias and exclusion; entries with none are stale or mistyped."""
    exports, rules = read_inputs(spark, data_dir)
    return audit_rule_usage(
        exports, rules, read_table(spark, data_dir, "excluded_teachers")
    )


@job
def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the area and branch reports by teacher, as they define a session differently."""
    exports, rules = read_inputs(spark, data_dir)
    return reconcile(exports, rules, read_table(spark, data_dir, "branch_roster"))
