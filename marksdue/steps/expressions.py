"""Steps that apply each name and date rule in isolation to the distinct values in the exports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions import sessions, text, values
from marksdue.operators import joins
from marksdue.plans.branch import DEFAULT_BRANCH
from marksdue.plans.detail import raw_sessions, with_class_ts
from marksdue.plans.fields import class_date_fields, spellings
from marksdue.sources.tables import read_exports, read_tables


@job
def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw teacher name to title case."""
    return _apply_name_rule(spark, data_dir, text.title_case)


@job
def strip_parenthetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove parenthesized tags from each raw teacher name."""
    return _apply_name_rule(spark, data_dir, text.strip_parenthetical)


@job
def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in each raw teacher name to single spaces."""
    return _apply_name_rule(spark, data_dir, text.collapse_whitespace)


@job
def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each raw teacher name."""
    return _apply_name_rule(spark, data_dir, text.strip_whitespace)


@job
def replace_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each normalized name against the alias table."""
    exports, aliases = read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    normalized = (
        joins.with_normalized_names(spellings(exports)).select("tidy_name").distinct()
    )
    return joins.replace_aliases(normalized, "tidy_name", aliases)


@job
def canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's canonical teacher name, keyed by its first source row."""
    return _read_sessions_with_clean_names(spark, data_dir).select(
        "src_order", "raw_teacher", "teacher"
    )


@job
def session_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's exclusion ID by first source row, or null if it cannot be excluded."""
    identifier = sessions.session_identifier("class_ts").alias("session_id")
    return with_class_ts(_read_sessions_with_clean_names(spark, data_dir)).select(
        "src_order", identifier
    )


@job
def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw teacher name's branch before and after filling in the default."""
    exports, branch_roster = read_tables(spark, data_dir, "raw_export", "branch_roster")
    joined = joins.join_normalized_key(spellings(exports), branch_roster, "teacher")
    reported_branch = values.fill_default("branch", DEFAULT_BRANCH).alias(
        "reported_branch"
    )
    return joined.select("teacher", "export_rows", "branch", reported_branch)


@job
def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date string as a timestamp, returning null if it is invalid."""
    return _read_date_field(spark, data_dir, "class_ts")


@job
def format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each date string as the day label used in session IDs."""
    return _read_date_field(spark, data_dir, "day_label")


@job
def format_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each date string as the month label used for summary columns."""
    return _read_date_field(spark, data_dir, "month_label")


@job
def month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end date used as the monthly grouping key for each date string."""
    return _read_date_field(spark, data_dir, "month_end")


@job
def age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each class date in whole days at the time of export."""
    return _read_date_field(spark, data_dir, "age_days")


def _apply_name_rule(
    spark: SparkSession, data_dir: str, rule: Callable[[Column], Column]
) -> DataFrame:
    return spellings(read_exports(spark, data_dir)).withColumn(
        "rewritten", rule(F.col("teacher"))
    )


def _read_sessions_with_clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    exports, aliases = read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    return joins.with_clean_names(raw_sessions(exports), aliases)


def _read_date_field(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return class_date_fields(spark, data_dir).select(
        "snapshot_date", "class_date", column
    )
