"""Show how the reports interpret each distinct teacher name and date string in the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import (
    age_days,
    format_day,
    format_month,
    month_end,
    is_within_lookback,
)
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import with_clean_names
from marksdue.plans.detail import with_class_ts
from marksdue.sources.tables import read_table, read_tables


def spellings(exports: DataFrame) -> DataFrame:
    """Return each distinct raw teacher name with its row count as ``export_rows``."""
    return count_by(drop_null_keys(exports, "teacher"), ["teacher"], "export_rows")


def build_date_fields(exports: DataFrame) -> DataFrame:
    """Return each snapshot's distinct date strings with their derived columns."""
    date_counts = count_by(
        drop_null_keys(exports, "class_date"),
        ["snapshot_date", "class_date"],
        "export_rows",
    )
    class_ts = F.col("class_ts")
    snapshot_date = F.col("snapshot_date")
    return with_class_ts(date_counts).withColumns(
        {
            "day_label": format_day(class_ts),
            "month_label": format_month(class_ts),
            "month_end": month_end(class_ts),
            "age_days": age_days(class_ts, snapshot_date),
            "in_lookback": is_within_lookback(class_ts, snapshot_date),
        }
    )


@job
def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw teacher name to its canonical name."""
    exports, aliases = read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    return with_clean_names(spellings(exports), aliases).select(
        "raw_teacher", "tidy_name", "teacher", "aliased", "export_rows"
    )


@job
def class_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date string with its labels and age, which are null if it cannot be parsed."""
    return build_date_fields(read_table(spark, data_dir, "raw_export"))
