"""Steps that deduplicate, count, pivot, sort and number rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import format_month
from marksdue.operators import grouping, ordering
from marksdue.operators.crosstab import ROW_KEY, Crosstab
from marksdue.plans import branch, detail, summary
from marksdue.schemas import RAW_SESSION_KEY
from marksdue.sources.tables import read_branch_routes, read_exports, read_tables
from marksdue.steps.matching import join_normalized_key, route_by_area


@job
def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot on the raw session key, keeping the first student row."""
    key = ["snapshot_date", *RAW_SESSION_KEY]
    return grouping.top_n_per_key(read_exports(spark, data_dir), key, ["src_order"])


@job
def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct sessions using the branch report's deduplication key."""
    return branch.get_distinct_feed_sessions(read_exports(spark, data_dir))


@job
def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teachers across all area reports."""
    return grouping.distinct_values(detail.read_detail(spark, data_dir), "teacher")


@job
def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary counts before pivoting."""
    return summary.read_summary_counts(spark, data_dir)


@job
def pivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the summaries of all runs into one crosstab with a column per month, newest first."""
    return Crosstab(count_by_month(spark, data_dir)).stacked()


@job
def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per snapshot and branch label."""
    return branch.count_sessions_by_branch(
        *read_tables(spark, data_dir, "raw_export", "branch_roster")
    )


@job
def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows per run and bucket (null if unrouted), and add each run's total."""
    counts = grouping.count_by(
        route_by_area(spark, data_dir), ["snapshot_date", "bucket_name"]
    )
    return counts.withColumn(
        "total", F.sum("sessions").over(Window.partitionBy("snapshot_date"))
    )


@job
def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch report rows in published order, with a 1-based ``position``."""
    df = join_normalized_key(spark, data_dir)
    sort_keys = ["snapshot_date", *branch.BRANCH_ORDER]
    return ordering.number_rows(df, sort_keys, "position", start=1, per=None)


@job
def sort_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the month columns of each run's summary by descending date rather than by label."""
    months = count_by_month(spark, data_dir).select("snapshot_date", "month_end")
    month_window = Window.partitionBy("snapshot_date").orderBy(F.desc("month_end"))
    return months.distinct().withColumns(
        {
            "month_label": format_month("month_end"),
            "month_no": F.row_number().over(month_window),
        }
    )


@job
def sort_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's summary rows with their totals, numbered by area and teacher."""
    row_totals = summary.read_summary_counts(spark, data_dir, ROW_KEY)
    return ordering.number_rows(
        row_totals, ["teacher_area", "teacher"], "line_no", start=1
    )


@job
def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source rows to area report row numbers, before exclusions leave gaps."""
    exports, rules = detail.read_inputs(spark, data_dir)
    enriched = detail.enrich_sessions(detail.raw_sessions(exports), rules)
    keys = enriched.select("snapshot_date", *detail.DETAIL_ORDER)
    return ordering.number_rows(keys, detail.DETAIL_ORDER, "row_no")


@job
def number_rows_across_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch report's row index, which does not reset between buckets."""
    exports, branch_roster = read_tables(spark, data_dir, "raw_export", "branch_roster")
    df = branch.build_branch_detail(
        exports, branch_roster, read_branch_routes(spark, data_dir)
    )
    return df.select("snapshot_date", "bucket_name", "row_index", "teacher")
