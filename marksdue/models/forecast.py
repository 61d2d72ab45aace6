"""Forecast each teacher's number of open sessions at the next export."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.values import fill_default
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.listings import read_history, explode_session_snapshots
from marksdue.models.scores import record_metrics
from marksdue.operators.filters import filter_equal
from marksdue.runtime import materialize, resolve_output_dir

STALE_DAYS = 14
FEATURES = ["now", "before", "usual", "stale", "upcoming", "usual_intake", "fleeting"]


def build_teacher_time_series(
    sessions: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Build one row per teacher and snapshot since their first, with the next snapshot's count.

    The ``FEATURES`` are log-transformed counts and use no data from later snapshots.
    """
    age = F.datediff("snapshot_date", "class_day")
    counts = F.struct(
        F.count("*").alias("listed"),
        F.count_if(age > STALE_DAYS).alias("stale"),
        F.count_if(age < 0).alias("upcoming"),
        F.count_if(age.between(0, 6)).alias("intake"),
    )
    by_date = F.map_from_entries(F.collect_list(F.struct("snapshot_date", "counts")))
    series = (
        explode_session_snapshots(sessions)
        .groupBy("teacher", "snapshot_date")
        .agg(counts.alias("counts"))
        .groupBy("teacher")
        .agg(by_date.alias("by_date"))
        .withColumn("snapshot_date", F.explode(calendar.array))
        .filter(F.col("snapshot_date") >= F.array_min(F.map_keys("by_date")))
    )

    def get_count(field: str, snapshot: Column | str = "snapshot_date") -> Column:
        return fill_default(F.try_element_at("by_date", snapshot)[field], 0)

    teacher_window = Window.partitionBy("teacher").orderBy("snapshot_date")
    log_backlog = F.log1p(get_count("listed"))
    # Some teachers are intermittently missing from the exports, along with their entire backlog.
    absence_rate = F.avg((get_count("listed") == 0).cast("int")).over(teacher_window)
    return series.select(
        "teacher",
        "snapshot_date",
        get_count("listed").alias("previous_sessions"),
        get_count("listed", calendar.after("snapshot_date")).alias("actual_sessions"),
        log_backlog.alias("now"),
        F.coalesce(F.lag(log_backlog).over(teacher_window), log_backlog).alias(
            "before"
        ),
        F.avg(log_backlog).over(teacher_window).alias("usual"),
        F.log1p(get_count("stale")).alias("stale"),
        F.log1p(get_count("upcoming")).alias("upcoming"),
        F.log1p(F.avg(get_count("intake")).over(teacher_window)).alias("usual_intake"),
        (log_backlog * absence_rate).alias("fleeting"),
    )


def forecast_backlog(
    sessions: DataFrame, calendar: SnapshotCalendar, out: str
) -> DataFrame:
    """Forecast the last snapshot from earlier ones; record the mean squared log error in ``out``.

    The regression predicts the change between consecutive exports, so without training data it
    falls back to the previous count. With fewer than three snapshots the result is empty.
    """
    output_cols = ["teacher", "previous_sessions", "actual_sessions"]
    series = build_teacher_time_series(sessions, calendar)
    if len(calendar.dates) < 3:
        return series.limit(0).selectExpr(*output_cols, "0D AS forecast")
    holdout_date = calendar.dates[-2]
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        materialize(series)
    )
    train_df = features_df.filter(F.col("snapshot_date") < holdout_date).selectExpr(
        "features", "log1p(actual_sessions) - now AS label"
    )
    test_df = filter_equal(features_df, "snapshot_date", holdout_date)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        test_df = (
            LinearRegression(regParam=1e-4, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    forecasts = test_df.selectExpr(
        *output_cols, "greatest(expm1(now + prediction), 0D) AS forecast"
    )
    metrics = forecasts.selectExpr(
        "count(*) AS teachers",
        "avg(pow(log1p(forecast) - log1p(actual_sessions), 2)) AS error",
        "avg(pow(log1p(previous_sessions) - log1p(actual_sessions), 2)) AS error_of_repeating",
    )
    record_metrics(sessions.sparkSession, out, **metrics.first().asDict())
    return forecasts


@job
def forecast_teacher_backlog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each teacher's forecast for the latest export, with the previous and actual counts."""
    return forecast_backlog(
        *read_history(spark, data_dir), resolve_output_dir(spark, out, "forecast")
    )
