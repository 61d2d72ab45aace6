"""Infer the area of teachers missing from the roster, based on where and how others teach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.history.listings import listings
from marksdue.history.roster import deduplicate_roster
from marksdue.models.scores import record_accuracy
from marksdue.operators.filters import filter_in
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import join_lookup
from marksdue.operators.routing import Routes
from marksdue.runtime import materialize, resolve_output_dir
from marksdue.schemas import RAW_SESSION_KEY
from marksdue.sources.tables import read_area_routes, read_tables

# Column combinations used to match sessions, from most to least specific, and their weights.
FEATURE_WEIGHTS = {
    ("center_name", "channel"): 1.0,
    ("center_name",): 0.5,
    ("class_type", "channel"): 0.05,
    (): 0.01,
}
# Votes are integers, so a teacher's own votes can be subtracted without rounding error.
VOTES_PER_TEACHER = 1_000
# Smoothing down-weights features that only a few teachers have.
SMOOTHING_VOTES = 500


def get_known_areas(roster: DataFrame, routes: Routes) -> DataFrame:
    """Return each teacher's area from their latest roster month, if that area has a route."""
    by_teacher = deduplicate_roster(roster).groupBy(
        F.col("roster_name").alias("teacher")
    )
    areas = by_teacher.agg(F.max_by("teacher_area", "roster_month").alias("known_area"))
    return filter_in(areas, "known_area", routes.bucket_of)


def build_teacher_profiles(exports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the ``share`` of each teacher's sessions that have each feature (``clue``)."""
    raw_sessions = exports.select(*RAW_SESSION_KEY, "center_name", "channel").distinct()
    features = [
        F.struct(
            F.array(F.lit(str(index)), *columns).alias("clue"),
            F.lit(weight).alias("weight"),
        )
        for index, (columns, weight) in enumerate(FEATURE_WEIGHTS.items())
    ]
    group_cols = ["teacher", "center_name", "channel", "class_type"]
    counts = materialize(count_by(listings(raw_sessions, aliases), group_cols))
    totals = counts.groupBy("teacher").agg(F.sum("sessions").alias("all_sessions"))
    return (
        counts.select("teacher", "sessions", F.inline(F.array(features)))
        .groupBy("teacher", "clue", "weight")
        .agg(F.sum("sessions").alias("sessions"))
        .transform(join_lookup, totals, ["teacher"])
        .selectExpr("teacher", "clue", "weight", "sessions / all_sessions AS share")
    )


def predict_areas(profiles: DataFrame, known_areas: DataFrame) -> DataFrame:
    """Predict each teacher's most likely area by weighted voting over their features.

    A teacher with a known area votes for it on each of their features. Predictions are
    leave-one-out: a teacher's own votes are excluded. The model is a table rather than a weight
    matrix because the number of centers grows with the chain.
    """
    own_votes = F.nvl2(
        "known_area", F.ceil(F.col("share") * VOTES_PER_TEACHER), F.lit(0)
    )
    labelled = join_lookup(profiles, known_areas, ["teacher"])
    profiles = materialize(labelled.withColumn("own_votes", own_votes))
    votes = (
        profiles.filter("own_votes > 0")
        .groupBy("clue", F.col("known_area").alias("area"))
        .agg(F.sum("own_votes").alias("votes"))
        .withColumn("all_votes", F.sum("votes").over(Window.partitionBy("clue")))
    )
    support = F.expr(
        f"weight * share * others / (all_votes - own_votes + {SMOOTHING_VOTES})"
    )
    predictions = (
        join_lookup(profiles, votes, ["clue"], "inner")
        .withColumn("others", F.expr("votes - IF(area = known_area, own_votes, 0)"))
        .filter("others > 0")
        .groupBy("teacher", "area")
        .agg(F.sum(support.cast("decimal(28,20)")).alias("support"))
        .groupBy("teacher")
        .agg(
            F.max(F.struct("support", "area")).area.alias("predicted_area"),
            (F.max("support").cast("double") / F.sum("support").cast("double")).alias(
                "confidence"
            ),
        )
    )
    return (
        profiles.select("teacher", "known_area")
        .distinct()
        .join(predictions, "teacher", "left")
    )


@job
def infer_teacher_area(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict an area for every teacher and record the accuracy against known areas."""
    exports, aliases, roster = read_tables(
        spark, data_dir, "raw_export", "teacher_aliases", "roster"
    )
    known_areas = get_known_areas(roster, read_area_routes(spark, data_dir))
    predictions = materialize(
        predict_areas(build_teacher_profiles(exports, aliases), known_areas)
    )
    output_dir = resolve_output_dir(spark, out, "area-model")
    record_accuracy(predictions, "known_area", "predicted_area", output_dir)
    return predictions
