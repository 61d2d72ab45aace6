"""Predict which open sessions will clear by the next export, so reminders can target the rest."""

from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.errors import NoInputError
from marksdue.functions.values import fill_default
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.listings import read_history, explode_session_snapshots
from marksdue.models.classifier import fit_classifier, probability
from marksdue.models.scores import read_metrics, record_metrics
from marksdue.operators.filters import filter_equal
from marksdue.operators.joins import join_lookup
from marksdue.runtime import (
    collect_small,
    run_concurrently,
    materialize,
    resolve_output_dir,
)
from marksdue.schemas import SESSION_KEY
from marksdue.sinks.manifests import new_version_id

# Sessions up to this many days old best reflect a teacher's habits; older ones rarely clear.
RECENT_DAYS = 28

FEATURES = {
    "log_age": "ln(1 + greatest(age, 0))",
    "upcoming": "CAST(age < 0 AS double)",
    "days_ahead": "ln(1 + greatest(-age, 0))",
    "stale": f"CAST(age > {RECENT_DAYS} AS double)",
    "teacher_odds": "ln((cleared_before + 1) / (kept_before + 1))",
    "teacher_fresh_odds": "ln((fresh_cleared_before + 1) / (fresh_kept_before + 1))",
    "habit_by_age": "teacher_fresh_odds * log_age",
    "log_teacher_backlog": "ln(backlog)",
}


def build_session_features(
    sessions: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Build features and the ``cleared`` label for each session and snapshot it appears in.

    To avoid leakage, the features use no data from later snapshots.
    """
    session_snapshots = explode_session_snapshots(sessions).withColumns(
        {
            "age": F.datediff("snapshot_date", "class_day"),
            "cleared": ~F.array_contains("seen", calendar.after("snapshot_date")),
        }
    )
    is_cleared = F.col("cleared")
    is_recent = F.col("age").between(0, RECENT_DAYS)
    outcomes = {
        "cleared_before": is_cleared,
        "kept_before": ~is_cleared,
        "fresh_cleared_before": is_recent & is_cleared,
        "fresh_kept_before": is_recent & ~is_cleared,
    }
    counts = [F.count_if(condition).alias(name) for name, condition in outcomes.items()]
    teacher_window = Window.partitionBy("teacher").orderBy("snapshot_date")
    preceding_window = teacher_window.rowsBetween(Window.unboundedPreceding, -1)
    teacher_stats = (
        session_snapshots.groupBy("teacher", "snapshot_date")
        .agg(F.count("*").alias("backlog"), *counts)
        .withColumns(
            {
                name: fill_default(F.sum(name).over(preceding_window), 0)
                for name in outcomes
            }
        )
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    return join_lookup(
        session_snapshots, teacher_stats, ["teacher", "snapshot_date"]
    ).selectExpr(*SESSION_KEY, "snapshot_date", "cleared", *feature_exprs)


def with_clearance_probability(
    features_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add ``p_cleared`` to the output of ``build_session_features``."""
    return features_df.withColumn("p_cleared", probability(model, list(FEATURES)))


def held_out_scores(scored: DataFrame) -> dict:
    """Compute ROC AUC, the Brier score, and the Brier score of the best constant baseline.

    The ROC curve is approximated from a 10,000-bin histogram of the predicted probabilities.
    """
    bins = scored.groupBy(F.floor(F.col("p_cleared") * 10_000)).agg(
        F.count_if("cleared"),
        F.count_if(~F.col("cleared")),
        F.sum((F.col("p_cleared") - F.col("cleared").cast("double")) ** 2),
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bin_positives, bin_negatives, bin_error in sorted(
        collect_small(bins, "probability steps")
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        squared_error = squared_error + bin_error
    total = positives + negatives
    return {
        "sessions": total,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "squared_error": squared_error / total if total else None,
        "constant_squared_error": positives * negatives / total**2 if total else None,
    }


def train_and_evaluate(
    sessions: DataFrame, calendar: SnapshotCalendar, out: str
) -> DataFrame:
    """Train and save the model, then evaluate it on the held-out second-to-last snapshot.

    With fewer than three snapshots there is no training data, so the result is empty.
    """
    if len(calendar.dates) < 3:
        return sessions.limit(0).selectExpr(
            *SESSION_KEY, "false AS cleared", "0D AS p_cleared"
        )
    spark = sessions.sparkSession
    holdout_date = calendar.dates[-2]
    labelled = materialize(
        build_session_features(sessions, calendar).filter("cleared IS NOT NULL")
    )
    model = fit_classifier(
        labelled.filter(F.col("snapshot_date") < holdout_date),
        list(FEATURES),
        "cleared",
    )
    scored = with_clearance_probability(
        filter_equal(labelled, "snapshot_date", holdout_date), model
    )
    model_name = f"model={new_version_id()}"
    tasks = [
        partial(held_out_scores, scored),
        partial(model.save, f"{out}/{model_name}"),
    ]
    metrics, _ = run_concurrently(spark, tasks)
    record_metrics(spark, out, model=model_name, held_out=holdout_date, **metrics)
    return scored.select(*SESSION_KEY, "cleared", "p_cleared")


def score_latest_snapshot(
    sessions: DataFrame, calendar: SnapshotCalendar, model_dir: str
) -> DataFrame:
    """Score the latest snapshot's sessions with the most recent model in ``model_dir``."""
    metrics = read_metrics(sessions.sparkSession, model_dir)
    if metrics is None:
        raise NoInputError(
            f"{model_dir} holds no model, and training one takes three snapshots"
        )
    model = LogisticRegressionModel.load(f"{model_dir}/{metrics['model']}")
    latest = build_session_features(sessions, calendar).filter(
        F.col("snapshot_date") == calendar.last
    )
    return with_clearance_probability(latest, model).select(*SESSION_KEY, "p_cleared")


@job
def predict_session_clearance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save the clearance model; return its held-out predictions with their labels."""
    sessions, calendar = read_history(spark, data_dir)
    return train_and_evaluate(
        sessions, calendar, resolve_output_dir(spark, out, "clearance-model")
    )


@job
def score_open_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict the probability that each session in the latest export clears by the next one.

    Uses the model saved in ``out``, training one first if none exists.
    """
    sessions, calendar = read_history(spark, data_dir)
    model_dir = resolve_output_dir(spark, out, "clearance-model")
    if read_metrics(spark, model_dir) is None:
        sessions = materialize(sessions)
        train_and_evaluate(sessions, calendar, model_dir)
    return score_latest_snapshot(sessions, calendar, model_dir)
