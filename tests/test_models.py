"""Test model quality on held-out data and check for data leakage."""

import math
from collections import Counter

import numpy as np
import pytest

from marksdue.errors import NoInputError
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.listings import build_tracked_sessions
from marksdue.models.areas import infer_teacher_area
from marksdue.models.clearance import predict_session_clearance, score_open_sessions
from marksdue.models.forecast import forecast_backlog, forecast_teacher_backlog
from marksdue.models.scores import read_metrics
from marksdue.models.segments import (
    FEATURES,
    segment_teachers,
    teacher_backlog_segments,
)
from marksdue.operators.filters import filter_in
from marksdue.runtime import create_small_df
from marksdue.schemas import SESSION_KEY
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import periods, read_tables
from marksdue.specs import build_spec_sql
from tests.samples import MONTH, TODAY, numbered, row
from tests.support import read_files, run_sql, read_table_rows, collect_tuples


def test_clearance_model_beats_constant_baseline(spark, large, out):
    scored = predict_session_clearance(spark, large, out).toArrow().to_pandas()
    num_cleared = scored.cleared.sum()
    num_open = (~scored.cleared).sum()
    rank_sum = scored.p_cleared.rank()[scored.cleared].sum()
    auc = (rank_sum - num_cleared * (num_cleared + 1) / 2) / (num_cleared * num_open)
    brier_score = ((scored.p_cleared - scored.cleared) ** 2).mean()
    assert scored.p_cleared.between(0, 1).all()
    assert auc > 0.75
    assert brier_score < 0.9 * scored.cleared.var(ddof=0)
    assert read_metrics(spark, out)["auc"] == pytest.approx(auc, abs=1e-3)
    assert read_metrics(spark, out)["squared_error"] == pytest.approx(brier_score)


def test_saved_model_scores_unseen_exports(spark, small, tables, out):
    with pytest.raises(NoInputError, match="no model"):
        score_open_sessions(spark, tables(), out)
    scored = score_open_sessions(spark, small, out)
    ledger = run_sql(small, build_spec_sql("session_ledger_merge"))
    assert (
        scored.where("p_cleared BETWEEN 0 AND 1").count()
        == ledger["cleared_on"].null_count
    )
    model_files = read_files(out)
    assert score_open_sessions(spark, tables(), out).count() == 6
    assert read_files(out) == model_files


def test_forecast_explains_most_variance_and_records_metrics(spark, large, out):
    forecasts = forecast_teacher_backlog(spark, large, out).toArrow().to_pandas()
    log_counts = np.log1p(forecasts.set_index("teacher", verify_integrity=True))
    msle = ((log_counts.forecast - log_counts.actual_sessions) ** 2).mean()
    baseline_msle = (
        (log_counts.previous_sessions - log_counts.actual_sessions) ** 2
    ).mean()
    assert (forecasts.forecast >= 0).all()
    assert msle < 0.3 * log_counts.actual_sessions.var()
    assert read_metrics(spark, out) == pytest.approx(
        {
            "teachers": len(log_counts),
            "error": msle,
            "error_of_repeating": baseline_msle,
        }
    )


def test_forecast_beats_naive_baseline_across_exports(spark, medium, out):
    """Compare total error, since repeating the last count does slightly better in a quiet week."""
    exports, aliases = read_tables(spark, medium, "raw_export", "teacher_aliases")
    snapshot_dates = periods(exports)
    metric_totals = Counter()
    for cutoff in range(len(snapshot_dates) - 5, len(snapshot_dates) + 1):
        calendar = SnapshotCalendar(snapshot_dates[:cutoff])
        history_df = filter_in(exports, "snapshot_date", calendar.dates)
        forecast_backlog(
            build_tracked_sessions(history_df, aliases, calendar), calendar, out
        )
        metric_totals.update(read_metrics(spark, out))
    assert metric_totals["error"] < 0.8 * metric_totals["error_of_repeating"]


@pytest.mark.parametrize(
    "job, key, prediction",
    [
        (predict_session_clearance, SESSION_KEY, "p_cleared"),
        (forecast_teacher_backlog, ["teacher"], "forecast"),
    ],
)
def test_latest_export_does_not_leak_into_predictions(
    spark, small, tables, job, key, prediction
):
    exports = read_table_rows(small, "raw_export")
    history = [record for record in exports if record["snapshot_date"] < TODAY]
    new_holdout = row(
        "Somebody New", snapshot_date=TODAY.replace(month=6), src_order=-1
    )
    original, altered = (
        {
            rec[:-1]: rec[-1]
            for rec in collect_tuples(job(spark, data_dir), *key, prediction)
        }
        for data_dir in (
            tables(raw_export=exports),
            tables(raw_export=[*history, new_holdout]),
        )
    )
    assert original and altered == pytest.approx(original, abs=1e-9)


def test_area_inference_beats_majority_class_baseline(spark, large, out):
    teachers = infer_teacher_area(spark, large, out).toArrow().to_pandas()
    labelled = teachers.dropna(subset="known_area")
    accuracy = (labelled.predicted_area == labelled.known_area).mean()
    assert accuracy > labelled.known_area.value_counts(normalize=True).max() + 0.3
    assert teachers.predicted_area.isin(labelled.known_area).all()
    assert teachers.confidence.between(0, 1).all()
    assert read_metrics(spark, out) == {"labelled": len(labelled), "accuracy": accuracy}


def test_area_inference_excludes_teachers_own_label(spark, tables):
    exports = numbered(row("Ada"), row("Bo"), row("Cy", center_name="South"))

    def predictions(**areas):
        roster = [(MONTH, name, None, None, area) for name, area in areas.items()]
        result_df = infer_teacher_area(spark, tables(raw_export=exports, roster=roster))
        return dict(collect_tuples(result_df, "teacher", "predicted_area"))

    assert predictions(Ada="SBY") == {"Ada": None, "Bo": "SBY", "Cy": "SBY"}
    assert predictions(Ada="SBY", Cy="BDG") == {"Ada": "BDG", "Bo": "SBY", "Cy": "SBY"}


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, medium, out):
    teachers = teacher_backlog_segments(spark, medium, out).toArrow().to_pandas()
    features = teachers[FEATURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(teachers.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[teachers.index, teachers.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.5 * scaled.size
    segment_sizes = dict(
        collect_tuples(StoredTable(spark, out).read(), "segment", "teachers")
    )
    assert segment_sizes == Counter(teachers.segment)


@pytest.mark.parametrize("distinct", [1, 4, 5])
def test_few_distinct_feature_vectors_fill_as_many_segments_as_possible(
    spark, distinct
):
    rows = [
        (math.log(size), 0.1, 1.0) for size in [1] * 200 + [*range(1, distinct + 1)]
    ]
    features_df = create_small_df(
        spark, rows, ", ".join(f"{name} double" for name in FEATURES)
    )
    assignments = set(
        collect_tuples(segment_teachers(features_df), "log_sessions", "segment")
    )
    assert len(assignments) == distinct
    assert len({segment for _, segment in assignments}) == min(distinct, 4)
