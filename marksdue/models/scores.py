"""Record and read model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.sinks.manifests import ManifestLog

log = logging.getLogger(__name__)


def record_metrics(spark: SparkSession, out: str, **metrics) -> None:
    """Log the metrics and append them to the history of training runs in ``out``."""
    log.info("held-out scores in %s: %s", out, metrics)
    ManifestLog(spark, out).add(metrics)


def record_accuracy(
    df: DataFrame, label_col: str, prediction_col: str, out: str
) -> None:
    """Record the number of labelled rows and the prediction accuracy on them."""
    num_labelled, num_correct = df.agg(
        F.count(label_col), F.count_if(F.col(prediction_col) == F.col(label_col))
    ).first()
    accuracy = num_correct / num_labelled if num_labelled else None
    record_metrics(df.sparkSession, out, labelled=num_labelled, accuracy=accuracy)


def read_metrics(spark: SparkSession, out: str) -> dict | None:
    """Return the metrics of the latest completed training run in ``out``, if any."""
    return ManifestLog(spark, out).latest()
