"""Logistic regression on named numeric columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 1e-3


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
) -> LogisticRegressionModel:
    """Fit a model for the boolean ``label_col``, with optional frequency weights in ``weight_col``.

    One all-zero example per class is added as a prior, so that single-class or empty input still
    gives probabilities strictly between 0 and 1.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(feature_cols)), F.col("id") == 1, F.lit(1.0)
    )
    weight = (
        (F.col(weight_col) if weight_col else F.lit(1)).cast("double").alias("weight")
    )
    examples = train_df.select(
        F.array(*feature_cols).alias("values"), label_col, weight
    ).union(prior)
    vectors = examples.select(
        array_to_vector(F.col("values")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
        "weight",
    )
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    if weight_col:
        # The penalty scales with each feature's variance, which Spark estimates higher for
        # weighted rows than for the equivalent duplicated rows.
        weight_sum, weight_sq_sum = examples.selectExpr(
            "sum(weight)", "sum(weight * weight)"
        ).first()
        penalty = (
            RIDGE_PENALTY * (weight_sum - weight_sq_sum / weight_sum) / (weight_sum - 1)
        )
        estimator.setWeightCol("weight").setRegParam(penalty)
    return estimator.fit(vectors)


def log_odds(model: LogisticRegressionModel, feature_cols: Sequence[str]) -> Column:
    """Return the log-odds as a column expression, so scoring stays in whole-stage codegen."""
    weights = zip(feature_cols, model.coefficients, strict=True)
    return sum(
        (F.col(name) * float(weight) for name, weight in weights), model.intercept
    )


def probability(model: LogisticRegressionModel, feature_cols: Sequence[str]) -> Column:
    """Return the predicted probability, the sigmoid of ``log_odds``."""
    return 1 / (1 + F.exp(-log_odds(model, feature_cols)))
