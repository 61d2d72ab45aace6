from itertools import product

import numpy as np
import pytest

from marksdue.llm.beta import with_quantile
from marksdue.runtime import create_small_df
from tests.support import collect_tuples

SHAPES = [0.001, 0.2, 1.0, 2.5, 30.0, 1e4, 1e10]


def compute_quantiles(spark, shapes, probability):
    df = create_small_df(spark, shapes, "peak double, row double")
    return collect_tuples(with_quantile(df, df["peak"], df["row"], probability))


@pytest.mark.parametrize("share", [0.05, 0.9])
def test_quantiles_match_monte_carlo_estimates(spark, share):
    rng = np.random.default_rng(0)
    for alpha, beta, quantile in compute_quantiles(
        spark, product(SHAPES, SHAPES), share
    ):
        expected = np.quantile(rng.beta(alpha, beta, 500_000), share)
        assert quantile == pytest.approx(expected, abs=0.005)


def test_quantiles_match_closed_form_and_zero_shape_limits(spark):
    for alpha, _, quantile in compute_quantiles(spark, product(SHAPES, [1.0]), 0.05):
        assert quantile == pytest.approx(0.05 ** (1 / alpha), abs=0.001)
    limits = sorted(
        row[2] for row in compute_quantiles(spark, [(0.0, 5.0), (5.0, 0.0)], 0.05)
    )
    assert limits == pytest.approx([0, 1])
