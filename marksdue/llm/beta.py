"""Beta distribution quantiles, computed by numerical integration with built-in Spark functions.

The density of the log-odds is unimodal and has no singularity for any shape parameters. It is
integrated over grid cells that are narrow at the mode and widen exponentially, so a fixed number of
cells handles both the posterior from a billion pages and the long tail of a weak prior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.functions.values import prevent_inlining

GRID_CELLS = 256
MIN_SHAPE = 1e-6


def with_quantile(
    df: DataFrame, alpha: Column, beta: Column, probability: float
) -> DataFrame:
    """Add the ``quantile`` of Beta(alpha, beta) at ``probability``, accurate to within 0.005."""
    alpha, beta = (F.greatest(shape, F.lit(MIN_SHAPE)) for shape in (alpha, beta))
    with_grid = df.select(
        F.struct("*").alias("row"), prevent_inlining(_build_grid(alpha, beta))
    )
    grid_df = with_grid.toDF("row", "grid").select("row", "grid.*")
    masses = F.transform(
        F.sequence(F.lit(1), F.lit(GRID_CELLS)), lambda cell: _cell_mass(cell - 0.5)
    )
    grid_df = grid_df.withColumn("masses", prevent_inlining(masses))
    cell_offset = _quantile_cell_offset(F.col("masses"), probability)
    return grid_df.select(
        "row.*", (1 / (1 + F.exp(-_log_odds(cell_offset)))).alias("quantile")
    )


def _build_grid(alpha: Column, beta: Column) -> Column:
    """Build a grid spanning ten standard deviations from the mode, plus a margin for each tail."""
    stddev = F.sqrt(1 / alpha + 1 / beta)
    width = F.least(stddev, F.lit(1.0))
    lower_extent, upper_extent = (
        F.asinh((10 * stddev + 20 / shape) / width) for shape in (alpha, beta)
    )
    fields = {
        "alpha": alpha,
        "beta": beta,
        "peak": F.log(alpha / beta),
        "height": _log_density(F.log(alpha / beta), alpha, beta),
        "width": width,
        "origin": -lower_extent,
        "step": (lower_extent + upper_extent) / GRID_CELLS,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _log_density(log_odds: Column, alpha: Column, beta: Column) -> Column:
    slope = F.when(log_odds < 0, alpha).otherwise(-beta)
    return slope * log_odds - (alpha + beta) * F.log1p(F.exp(-F.abs(log_odds)))


def _grid_coordinate(cell_offset: Column) -> Column:
    return F.col("origin") + cell_offset * F.col("step")


def _log_odds(cell_offset: Column) -> Column:
    return F.col("peak") + F.col("width") * F.sinh(_grid_coordinate(cell_offset))


def _cell_mass(cell_offset: Column) -> Column:
    log_density = _log_density(
        _log_odds(cell_offset), F.col("alpha"), F.col("beta")
    ) - F.col("height")
    return F.exp(log_density) * F.cosh(_grid_coordinate(cell_offset))


def _quantile_cell_offset(masses: Column, probability: float) -> Column:
    """Return the fractional cell offset where normalized cumulative mass equals ``probability``."""

    def accumulate(state: Column, mass: Column) -> Column:
        remaining = state["wanted"]
        fraction = (
            F.when(remaining >= mass, 1.0)
            .when(remaining > 0, remaining / mass)
            .otherwise(0.0)
        )
        return F.struct(
            (remaining - mass).alias("wanted"),
            (state["cells"] + fraction).alias("cells"),
        )

    total = F.aggregate(masses, F.lit(0.0), lambda acc, mass: acc + mass)
    initial_state = F.struct(
        (probability * total).alias("wanted"), F.lit(0.0).alias("cells")
    )
    return F.aggregate(masses, initial_state, accumulate, lambda state: state["cells"])
