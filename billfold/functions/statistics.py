"""Robust, deterministic aggregates with bounded memory use for groups of any size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log10, percentile, rint


def grid_quantiles(
    value: Column, probabilities: float | list[float], step: float
) -> Column:
    """Compute quantiles after rounding values to an unbounded grid.

    Grid spacing is `step` between -10 and 10 and grows tenfold with each further order of magnitude.
    Spark's exact percentile keeps a count per distinct value, so the grid bounds memory use and lets each
    task pre-aggregate. Unlike a sketch, the result does not depend on row order.
    """
    spacing = step * F.pow(10, floor(log10(greatest(F.abs(value), lit(1.0)))))
    return percentile(rint(value / spacing) * spacing, probabilities)
