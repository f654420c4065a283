"""Approximate quantiles for groups of any size, and exact medians for short arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 10_000


def approx_quantiles(value: Column | str, **probabilities: float) -> list[Column]:
    """Return one aggregate per named quantile, each an observed value. All share one sketch."""
    estimates = F.percentile_approx(value, list(probabilities.values()), ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def median_of_sorted(values: Column) -> Column:
    """Return the exact median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
