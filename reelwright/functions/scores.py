"""Comparing and evaluating floating-point scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at this many decimal places so that summation order does not affect ties.
TIE_DECIMALS = 9
# Relaxing a threshold by this tolerance includes every score that ties with it.
TIE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS


def quantize_score(score: Column) -> Column:
    """Scale a score by ``10**TIE_DECIMALS`` and round it, for ranking and threshold checks."""
    return F.rint(score * 10**TIE_DECIMALS)


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean square error, aggregated over rows with a non-null prediction."""
    return F.sqrt(F.avg(F.pow(actual - predicted, 2)))
