"""Operations on dense vectors stored in array columns."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_COSINE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION cos_sim(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
RETURN try_divide(
    aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (total, x) -> total + x),
    sqrt(aggregate(a, 0D, (total, x) -> total + x * x))
        * sqrt(aggregate(b, 0D, (total, x) -> total + x * x)))
"""


def register_cosine(spark: SparkSession) -> None:
    """Offer ``cos_sim(a, b)`` to SQL. It is null for zero vectors and for different lengths."""
    spark.sql(_COSINE_FUNCTION_SQL)


def is_finite(vector: Column) -> Column:
    """Return true if a vector is non-empty and all elements are finite, otherwise false or null."""
    # NaN sorts above infinity, and a null element makes ``array_contains`` null.
    return (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)


def is_nonzero(vector: Column) -> Column:
    """Check whether a vector has at least one non-zero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    return _total(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return norm(F.zip_with(left, right, lambda x, y: x.cast("double") - y))


def l2_normalize(vector: Column) -> Column:
    """Scale a non-zero vector to unit length."""
    # Inside a lambda the norm would be recomputed for every element.
    return F.zip_with(
        vector, F.array_repeat(norm(vector), F.size(vector)), F.try_divide
    )


def mean_vector(vector: Column, dim: int) -> Column:
    """Compute the element-wise mean of a group's vectors, with map-side partial aggregation."""
    return F.array(*(F.avg(vector[i]) for i in range(dim)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
