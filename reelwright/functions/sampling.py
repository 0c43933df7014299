"""Deterministic sampling that is stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a uniform pseudorandom value between 0 and 1."""
    return F.xxhash64(F.lit(seed), *columns) / 2.0**64 + 0.5
