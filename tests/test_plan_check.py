"""Tests that the suite-wide query plan check detects unscalable operators."""

import pytest
from pyspark.sql import functions as F

from reelwright.sources.workspace import materialize


def test_detects_cross_join_in_intermediate_table(spark):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_detects_python_udf_in_published_table(spark, warehouse):
    double_udf = F.udf(lambda x: 2 * x, "bigint", useArrow=False)
    with pytest.raises(AssertionError, match="BatchEvalPython"):
        warehouse.replace(
            "doubled", spark.range(3).select(double_udf("id").alias("id"))
        )
