"""Test that tiled joins return each pair exactly once and spread hot keys across tasks."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwright.operators import skew
from reelwright.operators.sizing import run_concurrently
from reelwright.operators.skew import join_aggregate, tile_by_key, tile_cross_join
from tests.support import get_physical_plan, collect_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which about a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 101)
    return spark.range(num_rows).withColumn("key", key)


def collect_tile_sizes(tiles):
    def count_rows(left, right):
        return pa.table({"left": [left.num_rows], "right": [right.num_rows]})

    return collect_rows(tiles.apply(count_rows, "left bigint, right bigint"))


def test_tiled_join_matches_plain_join_and_balances_partitions(spark):
    left_df = make_skewed_df(spark, 600)
    right_df = make_skewed_df(spark, 450).toDF("other_id", "key")
    joined_df = tile_by_key(left_df, right_df, ["key"], 20).join()
    actual = collect_rows(joined_df.select("id", "other_id", F.spark_partition_id()))
    expected = collect_rows(left_df.join(right_df, "key").select("id", "other_id"))
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


def test_cross_join_tiles_are_bounded_and_cover_all_pairs(spark):
    sizes = collect_tile_sizes(
        tile_cross_join(spark.range(900), spark.range(500), (900, 500), 50)
    )
    assert sum(left * right for left, right in sizes) == 900 * 500
    assert max(map(max, sizes)) < 100


def test_cross_join_with_empty_side_produces_no_tiles(spark):
    assert (
        collect_tile_sizes(tile_cross_join(spark.range(9), spark.range(0), (9, 0), 50))
        == []
    )


def test_aqe_splits_skewed_partition_in_join_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = make_skewed_df(session, 30_000)
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(lambda count: spark.range(count).count(), [3, 5]) == {
        3: 3,
        5: 5,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda divisor: 1 / divisor, [1, 0])


def test_repeat_rows_spreads_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_AT_ONCE", 10)
    df = spark.range(1, 3, numPartitions=1).withColumn(
        "copies", F.expr("if(id = 1, 1, 205)")
    )
    repeated_df = skew.repeat_rows(df, "copies", 205)
    copies = collect_rows(repeated_df.select("id", "copy_no", F.spark_partition_id()))
    assert sorted(row[:2] for row in copies) == [
        (1, 0),
        *((2, copy_no) for copy_no in range(205)),
    ]
    assert len({partition_id for key, _, partition_id in copies if key == 2}) > 4
