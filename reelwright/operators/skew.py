"""Joins that stay balanced when the join keys are skewed.

Many-to-one joins rely on adaptive query execution (AQE). Many-to-many joins do far more work than
the shuffle size that Spark uses to detect skew suggests, so they are split into tiles up front.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.sizing import core_count, task_count

# The list of salted keys is broadcast, so it is limited to the largest ones. Any remaining key is
# still joined in full, and holds less than 1 / MAX_SPLIT_KEYS of all rows.
MAX_SPLIT_KEYS = 100_000
TILES_PER_TASK = 16
# Do not split a side into parts smaller than this just to use idle cores.
MIN_PART_ROWS = 256
COPIES_AT_ONCE = 100_000

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate on its grouping key, in a way that lets Spark split hot keys.

    AQE splits a skewed join only if both sides come directly from a shuffle, and an aggregate on
    the join key does not. The rebalance hint adds that shuffle and exposes the aggregate's size.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def semi_join(df: DataFrame, other_df: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``df`` whose join key occurs in ``other_df``.

    Spark cannot split the right side of a semi join, so its keys are deduplicated first.
    """
    return join_aggregate(df, other_df.select(on).distinct(), on, "left_semi")


def repeat_rows(df: DataFrame, count_col: str, max_copies: int) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy_no``.

    ``max_copies`` is the largest count. If it is high, blocks of copies are distributed across
    tasks before they are exploded.
    """
    last_copy_no = F.col(count_col) - 1
    block_starts = F.sequence(F.lit(0), last_copy_no, F.lit(COPIES_AT_ONCE))
    blocks_df = df.withColumn("copy_no", F.explode(block_starts))
    if max_copies > COPIES_AT_ONCE:
        num_tasks = task_count(df.sparkSession, max_copies / COPIES_AT_ONCE)
        blocks_df = blocks_df.repartition(num_tasks, *blocks_df.columns)
    copy_numbers = F.sequence(
        "copy_no", F.least(F.col("copy_no") + COPIES_AT_ONCE - 1, last_copy_no)
    )
    return blocks_df.withColumn("copy_no", F.explode(copy_numbers))


@dataclass(frozen=True)
class Tiles:
    """Two inputs co-partitioned so that each pair of matching rows is in exactly one tile."""

    left: DataFrame
    right: DataFrame
    keys: list[str]

    def join(self) -> DataFrame:
        """Return the inner join of the two inputs."""
        joined_df = self.left.join(self.right.hint("merge"), self.keys)
        return joined_df.drop("left_part", "right_part")

    def apply(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to the two sides of each tile, skipping tiles with an empty side."""

        def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return (
                kernel(left, right)
                if left.num_rows and right.num_rows
                else pa.table({})
            )

        # New attribute ids avoid ambiguous columns when both sides derive from one DataFrame.
        left, right = (side.toDF(*side.columns) for side in (self.left, self.right))
        cogrouped = left.groupBy(self.keys).cogroup(right.groupBy(self.keys))
        return cogrouped.applyInArrow(process_tile, schema)


def tile_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tile_rows: int,
    min_tasks: int = 0,
) -> Tiles:
    """Co-partition two inputs by key, salting skewed keys to spread their work across tasks.

    Each side of a skewed key is split into parts of about ``tile_rows`` rows, and each part is
    replicated to every part of the other side. Other keys are neither split nor replicated. The
    task count is derived from the tile count; use ``min_tasks`` if small keys are also expensive.
    """
    spark = left.sparkSession
    skewed_keys = _count_skewed_key_parts(left, right, keys, tile_rows)
    if skewed_keys.num_rows:
        part_counts_df = F.broadcast(spark.createDataFrame(skewed_keys))
        left = _replicate_across_parts(
            left.join(part_counts_df, keys, "left"), own="left", opposite="right"
        )
        right = _replicate_across_parts(
            right.join(part_counts_df, keys, "left"), own="right", opposite="left"
        )
        keys = [*keys, "left_part", "right_part"]
    num_tiles = (
        skewed_keys["left_parts"].to_numpy() @ skewed_keys["right_parts"].to_numpy()
    )
    num_tasks = task_count(spark, max(num_tiles / TILES_PER_TASK, min_tasks))
    return Tiles(
        left.repartition(num_tasks, *keys), right.repartition(num_tasks, *keys), keys
    )


def tile_cross_join(
    left: DataFrame,
    right: DataFrame,
    row_counts: tuple[int, int],
    tile_rows: int,
    tiles_per_task: int = TILES_PER_TASK,
) -> Tiles:
    """Partition two inputs of known ``row_counts`` into equal tiles, as in a block matrix product.

    Use this when the result fills a fixed fraction of the matrix, or when the inputs are too
    small to justify an index.
    """
    spark = left.sparkSession
    left_parts, right_parts = _choose_grid_shape(
        row_counts, tile_rows, core_count(spark)
    )
    num_tiles = left_parts * right_parts
    num_tasks = min(num_tiles, task_count(spark, num_tiles / tiles_per_task))

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, num_copies: int, stride: int
    ) -> DataFrame:
        if num_copies > TILES_PER_TASK:
            df = df.repartition(task_count(spark))
        tile_ids = F.sequence(
            first_tile, first_tile + (num_copies - 1) * stride, F.lit(stride)
        ).cast("array<int>")
        return df.withColumn("tile", F.explode(tile_ids)).repartitionById(
            num_tasks, "tile"
        )

    return Tiles(
        replicate_to_tiles(
            left, _part(left, F.lit(left_parts)) * right_parts, right_parts, 1
        ),
        replicate_to_tiles(
            right, _part(right, F.lit(right_parts)), left_parts, right_parts
        ),
        ["tile"],
    )


def _choose_grid_shape(
    row_counts: tuple[int, int], tile_rows: int, num_cores: int
) -> tuple[int, int]:
    """Return each side's part count, adding left parts if the last wave would leave cores idle."""
    left_parts, right_parts = (
        max(1, math.ceil(count / tile_rows)) for count in row_counts
    )
    task_slots = math.ceil(left_parts * right_parts / num_cores) * num_cores
    target_left_parts = min(task_slots // right_parts, row_counts[0] // MIN_PART_ROWS)
    return max(left_parts, target_left_parts), right_parts


def _part(df: DataFrame, num_parts: Column) -> Column:
    """Assign each row to a part by hashing its content, so task retries are deterministic."""
    return F.pmod(F.xxhash64(*df.columns), num_parts)


def _count_skewed_key_parts(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> pa.Table:
    def count_parts(side_filter: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(side_filter) / tile_rows), F.lit(1))

    is_left = F.col("is_left")
    max_parts = F.greatest("left_parts", "right_parts")
    return (
        left.select(*keys, F.lit(True).alias("is_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(keys)
        .agg(
            count_parts(is_left).alias("left_parts"),
            count_parts(~is_left).alias("right_parts"),
        )
        .where(max_parts > 1)
        .orderBy(max_parts.desc())
        .limit(MAX_SPLIT_KEYS)
        .toArrow()
    )


def _replicate_across_parts(df: DataFrame, own: str, opposite: str) -> DataFrame:
    own_parts, opposite_parts = (
        F.coalesce(f"{side}_parts", F.lit(1)) for side in (own, opposite)
    )
    return (
        df.withColumn(f"{own}_part", _part(df, own_parts))
        .withColumn(
            f"{opposite}_part", F.explode(F.sequence(F.lit(0), opposite_parts - 1))
        )
        .drop("left_parts", "right_parts")
    )
