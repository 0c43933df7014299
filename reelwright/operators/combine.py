"""Unions and joins across multiple sources."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.sizing import task_count
from reelwright.sources.workspace import materialize

COMBINATIONS_PER_CELL = 10_000
# Cap on cells per key. Beyond it, cells get larger instead.
MAX_CELLS = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_all``, adding a leading ``label_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def star_join(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Full outer join ``sources`` on ``key``, returning one row per combination of matching rows.

    ``key`` must be the only shared column. Null keys never match and produce one all-null row.

    All sources are joined in a single shuffle. A skewed key is partitioned into a grid of cells,
    with one dimension per source, so that no task buffers or cross joins more than one cell's rows
    (Afrati and Ullman 2010).
    """
    labelled_df = union_labelled(sources, "source")
    indexed_df = materialize(
        labelled_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    source = F.col("source")
    agg_exprs = [
        F.collect_list(F.when(source == name, F.struct(df.drop(key).columns))).alias(
            name
        )
        for name, df in sources.items()
    ]
    joined_df = (
        _replicate_to_cells(
            indexed_df.where(F.col(key).isNotNull()), key, list(sources)
        )
        .repartition(task_count(indexed_df.sparkSession), key, "cell")
        .groupBy(key, "cell")
        .agg(*agg_exprs)
    )
    for name in sources:
        joined_df = joined_df.select("*", F.inline_outer(name)).drop(name, "cell")
    return union_all(
        [joined_df, indexed_df.select(key).where(F.col(key).isNull()).distinct()]
    )


def _replicate_to_cells(df: DataFrame, key: str, source_names: list[str]) -> DataFrame:
    """Hash each row to a bucket of its source, and replicate it to each ``cell`` in that bucket."""
    source = F.col("source")
    counts = [
        F.greatest(F.count_if(source == name), F.lit(1.0)) for name in source_names
    ]
    n_combinations = math.prod(counts)
    n_cells = F.least(n_combinations / COMBINATIONS_PER_CELL, F.lit(MAX_CELLS))
    exponent = F.try_divide(F.log(n_cells), F.log(n_combinations))
    grid_shape = F.array(*(F.ceil(count**exponent) for count in counts))
    grids = materialize(
        df.groupBy(key).agg(grid_shape.alias("parts")).where(F.array_max("parts") > 1)
    )
    if grids.isEmpty():
        return df.withColumn("cell", F.lit(0))

    replicated_df = df.join(grids, key, "left").withColumn("cell", F.lit(0))
    for dimension, name in enumerate(source_names):
        n_buckets = F.coalesce(F.col("parts")[dimension], F.lit(1))
        hash_bucket = F.array(F.pmod(F.xxhash64("row_no"), n_buckets))
        bucket = F.explode(
            F.when(source == name, hash_bucket).otherwise(
                F.sequence(F.lit(0), n_buckets - 1)
            )
        )
        cell = F.col("cell") * n_buckets + F.col("part")
        replicated_df = replicated_df.withColumn("part", bucket).withColumn(
            "cell", cell
        )
    return replicated_df
