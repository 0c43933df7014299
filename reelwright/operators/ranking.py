"""Top-k row selection, per group or globally."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.skew import semi_join
from reelwright.sources.workspace import materialize


def top_k(
    df: DataFrame, group_by: str | list[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit before the shuffle too, so a hot group costs ``k`` rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def limit_duplicates(df: DataFrame, keys: Sequence[Column | str], k: int) -> DataFrame:
    """Among rows with equal ``keys``, keep those with the ``k`` smallest ids.

    Ties go to the smaller id, so additional duplicates can never appear in a top-k result.
    """
    id_rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("id"))
    return df.withColumn("place", id_rank).where(F.col("place") <= k).drop("place")


def filter_by_selected_ids(
    df: DataFrame, group_by: str, id_column: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Keep rows whose id is selected by ``agg_func`` for at least one group."""
    selected_ids = df.groupBy(group_by).agg(agg_func(id_column).alias(id_column))
    return semi_join(df, selected_ids, id_column)


def global_top_k(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of a total ordering, with a 0-based ``position``.

    Rows are range-partitioned and numbered within each partition, so no single task processes
    them all. Only each partition's first row id and row count are collected to the driver.
    """
    index_columns = {
        "range_no": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(index_columns))
    partition_stats = (
        sorted_df.groupBy("range_no").agg(F.min("place"), F.count("*")).collect()
    )
    offset_entries, position = [], 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        if position < limit:
            offset_entries += [
                F.lit(partition_id),
                F.lit(position - first_row_id).cast("bigint"),
            ]
        position += row_count
    offset = F.create_map(*offset_entries).cast("map<int, bigint>")[F.col("range_no")]
    numbered_df = sorted_df.withColumn("position", F.col("place") + offset).drop(
        *index_columns
    )
    return numbered_df.where(F.col("position") < limit)
