"""Partition sizing and job concurrency helpers for keeping the cluster fully utilized."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TASKS = 100_000
MAX_CONCURRENT_STEPS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, estimated_tasks: float = 0) -> int:
    """Return the task count for a stage that costs far more than Spark can infer from its input."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(
        shuffle_partitions,
        core_count(spark),
        min(math.ceil(estimated_tasks), MAX_TASKS),
    )


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core, unless it already has more splits than that."""
    num_cores = core_count(scan.sparkSession)
    return scan.repartition(num_cores) if split_count(scan) <= num_cores else scan


def repartition_if_oversized(
    df: DataFrame, row_size: Column, size_limit: int
) -> DataFrame:
    """Eagerly sum ``row_size`` per partition and repartition if any sum exceeds ``size_limit``."""
    sizes_df = df.groupBy(F.spark_partition_id()).agg(F.sum(row_size).alias("size"))
    total_size, max_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
    if (max_size or 0) <= size_limit:
        return df
    return df.repartition(
        max(math.ceil(total_size / size_limit), core_count(df.sparkSession))
    )


def split_count(scan: DataFrame) -> int:
    """Return the number of input splits in a scan without reading any data."""
    return scan.rdd.getNumPartitions()


def run_concurrently(
    step: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent steps as concurrent Spark jobs to use otherwise idle cores.

    The jobs inherit the caller's job group. A failure is raised only after all steps have finished.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(step), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
