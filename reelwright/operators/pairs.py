"""Operations on DataFrames of pairs. Columns of the second member are prefixed with ``other_``."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.scores import quantize_score
from reelwright.operators.ranking import top_k
from reelwright.operators.sizing import task_count
from reelwright.operators.skew import join_aggregate

MEMBERS_PER_LIST = 1024


def prefix_other_columns(df: DataFrame, shared: Collection[str] = ()) -> DataFrame:
    """Prefix every column not in ``shared`` with ``other_``, for the second member of a pair."""
    return df.toDF(
        *(name if name in shared else f"other_{name}" for name in df.columns)
    )


def add_mirrored_pairs(pairs: DataFrame) -> DataFrame:
    """Return every pair in both directions, in a single pass."""
    return swap_mirrored_pairs(
        pairs.withColumn("mirrored", F.explode(F.lit([False, True])))
    )


def swap_mirrored_pairs(pairs: DataFrame) -> DataFrame:
    """Swap ``id`` and ``other_id`` where ``mirrored`` is true, then drop the flag."""
    mirrored = F.col("mirrored")
    first = F.col("id")
    second = F.col("other_id")
    id_columns = {
        "id": F.when(mirrored, second).otherwise(first),
        "other_id": F.when(mirrored, first).otherwise(second),
    }
    return pairs.withColumns(id_columns).drop("mirrored")


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``id <= other_id``."""
    id_columns = {
        "id": F.least("id", "other_id"),
        "other_id": F.greatest("id", "other_id"),
    }
    return pairs.withColumns(id_columns)


def expand_to_member_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group-level ``id, other_id, score`` pairs into all pairs of their members.

    ``members`` has ``group, id`` and a unique ``row_no``. Members are collected into arrays of
    bounded length, and the array pairs are repartitioned across all tasks before being exploded.
    """
    num_parts = F.ceil(F.count("*") / MEMBERS_PER_LIST).alias("parts")
    member_lists = (
        join_aggregate(members, members.groupBy("group").agg(num_parts), "group")
        .withColumn("part", F.pmod(F.xxhash64("row_no"), "parts"))
        .groupBy("group", "part")
        .agg(F.collect_list("id").alias("members"))
        .withColumnRenamed("group", "id")
    )
    num_partitions = task_count(members.sparkSession)
    return (
        group_pairs.join(member_lists, "id")
        .join(prefix_other_columns(member_lists), "other_id")
        .repartition(num_partitions, "id", "part", "other_id", "other_part")
        .select(F.explode("members").alias("id"), "other_members", "score")
        .select("id", F.explode("other_members").alias("other_id"), "score")
    )


def max_score_per_pair(pairs: DataFrame) -> DataFrame:
    """Keep the maximum ``score`` per ``id, other_id``, for ids with multiple vectors."""
    return pairs.groupBy("id", "other_id").agg(F.max("score").alias("score"))


def top_k_neighbors(pairs: DataFrame, k: int, near_ties: bool = True) -> DataFrame:
    """Return each id's top ``k`` pairs by ``score``, with their ``rank``.

    Ties go to the smaller ``other_id``. With ``near_ties``, scores are compared to nine decimals.
    """
    sort_score = quantize_score(F.col("score")) if near_ties else F.col("score")
    return top_k(pairs, "id", [sort_score.desc(), "other_id"], k)


def top_k_distinct_neighbors(
    candidates: DataFrame, k: int, near_ties: bool = True
) -> DataFrame:
    """Drop self-pairs and deduplicate the candidates, then apply ``top_k_neighbors``."""
    distinct_pairs = max_score_per_pair(
        candidates.where(F.col("id") != F.col("other_id"))
    )
    return top_k_neighbors(distinct_pairs, k, near_ties)
