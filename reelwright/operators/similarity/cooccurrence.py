"""Co-occurrence of ids in baskets, such as media rated by one user or tags on one season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.vectors import dot
from reelwright.operators.combine import union_all
from reelwright.operators.pairs import (
    prefix_other_columns,
    add_mirrored_pairs,
    canonicalize_pairs,
    top_k_neighbors,
)
from reelwright.operators.ranking import limit_duplicates
from reelwright.operators.similarity.inner_products import largest_products
from reelwright.operators.skew import tile_by_key
from reelwright.sources.workspace import materialize

# Number of members on each side of a tile when splitting a large basket.
TILE_ROWS = 512
# Baskets above this size are hot. The largest few skip pair generation and use one mask bit each.
HOT_BASKET_THRESHOLD = 2048
MAX_HOT_BASKETS = 63


def find_largest_baskets(
    members: DataFrame, limit: int, size_threshold: int = 0
) -> list:
    """Return up to ``limit`` baskets with more than ``size_threshold`` members, largest first."""
    large_baskets = (
        members.groupBy("basket").count().where(F.col("count") > size_threshold)
    )
    return [
        row.basket
        for row in large_baskets.orderBy(F.desc("count"), "basket").take(limit)
    ]


def generate_cooccurrence_pairs(members: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and pair ``id < other_id``, with the columns of both members.

    Large baskets are split into tiles. Callers should aggregate the result by pair, so that Spark
    can apply partial aggregation before the shuffle.
    """
    tiles = tile_by_key(
        members, prefix_other_columns(members, shared=["basket"]), ["basket"], TILE_ROWS
    )
    return tiles.join().where(F.col("id") < F.col("other_id"))


def top_k_by_basket_cosine(members: DataFrame, k: int) -> DataFrame:
    """Return each id's top ``k`` neighbors with positive cosine similarity over basket weights.

    ``members`` has one ``basket, id, weight`` row per basket and id. The result has ``id,
    other_id, score, shared, rank``, where ``shared`` counts the baskets containing both ids.

    Hot baskets are excluded from the self-join. Their weights form a short dense vector per id,
    and the dot products of these vectors are added to the pairs found in other baskets. A pair
    that co-occurs only in hot baskets can reach the top k only through a maximum inner product
    search over these vectors.
    """
    weight = F.col("weight")
    hot_baskets = find_largest_baskets(members, MAX_HOT_BASKETS, HOT_BASKET_THRESHOLD)
    if hot_baskets and not members.where(weight < 0).isEmpty():
        # The dense dot products are lower bounds only if no other product is negative.
        hot_baskets = []
    profiles = materialize(_build_profiles(members, hot_baskets))
    product = (weight * F.col("other_weight")).alias("product")
    cooccurrences = generate_cooccurrence_pairs(
        members.where(~F.col("basket").isin(hot_baskets))
    )
    cooccurrences = cooccurrences.select("id", "other_id", product)
    dot_product = F.zeroifnull("total")
    shared_count = F.col("shared")
    if hot_baskets:
        cooccurrences = union_all(
            [cooccurrences, _top_pairs_in_hot_baskets(profiles, k)]
        )
        dot_product += dot(F.col("vector"), F.col("other_vector"))
        shared_count += F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
    score = dot_product / (F.col("norm") * F.col("other_norm"))
    pairs = (
        cooccurrences.groupBy("id", "other_id")
        .agg(F.sum("product").alias("total"), F.count("product").alias("shared"))
        .join(profiles, "id")
        .join(prefix_other_columns(profiles), "other_id")
        .where(dot_product > 0)
        .select("id", "other_id", score.alias("score"), shared_count.alias("shared"))
    )
    return top_k_neighbors(add_mirrored_pairs(pairs), k)


def _build_profiles(members: DataFrame, hot_baskets: list) -> DataFrame:
    """Compute each id's ``norm``, plus its hot-basket weight ``vector`` and membership ``mask``."""
    weight = F.col("weight")
    aggregates = [F.sqrt(F.sum(weight * weight)).alias("norm")]
    if hot_baskets:
        weights = [
            F.max(F.when(F.col("basket") == basket, weight)) for basket in hot_baskets
        ]
        bits = [
            value.isNotNull().cast("bigint") * (1 << bit)
            for bit, value in enumerate(weights)
        ]
        aggregates += [
            F.array(*map(F.zeroifnull, weights)).alias("vector"),
            sum(bits).alias("mask"),
        ]
    return members.groupBy("id").agg(*aggregates)


def _top_pairs_in_hot_baskets(profiles: DataFrame, k: int) -> DataFrame:
    """Return pairs ``id < other_id`` in either id's top k when scored on hot baskets only."""
    normalized = F.transform("vector", lambda weight: weight / F.col("norm")).alias(
        "vector"
    )
    vectors = profiles.where((F.col("mask") != 0) & (F.col("norm") > 0)).select(
        "id", normalized
    )
    targets = limit_duplicates(vectors, [F.xxhash64("vector")], k + 1)
    top_pairs = largest_products(vectors, targets, k + 1, near_ties=True)
    return canonicalize_pairs(
        top_pairs.where(F.col("id") != F.col("other_id")).select("id", "other_id")
    )
