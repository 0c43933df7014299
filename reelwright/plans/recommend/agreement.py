"""Evaluation of tag similarity against user ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scores import TIE_DECIMALS, quantize_score
from reelwright.operators.pairs import prefix_other_columns, canonicalize_pairs
from reelwright.operators.similarity.cooccurrence import generate_cooccurrence_pairs
from reelwright.operators.similarity.sparse import max_cosine_per_pair
from reelwright.operators.skew import join_aggregate, semi_join, tile_by_key
from reelwright.plans.catalog.listings import read_media_seasons
from reelwright.plans.ratings.prepare import read_ratings
from reelwright.plans.recommend.shelves import RATING_TILE_ROWS
from reelwright.plans.tags.features import (
    deduplicate_tag_lists,
    read_tag_lists,
    build_tag_vectors,
)
from reelwright.sources.inputs import Source
from reelwright.sources.workspace import materialize

# Tags are hashed into a bitmask spanning these columns. Disjoint masks imply no shared tags.
_TAG_MASK_COLUMNS = [f"mask_{i}" for i in range(16)]


def tag_similarity_vs_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean absolute score difference of co-rated seasons per tag similarity bucket.

    Buckets are 0.1 wide. If tags predict user preferences, the difference shrinks as similarity
    increases. Returns ``band, pair_count, co_rating_count, mean_gap`` over the pairs of rated
    seasons that share a tag.

    Seasons listed under the same set of rated media have identical ratings. They share an
    ``audience`` id, so score differences are computed only once per pair of audiences.
    """
    ratings = materialize(read_ratings(spark, source))
    listings = materialize(
        semi_join(read_media_seasons(spark, source), ratings, "media_id")
    )
    audiences = materialize(_assign_audience_ids(listings))
    canonical_seasons = audiences.where("id = audience").select(
        F.col("id").alias("season_id")
    )
    canonical_listings = materialize(listings.join(canonical_seasons, "season_id"))
    season_ratings = tile_by_key(
        ratings, canonical_listings, ["media_id"], RATING_TILE_ROWS
    ).join()
    mean_scores = season_ratings.groupBy("season_id", "mid").agg(
        F.expr("avg(DISTINCT score)")
    )

    tag_lists = read_tag_lists(spark, source)
    rated_tag_lists = deduplicate_tag_lists(tag_lists).join(audiences, "id")
    scores_with_masks = join_aggregate(
        mean_scores.toDF("id", "basket", "value"),
        _build_tag_masks(rated_tag_lists),
        "id",
    )
    similarity_bucket = F.floor(
        quantize_score(F.col("score")) / 10 ** (TIE_DECIMALS - 1)
    )
    bucketed_pairs = (
        max_cosine_per_pair(build_tag_vectors(rated_tag_lists, corpus=tag_lists))
        .where(F.col("id") < F.col("other_id"))
        .join(audiences, "id")
        .join(prefix_other_columns(audiences), "other_id")
        .select(
            "audience",
            "other_audience",
            F.least(similarity_bucket, F.lit(9)).cast("int"),
        )
        .toDF("id", "other_id", "band")
    )
    pair_count = F.col("count")
    co_rating_count = F.sum(pair_count * F.col("co_ratings"))
    return (
        canonicalize_pairs(bucketed_pairs)
        .groupBy("id", "other_id", "band")
        .count()
        .join(
            _compute_score_gaps(materialize(scores_with_masks)),
            ["id", "other_id"],
            "left",
        )
        .groupBy("band")
        .agg(
            F.sum(pair_count).alias("pair_count"),
            F.zeroifnull(co_rating_count).alias("co_rating_count"),
            (F.sum(pair_count * F.col("gap")) / co_rating_count).alias("mean_gap"),
        )
    )


def _assign_audience_ids(listings: DataFrame) -> DataFrame:
    """Return ``id, audience``, mapping each season to the lowest id with the same set of media."""
    hash_aggs = [
        F.bit_xor(F.xxhash64(F.lit(salt), "media_id")).alias(salt)
        for salt in ("a", "b")
    ]
    season_hashes = listings.groupBy(F.col("season_id").alias("id")).agg(*hash_aggs)
    audience_ids = season_hashes.groupBy("a", "b").agg(F.min("id").alias("audience"))
    return join_aggregate(season_hashes, audience_ids, ["a", "b"]).select(
        "id", "audience"
    )


def _build_tag_masks(tag_lists: DataFrame) -> DataFrame:
    """Return each audience's ``id`` and the bitmask columns encoding all of its tags."""
    tags = tag_lists.select(
        F.col("audience").alias("id"), F.explode("terms").alias("term")
    )
    tag_bits = tags.withColumn(
        "bit", F.pmod(F.hash("term"), F.lit(64 * len(_TAG_MASK_COLUMNS)))
    )
    mask_aggs = (
        F.expr(f"bit_or(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L))").alias(name)
        for i, name in enumerate(_TAG_MASK_COLUMNS)
    )
    return tag_bits.groupBy("id").agg(*mask_aggs)


def _compute_score_gaps(scores_with_masks: DataFrame) -> DataFrame:
    """Sum the absolute score differences for each pair of audiences that may share a tag.

    Returns ``id, other_id, co_ratings, gap`` with ``id <= other_id``. The vast majority of pairs
    have disjoint tag masks and are filtered out right after the join, before any shuffle.
    """
    masks_overlap = " OR ".join(
        f"({name} & other_{name}) != 0" for name in _TAG_MASK_COLUMNS
    )
    co_rating_count = F.count("*").alias("co_ratings")
    abs_diff_sum = F.sum(F.abs(F.col("value") - F.col("other_value"))).alias("gap")
    cross_pairs = (
        generate_cooccurrence_pairs(scores_with_masks)
        .where(masks_overlap)
        .groupBy("id", "other_id")
    )
    self_pairs = scores_with_masks.groupBy("id", F.col("id").alias("other_id"))
    return cross_pairs.agg(co_rating_count, abs_diff_sum).union(
        self_pairs.agg(co_rating_count, F.lit(0.0))
    )
