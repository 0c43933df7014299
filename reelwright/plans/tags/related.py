"""Tag co-occurrence and spelling variant detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.pairs import add_mirrored_pairs, top_k_neighbors
from reelwright.operators.ranking import top_k
from reelwright.operators.similarity.cooccurrence import (
    generate_cooccurrence_pairs,
    find_largest_baskets,
)
from reelwright.operators.skew import join_aggregate
from reelwright.operators.terms import count_terms
from reelwright.plans.defaults import TOP_K
from reelwright.plans.tags.features import read_tag_lists
from reelwright.sources.inputs import Source
from reelwright.sources.workspace import materialize

# A single co-occurrence may be coincidental.
MIN_SHARED_SEASONS = 2


def related_tags(spark: SparkSession, source: Source, *, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` co-occurring tags for each tag, ranked by cosine similarity.

    The season with the most tags may be a heavily skewed placeholder id, so it is excluded from
    pair generation and counted with a flag instead. No results are lost, because related tags must
    share at least two seasons.
    """
    tag_lists = read_tag_lists(spark, source).where(F.col("id").isNotNull())
    tag_seasons = materialize(
        tag_lists.select(F.explode("terms"), "id").toDF("id", "basket").distinct()
    )
    in_largest_basket = F.col("basket").isin(find_largest_baskets(tag_seasons, 1))
    tag_counts = tag_seasons.groupBy("id").agg(
        F.count("*").alias("seasons"), F.count_if(in_largest_basket).alias("flag")
    )
    frequent_tags = tag_counts.where(F.col("seasons") >= MIN_SHARED_SEASONS)
    cosine = F.col("shared") / F.sqrt(
        F.col("seasons").cast("double") * F.col("other_seasons")
    )
    pairs = (
        generate_cooccurrence_pairs(
            materialize(
                join_aggregate(
                    tag_seasons.where(~in_largest_basket), frequent_tags, "id"
                )
            )
        )
        .groupBy("id", "seasons", "other_id", "other_seasons")
        .agg(
            (F.count("*") + F.max(F.col("flag") * F.col("other_flag"))).alias("shared")
        )
        .where(F.col("shared") >= MIN_SHARED_SEASONS)
        .select("id", "other_id", "shared", cosine.alias("score"))
    )
    neighbors = top_k_neighbors(add_mirrored_pairs(pairs), k)
    return neighbors.toDF("tag", "related_tag", "shared_items", "cos_sim", "rank")


def audit_tag_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List the tags that differ from a more frequent tag only by case or surrounding spaces.

    Tags are matched exactly, so these variants cause missed similarities. Returns ``tag, doc_freq,
    usual_tag, usual_doc_freq``, which can be used to correct the tag lists.
    """
    normalized_tag = F.lower(F.trim("term")).alias("plain")
    spellings = count_terms(read_tag_lists(spark, source)).select(
        normalized_tag, "term", "doc_freq"
    )
    canonical_tags = top_k(spellings, "plain", [F.desc("doc_freq"), "term"], 1).drop(
        "rank"
    )
    return (
        join_aggregate(
            spellings,
            canonical_tags.toDF("plain", "usual_tag", "usual_doc_freq"),
            "plain",
        )
        .where(F.col("term") != F.col("usual_tag"))
        .select(F.col("term").alias("tag"), "doc_freq", "usual_tag", "usual_doc_freq")
    )
