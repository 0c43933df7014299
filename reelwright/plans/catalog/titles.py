"""Title normalization and entity resolution across catalogues."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.lists import split_slashes
from reelwright.functions.text import character_ngrams
from reelwright.functions.titles import (
    append_season_from_alias,
    normalize_season,
    extract_series_title,
)
from reelwright.operators.combine import union_all, union_labelled
from reelwright.operators.components import find_connected_components
from reelwright.operators.similarity.sparse import (
    SparseVectors,
    find_distinct_similar_pairs,
)
from reelwright.operators.skew import join_aggregate
from reelwright.plans.catalog.listings import read_listed_seasons, read_crawl
from reelwright.plans.defaults import RUN_DATE
from reelwright.sources.inputs import Source
from reelwright.sources.workspace import materialize

# ASCII and full-width spaces, which are ignored when comparing titles.
_SPACES = " \N{IDEOGRAPHIC SPACE}"


def normalize_season_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the season number of every distinct crawled title to Chinese numerals.

    This makes 第2季 match 第二季 across catalogues. Returns ``title, real_title``.
    """
    titles = union_all(
        read_crawl(spark, source, site).select("title")
        for site in ("main", "portal", "video")
    )
    distinct_titles = titles.where(F.col("title").isNotNull()).distinct()
    return distinct_titles.withColumn("real_title", normalize_season(F.col("title")))


def complete_titles_from_alias(spark: SparkSession, source: Source) -> DataFrame:
    """Fill in missing seasons in the review site's titles from their aliases, then normalize them.

    Returns ``id, full_title, real_title`` for every row of ``catalog_critic``.
    """
    return (
        read_crawl(spark, source, "critic")
        .select(
            "id",
            append_season_from_alias(F.col("name"), F.col("alias")).alias("full_title"),
        )
        .withColumn("real_title", normalize_season(F.col("full_title")))
    )


def series_rollup(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate views and favorites by series, i.e. by title without the season marker.

    Returns ``series, season_count, total_views, total_favorites`` from the day's main catalogue.
    """
    return (
        read_listed_seasons(spark, source, run_date)
        .groupBy(extract_series_title(F.col("title")).alias("series"))
        .agg(
            F.count("*").alias("season_count"),
            F.sum(F.zeroifnull("views")).alias("total_views"),
            F.sum(F.zeroifnull("favorites")).alias("total_favorites"),
        )
    )


def catalog_near_titles(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match unmatched portal titles to main titles by character bigram cosine similarity.

    This catches typos and extra spaces that the exact join misses. Returns ``portal_title,
    main_title, cos_sim`` for pairs with a similarity of at least ``threshold``.
    """
    sites = "main", "portal"
    crawls = {
        site: read_crawl(spark, source, site, run_date).select("title")
        for site in sites
    }
    titles = materialize(
        union_labelled(crawls, "site")
        .groupBy("title")
        .agg(F.max(F.col("site") == "main").alias("in_main"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    bigrams = F.array_distinct(character_ngrams(F.translate("title", _SPACES, ""), 2))
    terms = titles.select("id", "in_main", F.explode(bigrams).alias("term"))
    doc_frequencies = terms.groupBy("term").agg(F.count("*").alias("doc_freq"))
    weights = join_aggregate(terms, doc_frequencies, "term").withColumn(
        "weight", F.lit(1.0)
    )
    vectors = SparseVectors.of(weights)
    in_main = F.col("in_main")
    title_lookup = titles.select("id", "title")
    return (
        find_distinct_similar_pairs(
            vectors.where(~in_main), vectors.where(in_main), threshold
        )
        .join(title_lookup.toDF("id", "portal_title"), "id")
        .join(title_lookup.toDF("other_id", "main_title"), "other_id")
        .select("portal_title", "main_title", F.col("score").alias("cos_sim"))
    )


def title_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the review site's seasons into connected components by shared names and aliases.

    Each season gets an edge to the minimum season id of each of its labels. This gives the same
    components as linking all pairs, and scales even if many seasons share a placeholder name.
    Returns ``season_id, group_id, group_size``; ``group_id`` is the group's minimum season id.
    """
    listings = read_crawl(spark, source, "critic").where(F.col("season_id").isNotNull())
    names = F.array_append(split_slashes(F.coalesce("alias", F.lit(""))), F.col("name"))
    labels = (
        listings.select(F.col("season_id").alias("id"), F.explode(names).alias("label"))
        .withColumn("label", F.trim("label"))
        .where(F.col("label") != "")
    )
    min_season_ids = labels.groupBy("label").agg(F.min("id").alias("first_id"))
    edges = join_aggregate(labels, min_season_ids, "label").select("id", "first_id")
    components = find_connected_components(
        listings.select(F.col("season_id").alias("id")), edges
    )
    return components.withColumnRenamed("id", "season_id")
