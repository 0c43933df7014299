"""Cleaning rules for each catalogue: title normalization, deduplication and genre parsing."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.lists import json_names, json_strings, split_slashes
from reelwright.functions.titles import append_season_from_alias, normalize_season
from reelwright.operators.ranking import filter_by_selected_ids, top_k
from reelwright.sources.inputs import Source, read_table

SITES = ("main", "portal", "video", "critic")
_GENRE_PARSERS = {
    "main": json_names,
    "portal": json_strings,
    "video": split_slashes,
    "critic": json_strings,
}


def read_crawl(
    spark: SparkSession, source: Source, site: str, crawl_date: date | None = None
) -> DataFrame:
    """Read one catalogue. The optional date filter is pushed down to the file or database."""
    df = read_table(spark, source, f"catalog_{site}")
    return df if crawl_date is None else df.where(F.col("create_date") == crawl_date)


def read_crawl_with_titles(
    spark: SparkSession, source: Source, site: str, crawl_date: date
) -> DataFrame:
    """Read a day's crawl with the raw ``title`` and the normalized join key ``real_title``."""
    df = read_crawl(spark, source, site, crawl_date)
    if site != "critic":
        return df.withColumn("real_title", normalize_season(F.col("title")))
    with_season = df.withColumn(
        "real_title", append_season_from_alias(F.col("name"), F.col("alias"))
    )
    return with_season.withColumns(
        {"title": F.col("name"), "real_title": normalize_season(F.col("real_title"))}
    )


def read_deduplicated_listings(
    spark: SparkSession, source: Source, crawl_date: date
) -> dict[str, DataFrame]:
    """Read each catalogue's valid rows for a crawl date, deduplicating titles by id.

    Per title, the main catalogue keeps the lowest season id, the portal the latest complete row,
    and the critic site the highest rated season id. The video site keeps every row with a title.
    """
    main, portal, video, critic = (
        read_crawl_with_titles(spark, source, site, crawl_date) for site in SITES
    )
    complete_portal = portal.where(is_complete_portal_row())
    rated_critic = critic.where(F.col("rating_value").isNotNull())
    return {
        "main": filter_by_selected_ids(main, "title", "season_id", F.min),
        "portal": top_k(complete_portal, "title", [F.desc("id")], 1).drop("rank"),
        "video": video.where(F.col("title").isNotNull()),
        "critic": filter_by_selected_ids(
            rated_critic, "real_title", "season_id", F.max
        ),
    }


def is_complete_portal_row() -> Column:
    """Return whether the portal page was crawled in full."""
    return F.col("region").isNotNull() & F.col("views").isNotNull()


def parse_genres(site: str) -> Column:
    """Parse a catalogue's ``types`` column into an array of genres, or null if malformed."""
    return _GENRE_PARSERS[site](F.col("types"))


def read_media_genres(
    spark: SparkSession, source: Source, crawl_date: date
) -> DataFrame:
    """Read the main catalogue's distinct ``media_id, type_name`` pairs for a crawl date."""
    type_name = F.explode(parse_genres("main")).alias("type_name")
    return (
        read_crawl(spark, source, "main", crawl_date)
        .select("media_id", type_name)
        .dropna()
        .distinct()
    )


def read_media_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Read the main catalogue's distinct ``media_id, season_id`` pairs across all crawl dates."""
    return (
        read_crawl(spark, source, "main")
        .select("media_id", "season_id")
        .dropna()
        .distinct()
    )


def read_listed_seasons(
    spark: SparkSession, source: Source, crawl_date: date
) -> DataFrame:
    """Read the main catalogue for a crawl date, aggregated to one row per titled season."""
    return (
        read_crawl(spark, source, "main", crawl_date)
        .where(F.col("season_id").isNotNull() & F.col("title").isNotNull())
        .groupBy("season_id")
        .agg(
            F.min("title").alias("title"),
            F.max("views").alias("views"),
            F.max("favorites").alias("favorites"),
            (F.count_if(F.col("can_watch") == 1) > 0).alias("watchable"),
        )
    )
