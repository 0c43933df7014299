"""Crawl audit reports: duplicates, source overlap, score agreement and daily changes."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.combine import union_labelled
from reelwright.plans.catalog.listings import (
    SITES,
    is_complete_portal_row,
    read_deduplicated_listings,
    read_crawl,
    read_crawl_with_titles,
)
from reelwright.plans.catalog.merge import pivot_listings_by_title
from reelwright.plans.defaults import RUN_DATE
from reelwright.sources.inputs import Source


def audit_catalog_dedup(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate titles per catalogue and crawl date, and the id that deduplication keeps.

    Covers the main catalogue and the portal on every crawl date. Returns ``source, create_date,
    title, row_count, kept_id, dropped_count``.
    """
    portal = read_crawl(spark, source, "portal").where(is_complete_portal_row())
    listings = {
        "main": read_crawl(spark, source, "main").select(
            "create_date", "title", "season_id"
        ),
        "portal": portal.select("create_date", "title", "id"),
    }
    kept_id = F.when(F.col("source") == "main", F.min("entry")).otherwise(
        F.max("entry")
    )
    return (
        union_labelled(
            {
                site: df.toDF("create_date", "title", "entry")
                for site, df in listings.items()
            },
            "source",
        )
        .where(F.col("create_date").isNotNull())
        .groupBy("source", "create_date", "title")
        .agg(
            F.count("*").alias("row_count"),
            kept_id.alias("kept_id"),
            F.greatest(F.count_distinct("entry") - 1, F.lit(0)).alias("dropped_count"),
        )
        .where(F.col("row_count") > 1)
    )


def catalog_source_overlap(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the titles that each set of catalogues shares, before and after normalization.

    This shows how many matches title normalization adds. Returns ``stage, in_main, in_portal,
    in_video, in_critic, title_count``.
    """
    title_by_stage = F.create_map(
        F.lit("raw"), "title", F.lit("normalized"), "real_title"
    )
    exploded = F.explode(title_by_stage).alias("stage", "title")
    titles = {
        site: read_crawl_with_titles(spark, source, site, run_date).select(exploded)
        for site in SITES
    }
    return (
        union_labelled(titles, "site")
        .where(F.col("title").isNotNull())
        .groupBy("stage", "title")
        .agg(*(F.max(F.col("site") == site).alias(f"in_{site}") for site in SITES))
        .groupBy("stage", *(f"in_{site}" for site in SITES))
        .agg(F.count("*").alias("title_count"))
    )


def catalog_score_agreement(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure score agreement for each pair of catalogues over the titles that both rate.

    This shows which catalogue to impute a missing score from, and with what offset. Returns
    ``source, other_source, title_count, mean_difference, correlation``.
    """
    comparisons = [
        F.struct(
            F.lit(site).alias("source"),
            F.lit(other_site).alias("other_source"),
            F.col(f"{site}_score").alias("score"),
            F.col(f"{other_site}_score").alias("other_score"),
        )
        for site, other_site in combinations(SITES, 2)
    ]
    stddev_product = F.stddev_pop("score") * F.stddev_pop("other_score")
    return (
        pivot_listings_by_title(read_deduplicated_listings(spark, source, run_date))
        .select(F.inline(F.array(*comparisons)))
        .dropna()
        .groupBy("source", "other_source")
        .agg(
            F.count("*").alias("title_count"),
            F.avg(F.col("score") - F.col("other_score")).alias("mean_difference"),
            F.try_divide(F.covar_pop("score", "other_score"), stddev_product).alias(
                "correlation"
            ),
        )
    )


def catalog_daily_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the seasons that were added, removed or changed between consecutive crawls.

    Compares the title, ``is_finish`` and ``can_watch`` of each main catalogue season. Returns
    ``create_date, season_id, change_kind, old_title, new_title``.
    """
    crawl_df = read_crawl(spark, source, "main").dropna(
        subset=["season_id", "create_date"]
    )
    state = F.struct(
        F.min("title").alias("title"), F.max("is_finish"), F.max("can_watch")
    )
    snapshots = crawl_df.groupBy("create_date", "season_id").agg(state)
    date_pairs = F.broadcast(
        _with_previous_date(crawl_df.select("create_date").distinct())
    )
    before = snapshots.toDF("previous_date", "season_id", "old").join(
        date_pairs, "previous_date"
    )
    after = snapshots.toDF("create_date", "season_id", "new").join(
        date_pairs, "create_date", "left_semi"
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before.join(after, ["create_date", "season_id"], "full")
        .where(~old.eqNullSafe(new))
        .select(
            "create_date",
            "season_id",
            change_kind.alias("change_kind"),
            old["title"].alias("old_title"),
            new["title"].alias("new_title"),
        )
    )


def _with_previous_date(dates: DataFrame) -> DataFrame:
    """Add ``previous_date`` and drop the first date. One row per day keeps the array small."""
    return (
        dates.agg(F.sort_array(F.collect_list("create_date")).alias("days"))
        .select("days", F.posexplode("days").alias("day_no", "create_date"))
        .where(F.col("day_no") > 0)
        .select(
            "create_date", F.get("days", F.col("day_no") - 1).alias("previous_date")
        )
    )
