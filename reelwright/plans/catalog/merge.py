"""Merge the cleaned catalogues by title."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.dates import previous_day
from reelwright.operators.combine import star_join, union_all, union_labelled
from reelwright.operators.ranking import top_k
from reelwright.plans.catalog.listings import (
    SITES,
    parse_genres,
    read_deduplicated_listings,
)
from reelwright.plans.defaults import RUN_DATE
from reelwright.sources.inputs import Source
from reelwright.sources.warehouse import KeyedTable, TableStore, Warehouse, publish

# Merged table columns by catalogue. Names shared by several catalogues get a site prefix.
MERGED_COLUMNS = {
    "critic": """critic_season_id critic_region duration lang rating_count rating_value
        date_published""",
    "main": """media_id is_started is_finish total_ep status danmakus main_views favorites
        main_score score_count can_watch main_region""",
    "portal": """portal_season_id portal_region pub_year portal_score mark_v portal_views
        portal_update_info""",
    "video": "video_season_id pub_web video_update_info screen_time video_score",
}

MASTER_SCHEMA = """
    title string, main_season_id bigint, main_score double, portal_season_id string,
    portal_score double, video_season_id string, video_score double, critic_season_id bigint,
    critic_score double, last_seen date"""


def merge_catalogs(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    serving: TableStore | None = None,
) -> DataFrame:
    """Merge the day's cleaned catalogues by title into one wide table.

    Overwrites and returns ``merged_catalog``: the normalized ``title`` and the ``MERGED_COLUMNS``,
    null for catalogues that lack the title. Remaining duplicate listings fan out to one row per
    combination; ``update_master_titles`` keeps one row per title instead.
    """
    listings = read_deduplicated_listings(spark, source, run_date)
    join_inputs = {
        site: listings[site].select(
            F.col("real_title").alias("title"),
            *(
                F.col(name.removeprefix(f"{site}_")).alias(name)
                for name in column_names.split()
            ),
        )
        for site, column_names in MERGED_COLUMNS.items()
    }
    return publish(star_join(join_inputs, "title"), "merged_catalog", serving)


def catalog_title_types(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    serving: TableStore | None = None,
) -> DataFrame:
    """Publish the distinct genres of each normalized title across all catalogues.

    The catalogues encode genres in three formats, and malformed lists produce no rows. Overwrites
    and returns ``title_genres``: ``title, types``, with one genre per row.
    """
    title_genres = union_all(
        df.select(
            F.col("real_title").alias("title"),
            F.explode(parse_genres(site)).alias("types"),
        )
        for site, df in read_deduplicated_listings(spark, source, run_date).items()
    )
    return publish(title_genres.distinct(), "title_genres", serving)


def update_master_titles(
    spark: SparkSession, source: Source, *, run_date: date, warehouse: Warehouse
) -> DataFrame:
    """Upsert the day's titles into a master table of each title's id and score per catalogue.

    Each crawled title has its whole row replaced, unless the stored ``last_seen`` is later.
    Other titles are unchanged. Returns the master table.
    """
    master = KeyedTable(warehouse, "master_titles", MASTER_SCHEMA, keys=["title"])
    updates = pivot_listings_by_title(
        read_deduplicated_listings(spark, source, run_date)
    )

    def select_latest(old: Column, new: Column) -> Column:
        return F.when(old["last_seen"] > new["last_seen"], old).otherwise(new)

    master.merge(updates.withColumn("last_seen", F.lit(run_date)), select_latest)
    return master.read()


def merge_catalogs_one_per_title(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Update the master table from the crawls of the previous day and the run date.

    Runs ``update_master_titles`` for both days. Returns ``master_titles``: one row per ``title``,
    with its season id and score in every catalogue and its ``last_seen`` date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    update_master_titles(
        spark, source, run_date=previous_day(run_date), warehouse=warehouse
    )
    return update_master_titles(spark, source, run_date=run_date, warehouse=warehouse)


def pivot_listings_by_title(listings: dict[str, DataFrame]) -> DataFrame:
    """Pivot to one row per title, picking each site's lowest season id, then highest score."""
    site_scores = {
        site: df.select(
            F.col("real_title").alias("title"),
            F.col("season_id").alias(f"{site}_season_id"),
            F.col("rating_value" if site == "critic" else "score").alias(
                f"{site}_score"
            ),
        )
        for site, df in listings.items()
    }
    id_cols, score_cols = (
        [f"{site}_{name}" for site in SITES] for name in ("season_id", "score")
    )
    order = [*map(F.asc_nulls_last, id_cols), *map(F.desc_nulls_last, score_cols)]
    candidates = union_labelled(site_scores, "site").where(F.col("title").isNotNull())
    deduplicated = top_k(candidates, ["title", "site"], order, 1)
    return deduplicated.groupBy("title").agg(
        *(F.max(name).alias(name) for name in id_cols + score_cols)
    )
