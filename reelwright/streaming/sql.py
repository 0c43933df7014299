"""DuckDB reference queries for the final output of streams that have no equivalent batch job."""

from reelwright.plans.ingest.sql import LOCAL_DAY, REVIEWS

DATED_SHORT_REVIEWS = f"""
WITH {REVIEWS} SELECT _id, review_id, media_id, comment_detail, {LOCAL_DAY} AS day FROM shorts"""

SUMMARIZED_LONG_REVIEWS = f"""
WITH {REVIEWS}
SELECT _id, review_id, media_id, comment_detail FROM longs
WHERE number IN (SELECT number FROM summaries WHERE ctime >= 1542556800)"""

DAILY_REVIEW_COUNTS = f"""
WITH {REVIEWS}
SELECT media_id, {LOCAL_DAY} AS day, count(*) AS review_count,
       count(*) FILTER (epoch(crawled_at) - ctime > 86400) AS late_count
FROM shorts WHERE media_id IS NOT NULL AND ctime IS NOT NULL GROUP BY ALL"""

PORTAL_STATE = """
SELECT season_id, id, title, region, views, score, create_date,
       min(create_date) OVER (PARTITION BY season_id) AS first_seen
FROM catalog_portal
WHERE season_id IS NOT NULL AND create_date IS NOT NULL AND region IS NOT NULL AND views IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season_id ORDER BY create_date DESC, id DESC) = 1"""
