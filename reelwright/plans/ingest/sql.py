"""Expected results of the ingest jobs as DuckDB SQL, for the default run date."""


def _number(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN {expr}::BIGINT END"
    )


LOCAL_DAY = "(TIMESTAMP '1970-01-01 08:00:00' + to_seconds(ctime))::DATE"
START_OF_YESTERDAY = 1544976000

REVIEWS = f"""
summaries AS (SELECT *, {_number("_id")} AS number FROM review_summaries),
longs AS (
    SELECT _id, {_number("_id")} AS number, review_id, {_number("media_id")} AS media_id,
           comment_detail, crawled_at
    FROM review_details),
shorts AS (
    SELECT _id, review_id, {_number("left(_id, -length(review_id::VARCHAR))")} AS media_id,
           content AS comment_detail, ctime, crawled_at
    FROM short_reviews)"""

NEW_REVIEWS = f"""{REVIEWS},
new_reviews AS (
    SELECT 'long' AS kind, _id, review_id, media_id, comment_detail FROM longs
    WHERE number IN (SELECT number FROM summaries WHERE ctime >= {START_OF_YESTERDAY})
    UNION ALL
    SELECT 'short', _id, review_id, media_id, comment_detail FROM shorts
    WHERE ctime >= {START_OF_YESTERDAY})"""

DAILY_LOAD = f"""
WITH {NEW_REVIEWS}
SELECT * EXCLUDE (_id), DATE '2018-12-17' AS day FROM new_reviews"""

BACKFILLED_DAYS = f"""
WITH {REVIEWS},
history AS (
    SELECT 'long' AS kind, media_id, comment_detail,
           (SELECT min(ctime) FROM summaries WHERE summaries.number = longs.number) AS ctime
    FROM longs
    UNION ALL
    SELECT 'short', media_id, comment_detail, ctime FROM shorts)
SELECT kind, {LOCAL_DAY} AS day, count(*) AS review_count, count(DISTINCT media_id) AS media_count,
       coalesce(sum(length(comment_detail)), 0)::BIGINT AS text_length
FROM history WHERE ctime >= 0 GROUP BY ALL"""

LOADS_BY_ARRIVAL = f"""
WITH {REVIEWS},
runs AS (
    SELECT run::DATE - 1 AS day, run - INTERVAL 5 HOUR AS started
    FROM generate_series(DATE '2018-12-16', DATE '2018-12-18', INTERVAL 1 DAY) AS dates(run))
SELECT 'long' AS kind, l._id, review_id, media_id, comment_detail, min(day) AS day
FROM longs l JOIN summaries s USING (number)
JOIN runs ON coalesce(l.crawled_at < started, true) AND coalesce(s.crawled_at < started, true)
GROUP BY ALL
UNION ALL
SELECT 'short', _id, review_id, media_id, comment_detail, min(day)
FROM shorts JOIN runs ON coalesce(crawled_at < started, true)
GROUP BY ALL"""

ORPHAN_DETAILS = f"""
WITH {REVIEWS}
SELECT _id, d.review_id, d.media_id, DATE '2018-12-17' AS day
FROM review_details d JOIN longs USING (_id)
WHERE NOT EXISTS (FROM summaries s WHERE s.number = longs.number AND coalesce(ctime, 0) >= 0)"""

LOADS_PER_REVIEW = f"""
WITH runs AS (
    SELECT run - INTERVAL 5 HOUR AS started, epoch(run - INTERVAL 32 HOUR) AS cutoff
    FROM generate_series(DATE '2018-11-20', DATE '2018-12-18', INTERVAL 1 DAY) AS dates(run)),
loads AS (
    SELECT {LOCAL_DAY} AS day,
           (SELECT count(*) FROM runs WHERE crawled_at < started AND ctime >= cutoff) AS n
    FROM short_reviews WHERE ctime IS NOT NULL AND crawled_at IS NOT NULL)
SELECT day, count(*) FILTER (n = 0) AS missed, count(*) FILTER (n = 1) AS loaded_once,
       count(*) FILTER (n > 1) AS loaded_repeatedly
FROM loads GROUP BY day"""

DOCUMENT_PROBLEMS = f"""
WITH {REVIEWS},
checked AS (
    SELECT 'review_summaries' AS collection, _id, number IS NULL AS bad_id,
           count(number) OVER (PARTITION BY number) > 1 AS repeated_id,
           coalesce(ctime <= 0, true) AS bad_ctime
    FROM summaries
    UNION ALL BY NAME
    SELECT 'review_details' AS collection, _id, number IS NULL AS bad_id,
           count(number) OVER (PARTITION BY number) > 1 AS repeated_id,
           media_id IS NULL AS bad_media_id, review_id IS NULL AS no_review_id,
           comment_detail IS NULL AS no_text
    FROM longs
    UNION ALL BY NAME
    SELECT 'short_reviews' AS collection, _id,
           NOT regexp_full_match(_id, '[0-9]{{1,18}}' || review_id) AS bad_id,
           review_id IS NULL AS no_review_id, comment_detail IS NULL AS no_text,
           coalesce(ctime <= 0, true) AS bad_ctime
    FROM shorts)
SELECT collection, _id, problem
FROM checked UNPIVOT (failed FOR problem IN (
    bad_id, repeated_id, bad_media_id, no_review_id, no_text, bad_ctime))
WHERE failed"""
