"""DuckDB reference queries for the rating jobs, using the default run date."""

from reelwright.plans.catalog.sql import MEDIA_GENRES
from reelwright.plans.ingest.sql import START_OF_YESTERDAY

RATINGS = f"""
rating_rows AS (
    SELECT *, true AS is_long FROM long_ratings UNION ALL SELECT *, false FROM short_ratings),
dated AS (
    SELECT DISTINCT media_id, mid, score, ctime FROM rating_rows
    WHERE media_id IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL),
ratings AS (SELECT DISTINCT media_id, mid, score FROM dated),
train AS (FROM dated WHERE ctime < {START_OF_YESTERDAY}),
test AS (FROM dated WHERE ctime >= {START_OF_YESTERDAY})"""

COMBINED_RATINGS = f"""
WITH {RATINGS}
SELECT media_id, mid, score, bool_or(is_long) AS in_long, bool_or(NOT is_long) AS in_short
FROM rating_rows WHERE mid IS NOT NULL GROUP BY ALL"""

LATEST_RATINGS = f"""
WITH {RATINGS}
SELECT DISTINCT ON (mid, media_id) mid, media_id, score, ctime, review_id FROM rating_rows
WHERE media_id IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL
ORDER BY ctime DESC NULLS LAST, review_id DESC NULLS LAST, score DESC"""

MEDIA_SCORES = f"""
WITH {RATINGS}
SELECT media_id, count(*) AS rating_count, avg(score) AS mean_score
FROM ratings GROUP BY media_id"""

GENRE_CHARTS = f"""
WITH {MEDIA_GENRES}
SELECT type_name, media_id, rating_count, mean_score, (row_number() OVER (
    PARTITION BY type_name ORDER BY mean_score DESC, rating_count DESC, media_id))::INT AS rank
FROM ({MEDIA_SCORES}) JOIN media_genres USING (media_id)
WHERE rating_count >= 5 QUALIFY rank <= 10"""

RATER_COUNTS = f"""
WITH {RATINGS}
SELECT media_id, count(*) AS row_count, count(DISTINCT mid) AS raters FROM rating_rows
WHERE media_id IS NOT NULL AND mid IS NOT NULL GROUP BY ROLLUP (media_id)"""

BASELINE_ERRORS = f"""
WITH {RATINGS},
predicted AS (
    SELECT score, (SELECT avg(score) FROM train) AS global_mean,
           (SELECT avg(score) FROM train WHERE train.media_id = test.media_id) AS media_mean,
           (SELECT avg(score) FROM train WHERE train.mid = test.mid) AS user_mean
    FROM test
    UNION ALL SELECT NULL, NULL, NULL, NULL)
SELECT model, count(prediction) AS test_count, sqrt(avg((score - prediction) ** 2)) AS rmse
FROM predicted UNPIVOT INCLUDE NULLS (prediction FOR model IN (global_mean, media_mean, user_mean))
GROUP BY model"""

POPULARITY_HITS = f"""
WITH {RATINGS},
targets AS (SELECT mid, media_id FROM test WHERE score >= 8 AND mid IN (SELECT mid FROM train)
            EXCEPT SELECT mid, media_id FROM train),
chart AS (SELECT media_id, row_number() OVER (ORDER BY count(*) DESC, media_id) AS place FROM train
          GROUP BY media_id),
rated AS (SELECT DISTINCT mid, place FROM train JOIN chart USING (media_id))
SELECT count(DISTINCT mid) AS user_count, count(*) AS target_count,
       count(*) FILTER (place - (SELECT count(*) FROM rated
           WHERE rated.mid = targets.mid AND rated.place < chart.place) <= 10) AS popular_hits
FROM targets JOIN chart USING (media_id)"""

_NEIGHBORS = f"""{RATINGS},
means AS (SELECT media_id, mid, avg(score) AS value FROM ratings GROUP BY ALL),
vectors AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY media_id)) AS norm FROM means),
pairs AS (
    SELECT a.media_id, b.media_id AS compare_media_id,
           sum(a.value * b.value) / max(a.norm * b.norm) AS cos_sim, count(*) AS co_raters
    FROM vectors a JOIN vectors b USING (mid) WHERE a.media_id <> b.media_id
    GROUP BY ALL HAVING sum(a.value * b.value) > 0),
neighbors AS (
    SELECT *, (row_number() OVER (
        PARTITION BY media_id ORDER BY round(cos_sim, 9) DESC, compare_media_id))::INT AS rank
    FROM pairs QUALIFY rank <= 10)"""

CO_RATING_NEIGHBORS = f"WITH {_NEIGHBORS} FROM neighbors"

CO_RATING_RECOMMENDATIONS = f"""
WITH {_NEIGHBORS},
votes AS (
    SELECT mid, compare_media_id AS media_id, sum(cos_sim * value) AS strength
    FROM means JOIN neighbors USING (media_id) GROUP BY ALL)
SELECT *, (row_number() OVER (
    PARTITION BY mid ORDER BY round(strength, 9) DESC, media_id))::INT AS rank
FROM votes ANTI JOIN means USING (mid, media_id) QUALIFY rank <= 10"""


def _bias_iteration(number: int) -> str:
    bias_aggs = "count(*) AS n, sum(score - (SELECT avg(score) FROM ratings) - bias) / (count(*) + 10)"
    return f"""
media_{number}(media_id, n, bias) AS (
    SELECT media_id, {bias_aggs} FROM ratings JOIN users_{number - 1} USING (mid) GROUP BY media_id),
users_{number}(mid, n, bias) AS (
    SELECT mid, {bias_aggs} FROM ratings JOIN media_{number} USING (media_id) GROUP BY mid)"""


BIASES = f"""
WITH {RATINGS},
users_0 AS (SELECT DISTINCT mid, 0::DOUBLE AS bias FROM ratings),
{",".join(map(_bias_iteration, range(1, 11)))}
SELECT 'media' AS side, media_id AS id, n AS rating_count, bias FROM media_10
UNION ALL SELECT 'user', * FROM users_10"""

BROKEN_LINKS = f"""
WITH {RATINGS}
SELECT if(is_long, 'long_ratings', 'short_ratings') AS rating_table, count(*) AS row_count,
       count(*) - count(mid) AS without_user,
       count(*) - count(*) FILTER (if(is_long,
           review_id IN (SELECT review_id FROM review_details),
           review_id IN (SELECT review_id FROM short_reviews))) AS without_review,
       count(*) - count(*) FILTER (
           media_id IN (SELECT media_id FROM catalog_main)) AS without_listing
FROM rating_rows GROUP BY is_long"""
