"""DuckDB reference queries for the recommendation jobs, using the default run date."""

from reelwright.plans.ratings.sql import RATINGS
from reelwright.plans.tags.sql import NEIGHBOR_RANK, SIMILARITIES

_SEASON_SCORES = f"""{RATINGS},
rated AS (
    SELECT mid, season_id, max(r.score) >= 8 AS liked, avg(DISTINCT r.score) AS value
    FROM ratings r JOIN catalog_main USING (media_id) WHERE season_id IS NOT NULL GROUP BY ALL)"""

WATCHABLE_NEIGHBORS = f"""
WITH {SIMILARITIES},
listed AS (
    SELECT season_id AS id, min(title) AS title, bool_or(can_watch = 1) AS watchable
    FROM catalog_main WHERE create_date = DATE '2018-12-18' AND title IS NOT NULL GROUP BY ALL)
SELECT season_id, a.title, compare_season_id, b.title AS compare_title, cos_sim,
       {NEIGHBOR_RANK} AS rank
FROM similarities JOIN listed a ON a.id = season_id JOIN listed b ON b.id = compare_season_id
WHERE b.watchable QUALIFY rank <= 10"""

TAG_RECOMMENDATIONS = f"""
WITH {SIMILARITIES}, {_SEASON_SCORES},
neighbors AS (FROM similarities QUALIFY {NEIGHBOR_RANK} <= 10),
votes AS (
    SELECT mid, compare_season_id AS season_id, sum(cos_sim) AS strength
    FROM rated JOIN neighbors USING (season_id) WHERE liked GROUP BY ALL)
SELECT *, (row_number() OVER (
    PARTITION BY mid ORDER BY round(strength, 9) DESC, season_id))::INT AS rank
FROM votes ANTI JOIN rated USING (mid, season_id) QUALIFY rank <= 10"""

SCORE_GAPS_BY_SIMILARITY = f"""
WITH {SIMILARITIES}, {_SEASON_SCORES},
gaps AS (
    SELECT a.season_id, b.season_id AS compare_season_id, abs(a.value - b.value) AS gap
    FROM rated a JOIN rated b USING (mid))
SELECT least(floor(round(10 * cos_sim, 8)), 9)::INT AS band,
       count(DISTINCT (season_id, compare_season_id)) AS pair_count,
       count(gap) AS co_rating_count, avg(gap) AS mean_gap
FROM similarities LEFT JOIN gaps USING (season_id, compare_season_id)
WHERE season_id < compare_season_id AND season_id IN (SELECT season_id FROM rated)
  AND compare_season_id IN (SELECT season_id FROM rated)
GROUP BY band"""
