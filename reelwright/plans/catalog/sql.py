"""Expected results of the catalogue jobs as DuckDB SQL, for the default run date."""

_HAN_SEASON_PATTERN = r"第[\x{4e00}-\x{9fa5}]+季"
_DIGIT_SEASON_PATTERN = "第[0-9]+季"
_RUN_DATE_FILTER = "create_date = DATE '2018-12-18'"


def _digit_group_to_numeral(group: str) -> str:
    thousands, hundreds, tens, ones = (
        f"({group} // {unit} % 10)" for unit in (1000, 100, 10, 1)
    )
    return f"""(
        if({thousands} > 0, '一二三四五六七八九'[{thousands}] || '千', '')
        || if({hundreds} > 0, '一二三四五六七八九'[{hundreds}] || '百', if({thousands} > 0 AND {tens} + {ones} > 0, '零', ''))
        || if({tens} > 0, '一二三四五六七八九'[{tens}] || '十', if({hundreds} > 0 AND {ones} > 0, '零', ''))
        || if({ones} > 0, '一二三四五六七八九'[{ones}], ''))"""


def _parse_json_list(element_type: str, path: str) -> str:
    elements = "json_extract(if(json_valid(types), types, '[]'), '$[*]')"
    type_check = f"lambda x: coalesce(json_type(x) IN ('{element_type}', 'NULL'), true)"
    return f"""CASE WHEN list_bool_and(list_transform({elements}, {type_check}))
        THEN list_transform({elements}, lambda x: json_extract_string(x, '{path}')) END"""


_NAMES = _parse_json_list("OBJECT", "$.name")
_STRINGS = _parse_json_list("VARCHAR", "$")

_TITLES = f"""
completed AS (
    SELECT *, CASE
        WHEN regexp_matches(name, '{_HAN_SEASON_PATTERN}|{_DIGIT_SEASON_PATTERN}') THEN name
        WHEN regexp_matches(alias, '{_HAN_SEASON_PATTERN}')
            THEN name || ' ' || regexp_extract(alias, '{_HAN_SEASON_PATTERN}')
        WHEN regexp_matches(alias, '{_DIGIT_SEASON_PATTERN}')
            THEN name || ' ' || regexp_extract(alias, '{_DIGIT_SEASON_PATTERN}')
        ELSE name END AS title
    FROM catalog_critic),
numbered AS (
    SELECT title, regexp_extract(title, '{_DIGIT_SEASON_PATTERN}') AS marker,
           try_cast(marker[2:-2] AS INT) AS n,
           n // 100000000 AS high, n // 10000 % 10000 AS middle, n % 10000 AS low
    FROM (SELECT title FROM catalog_main UNION SELECT title FROM catalog_portal
          UNION SELECT title FROM catalog_video UNION SELECT title FROM completed)),
spelled AS (
    SELECT *, if(high > 0, {_digit_group_to_numeral("high")} || if(middle < 1000, '亿零', '亿'), '')
           || if(middle > 0, {_digit_group_to_numeral("middle")} || if(low < 1000, '万零', '万'), '')
           || {_digit_group_to_numeral("low")} AS numeral
    FROM numbered),
real_titles AS (
    SELECT title, if(n IS NULL, title, replace(
        title, marker, '第' || if(n BETWEEN 10 AND 19, numeral[2:], numeral) || '季')) AS real_title
    FROM spelled),
main AS (FROM catalog_main LEFT JOIN real_titles USING (title)),
portal AS (FROM catalog_portal LEFT JOIN real_titles USING (title)),
video AS (FROM catalog_video LEFT JOIN real_titles USING (title)),
critic AS (FROM completed LEFT JOIN real_titles USING (title))"""

_DEDUPLICATED_LISTINGS = f"""{_TITLES},
kept_main AS (
    FROM main SEMI JOIN (
        SELECT create_date, min(season_id) AS season_id FROM main GROUP BY create_date, title
    ) USING (create_date, season_id)),
kept_portal AS (
    FROM portal WHERE region IS NOT NULL AND views IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY create_date, title)),
kept_video AS (FROM video WHERE title IS NOT NULL),
kept_critic AS (
    FROM critic SEMI JOIN (
        SELECT create_date, max(season_id) AS season_id FROM critic
        WHERE rating_value IS NOT NULL GROUP BY create_date, real_title
    ) USING (create_date, season_id)
    WHERE rating_value IS NOT NULL),
kept_titles AS (
    SELECT create_date, real_title FROM kept_main
    UNION SELECT create_date, real_title FROM kept_portal
    UNION SELECT create_date, real_title FROM kept_video
    UNION SELECT create_date, real_title FROM kept_critic)"""

MEDIA_GENRES = f"""
media_genres AS (
    SELECT DISTINCT * FROM (
        SELECT media_id, unnest({_NAMES}) AS type_name FROM catalog_main WHERE {_RUN_DATE_FILTER})
    WHERE type_name IS NOT NULL)"""

NORMALIZED_TITLES = f"""
WITH {_TITLES}
FROM (SELECT title, real_title FROM main UNION SELECT title, real_title FROM portal
      UNION SELECT title, real_title FROM video)
WHERE title IS NOT NULL"""

COMPLETED_TITLES = (
    f"WITH {_TITLES} SELECT id, title AS full_title, real_title FROM critic"
)

MERGED_CATALOG = f"""
WITH {_DEDUPLICATED_LISTINGS}
SELECT real_title AS title, c.season_id AS critic_season_id, c.region AS critic_region, duration,
       lang, rating_count, rating_value, date_published, media_id, is_started, is_finish, total_ep,
       status, danmakus, m.views AS main_views, favorites, m.score AS main_score, score_count,
       can_watch, m.region AS main_region, p.season_id AS portal_season_id,
       p.region AS portal_region, pub_year, p.score AS portal_score, mark_v,
       p.views AS portal_views, p.update_info AS portal_update_info, v.season_id AS video_season_id,
       pub_web, v.update_info AS video_update_info, screen_time, v.score AS video_score
FROM kept_titles
LEFT JOIN kept_main m USING (create_date, real_title)
LEFT JOIN kept_portal p USING (create_date, real_title)
LEFT JOIN kept_video v USING (create_date, real_title)
LEFT JOIN kept_critic c USING (create_date, real_title)
WHERE {_RUN_DATE_FILTER}"""

TITLE_GENRES = f"""
WITH {_DEDUPLICATED_LISTINGS},
lists AS (
    SELECT create_date, real_title, {_NAMES} AS genres FROM kept_main
    UNION ALL SELECT create_date, real_title, {_STRINGS} FROM kept_portal
    UNION ALL SELECT create_date, real_title, {_STRINGS} FROM kept_critic
    UNION ALL SELECT create_date, real_title, regexp_extract_all(types, '[^/]+') FROM kept_video)
SELECT DISTINCT real_title AS title, unnest(genres) AS types FROM lists WHERE {_RUN_DATE_FILTER}"""


def _join_site_listing(site: str, score_column: str = "score") -> str:
    return f"""LEFT JOIN (
    SELECT DISTINCT ON (create_date, real_title)
           create_date, real_title, season_id AS {site}_season_id, {score_column} AS {site}_score
    FROM kept_{site} ORDER BY season_id NULLS LAST, {score_column} DESC NULLS LAST
) USING (create_date, real_title)"""


MASTER_TITLES = f"""
WITH {_DEDUPLICATED_LISTINGS},
latest AS (
    SELECT real_title, max(create_date) AS create_date FROM kept_titles
    WHERE real_title IS NOT NULL AND create_date IN (DATE '2018-12-17', DATE '2018-12-18')
    GROUP BY ALL)
SELECT real_title AS title, * EXCLUDE (real_title, create_date), create_date AS last_seen
FROM latest {_join_site_listing("main")} {_join_site_listing("portal")} {_join_site_listing("video")}
{_join_site_listing("critic", "rating_value")}"""

SCORE_AGREEMENT = f"""
WITH {_DEDUPLICATED_LISTINGS},
chosen AS (
    FROM kept_titles {_join_site_listing("main")} {_join_site_listing("portal")} {_join_site_listing("video")}
    {_join_site_listing("critic", "rating_value")} WHERE {_RUN_DATE_FILTER}),
scores AS (
    SELECT real_title, unnest(range(4)) AS n, unnest(['main', 'portal', 'video', 'critic']) AS site,
           unnest([main_score, portal_score, video_score, critic_score]) AS score
    FROM chosen)
SELECT a.site AS source, b.site AS other_source, count(*) AS title_count,
       avg(a.score - b.score) AS mean_difference,
       nullif(corr(a.score, b.score), 'nan'::DOUBLE) AS correlation
FROM scores a JOIN scores b USING (real_title)
WHERE a.n < b.n AND a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY ALL"""

DUPLICATE_TITLES = """
FROM (
    SELECT 'main' AS source, create_date, title, count(*) AS row_count, min(season_id) AS kept_id,
           greatest(count(DISTINCT season_id), 1) - 1 AS dropped_count
    FROM catalog_main GROUP BY ALL
    UNION ALL
    SELECT 'portal', create_date, title, count(*), max(id), count(DISTINCT id) - 1
    FROM catalog_portal WHERE region IS NOT NULL AND views IS NOT NULL GROUP BY ALL)
WHERE create_date IS NOT NULL AND row_count > 1"""

SOURCE_OVERLAP = f"""
WITH {_TITLES},
listed AS (
    SELECT 'main' AS site, create_date, title AS raw, real_title AS normalized FROM main
    UNION ALL SELECT 'portal', create_date, title, real_title FROM portal
    UNION ALL SELECT 'video', create_date, title, real_title FROM video
    UNION ALL SELECT 'critic', create_date, name, real_title FROM critic),
found AS (
    SELECT stage, list(site) AS sites FROM listed UNPIVOT (title FOR stage IN (raw, normalized))
    WHERE {_RUN_DATE_FILTER} GROUP BY stage, title)
SELECT stage, 'main' IN sites AS in_main, 'portal' IN sites AS in_portal,
       'video' IN sites AS in_video, 'critic' IN sites AS in_critic, count(*) AS title_count
FROM found GROUP BY ALL"""

DAILY_CHANGES = """
WITH states AS (
    SELECT create_date, season_id,
           {'title': min(title), 'finished': max(is_finish), 'watchable': max(can_watch)} AS state
    FROM catalog_main WHERE season_id IS NOT NULL AND create_date IS NOT NULL GROUP BY ALL),
timeline AS (
    SELECT create_date, season_id, state, lag(state) OVER days AS earlier,
           row_number() OVER days AS n
    FROM (SELECT DISTINCT season_id, unnest((SELECT list(DISTINCT create_date) FROM states))
          AS create_date FROM states)
    LEFT JOIN states USING (create_date, season_id)
    WINDOW days AS (PARTITION BY season_id ORDER BY create_date))
SELECT create_date, season_id,
       if(earlier IS NULL, 'added', if(state IS NULL, 'removed', 'changed')) AS change_kind,
       earlier.title AS old_title, state.title AS new_title
FROM timeline WHERE n > 1 AND earlier IS DISTINCT FROM state"""

SIMILAR_TITLES = rf"""
WITH titles AS (
    SELECT title, bool_or(in_main) AS in_main,
           regexp_replace(title, '[ \x{{3000}}]', '', 'g') AS text
    FROM (SELECT title, true AS in_main FROM catalog_main WHERE {_RUN_DATE_FILTER}
          UNION ALL SELECT title, false FROM catalog_portal WHERE {_RUN_DATE_FILTER})
    GROUP BY title),
sets AS (
    SELECT *, list_distinct([text[i:i + 1] FOR i IN range(1, length(text))]) AS grams FROM titles),
grams AS (SELECT title, in_main, len(grams) AS size, unnest(grams) AS gram FROM sets)
SELECT p.title AS portal_title, m.title AS main_title, count(*) / sqrt(p.size * m.size) AS cos_sim
FROM grams p JOIN grams m USING (gram) WHERE m.in_main AND NOT p.in_main
GROUP BY p.title, p.size, m.title, m.size HAVING round(cos_sim, 9) >= 0.7"""

SERIES_TOTALS = f"""
WITH seasons AS (
    SELECT min(title) AS title, max(views) AS views, max(favorites) AS favorites FROM catalog_main
    WHERE {_RUN_DATE_FILTER} AND season_id IS NOT NULL AND title IS NOT NULL GROUP BY season_id)
SELECT trim(regexp_replace(title, '{_DIGIT_SEASON_PATTERN}|{_HAN_SEASON_PATTERN}', ''), ' ') AS series,
       count(*) AS season_count, coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(favorites), 0)::BIGINT AS total_favorites
FROM seasons GROUP BY ALL"""

# Recursively traverses the edges in ``links(a, b)`` from every node in ``nodes(id)``.
CONNECTED_COMPONENTS = """
reached(id, node) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON a = node)
SELECT id AS season_id, min(node) AS group_id, count(*) AS group_size FROM reached GROUP BY id"""

ALIAS_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT season_id AS id FROM catalog_critic WHERE season_id IS NOT NULL),
names AS (
    SELECT DISTINCT season_id,
           trim(unnest(list_append(string_split(alias, '/'), name)), ' ') AS label
    FROM catalog_critic WHERE season_id IS NOT NULL),
links AS (
    SELECT DISTINCT x.season_id AS a, y.season_id AS b FROM names x JOIN names y USING (label)
    WHERE label <> ''),
{CONNECTED_COMPONENTS}"""
