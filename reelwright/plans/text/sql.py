"""DuckDB reference queries for the text jobs, using the default run date."""

from reelwright.plans.catalog.sql import MEDIA_GENRES
from reelwright.plans.ingest.sql import LOCAL_DAY, NEW_REVIEWS, START_OF_YESTERDAY

_HAN = r"[\x{4e00}-\x{9fa5}]"
_LONG = "SELECT 'long' AS kind, * FROM longs"
_SHORT = "SELECT 'short' AS kind, * FROM shorts"


def _segmentation_ctes(reviews_sql: str) -> str:
    """Build the ``matches``, ``cut`` (longest-match tokens) and ``words`` (content words) CTEs.

    The recursion starts from matches that no earlier match overlaps, then advances from each
    selected match to the next non-overlapping one.
    """
    return rf"""
WITH RECURSIVE {NEW_REVIEWS},
texts AS (SELECT kind || _id AS doc, * FROM ({reviews_sql})),
starts AS (
    SELECT doc, start,
           substr(comment_detail, start, (SELECT max(length(word)) FROM lexicon)) AS ahead
    FROM (SELECT doc, comment_detail, unnest(range(1, length(comment_detail) + 1)) AS start
          FROM texts)),
matches AS (
    SELECT doc, start, word FROM starts
    JOIN lexicon ON left(ahead, 1) = left(word, 1) AND starts_with(ahead, word)),
longest AS (SELECT doc, start, max(word) AS word, start + length(max(word)) AS stop FROM matches
            GROUP BY doc, start),
steps AS MATERIALIZED (
    SELECT a.*, b.start AS next_start
    FROM longest a ASOF LEFT JOIN longest b ON a.doc = b.doc AND a.stop <= b.start),
taken(doc, start) AS (
    SELECT doc, start FROM longest
    QUALIFY start >= coalesce(max(stop) OVER (
        PARTITION BY doc ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    UNION
    SELECT doc, next_start FROM taken JOIN steps USING (doc, start)),
cut AS (SELECT doc, start, word FROM taken JOIN longest USING (doc, start)),
words AS (
    SELECT * EXCLUDE (comment_detail) FROM cut JOIN lexicon USING (word) JOIN texts USING (doc)
    WHERE length(word) > 1 AND NOT regexp_matches(word, ' |^[\s\pZ]+$')
      AND pos NOT IN ('w', 'ns', 'r', 'u', 'e') AND word NOT IN (FROM stop_words))"""


def _top_ten(group_keys: str) -> str:
    return f"""GROUP BY {group_keys}, word
QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY word_num DESC, word) <= 10"""


_WEIGHTS = """
counts AS (SELECT media_id, word, count(*) AS word_num FROM words WHERE media_id IS NOT NULL
           GROUP BY ALL),
weights AS (
    SELECT *, word_num * ln(((SELECT count(DISTINCT media_id) FROM counts) + 1)
                            / (count(*) OVER (PARTITION BY word) + 1)) AS weight
    FROM counts QUALIFY weight > 0)"""

_CLOUDS_BY_KIND = f"""
SELECT kind, media_id, word, count(*) AS word_num FROM words WHERE media_id IS NOT NULL
{_top_ten("kind, media_id")}"""

WORD_CLOUDS = (
    _segmentation_ctes(f"{_LONG} UNION ALL BY NAME {_SHORT}") + _CLOUDS_BY_KIND
)

ONE_DAY_WORD_CLOUDS = _segmentation_ctes("FROM new_reviews") + _CLOUDS_BY_KIND

LONG_REVIEW_WORD_CLOUDS = f"""{_segmentation_ctes(_LONG)}
SELECT media_id, word, count(*) AS word_num FROM words WHERE media_id IS NOT NULL
{_top_ten("media_id")}"""

RUNNING_WORD_CLOUDS = f"""{_segmentation_ctes(_SHORT)}
SELECT media_id, word, count(*) AS word_num,
       count(*) FILTER (ctime >= {START_OF_YESTERDAY}) AS new_num
FROM words WHERE media_id IS NOT NULL {_top_ten("media_id")}"""

GENRE_WORD_CLOUDS = f"""{_segmentation_ctes(_LONG)}, {MEDIA_GENRES}
SELECT type_name, word, count(*) AS word_num FROM words JOIN media_genres USING (media_id)
{_top_ten("type_name")}"""

LETTER_RUN_WORD_CLOUDS = rf"""
SELECT source, word, count(*) AS word_num
FROM (SELECT source, lower(unnest(regexp_extract_all(text, '\pL\pL+'))) AS word FROM documents)
WHERE source IS NOT NULL AND word NOT IN (SELECT lower(word) FROM stop_words)
{_top_ten("source")}"""

DOMINANT_WORDS = f"""{_segmentation_ctes(f"{_LONG} UNION ALL BY NAME {_SHORT}")}
SELECT word, count(*) AS word_num FROM words GROUP BY word
QUALIFY word_num * 1000 >= sum(word_num) OVER ()"""

SEGMENTED_REVIEWS = f"""{_segmentation_ctes(_SHORT)},
covered AS (SELECT doc, unnest(range(start, start + length(word))) AS start FROM cut),
pieces AS (
    FROM cut
    UNION ALL SELECT doc, start, ahead[1] FROM starts ANTI JOIN covered USING (doc, start)),
tagged AS (
    SELECT doc, list(word ORDER BY start) AS tokens, list(coalesce(pos, '') ORDER BY start) AS tags
    FROM pieces LEFT JOIN lexicon USING (word) GROUP BY doc),
kept AS (SELECT doc, list(word ORDER BY start) AS content FROM words GROUP BY doc)
SELECT _id, coalesce(tokens, []) AS tokens, coalesce(tags, []) AS pos_tags,
       coalesce(content, []) AS words
FROM texts LEFT JOIN tagged USING (doc) LEFT JOIN kept USING (doc)"""

MEDIA_KEYWORDS = f"""{_segmentation_ctes(_SHORT)}, {_WEIGHTS}
SELECT *, (row_number() OVER (
    PARTITION BY media_id ORDER BY round(weight, 9) DESC, word))::INT AS rank
FROM weights QUALIFY rank <= 10"""

WORD_NEIGHBORS = f"""{_segmentation_ctes(_LONG)}, {_WEIGHTS},
units AS (
    SELECT media_id, word,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY media_id)) AS weight
    FROM weights),
pairs AS (
    SELECT a.media_id, b.media_id AS compare_media_id, sum(a.weight * b.weight) AS cos_sim
    FROM units a JOIN units b USING (word) WHERE a.media_id <> b.media_id GROUP BY ALL)
SELECT *, (row_number() OVER (
    PARTITION BY media_id ORDER BY round(cos_sim, 9) DESC, compare_media_id))::INT AS rank
FROM pairs QUALIFY rank <= 10"""

TRENDING_WORDS = f"""{_segmentation_ctes(_SHORT)}
SELECT word, count(*) FILTER (day = DATE '2018-12-17') AS day_num,
       count(*) FILTER (day BETWEEN DATE '2018-12-10' AND DATE '2018-12-16') AS week_num,
       7 * day_num / (week_num + 7) AS lift
FROM (SELECT word, {LOCAL_DAY} AS day FROM words)
GROUP BY word HAVING day_num > 0 ORDER BY lift DESC, word LIMIT 100"""

WORD_SCORES = f"""{_segmentation_ctes(_SHORT)}
SELECT word, count(*) AS review_count, avg(score) AS mean_score
FROM (SELECT doc, word, max(score) AS score FROM words JOIN short_ratings USING (review_id)
      WHERE score IS NOT NULL GROUP BY ALL)
GROUP BY word HAVING review_count >= 5"""

WORD_OCCURRENCES = f"""{_segmentation_ctes(_LONG)}
SELECT word, pos, count(*) AS occurrences, count(DISTINCT doc) AS review_count
FROM matches JOIN lexicon USING (word) GROUP BY ALL"""

_HAN_GRAMS = f"""
runs AS (SELECT _id, unnest(regexp_extract_all(content, '{_HAN}+')) AS run FROM short_reviews),
grams AS (
    SELECT _id, unnest([run[i:i + n] FOR n IN range(4) IF i + n <= length(run)]) AS gram
    FROM (SELECT *, unnest(range(1, length(run) + 1)) AS i FROM runs))"""

SEGMENTATION_MODES = rf"""{_segmentation_ctes(_SHORT)}, {_HAN_GRAMS},
tokens AS (
    SELECT 'letters' AS mode, unnest(regexp_extract_all(content, '\pL+')) AS token
    FROM short_reviews
    UNION ALL SELECT 'bigrams', gram FROM grams WHERE length(gram) = 2
    UNION ALL SELECT 'longest', word FROM cut
    UNION ALL SELECT 'all_matches', word FROM matches
    UNION ALL SELECT unnest(['letters', 'bigrams', 'longest', 'all_matches']), NULL)
SELECT mode, count(token) AS token_count, count(DISTINCT token) AS distinct_tokens,
       avg(length(token)) AS mean_length
FROM tokens GROUP BY mode"""

NEW_WORDS = f"""
WITH {_HAN_GRAMS},
counts AS (SELECT gram, count(*) AS occurrences, count(DISTINCT _id) AS review_count FROM grams
           GROUP BY gram)
SELECT g.*, g.occurrences / greatest(head.occurrences, tail.occurrences) AS cohesion
FROM counts g JOIN counts head ON head.gram = g.gram[:-2] JOIN counts tail ON tail.gram = g.gram[2:]
WHERE g.review_count >= 5 AND g.gram NOT IN (SELECT word FROM lexicon)"""
