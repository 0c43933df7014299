"""DuckDB reference queries for the tag jobs, using the default run date."""

from reelwright.plans.catalog.sql import CONNECTED_COMPONENTS

_UINT32_MODULUS = 1 << 32


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor} % {_UINT32_MODULUS})"


def _rotate_left(value: str, bits: int) -> str:
    return (
        f"(({value}) * {_UINT32_MODULUS + 1} // {1 << (32 - bits)} % {_UINT32_MODULUS})"
    )


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


# Each tag's MurmurHash3 (x86, 32 bits, seed 42), truncated to the low 18 bits.
_FEATURES = f"""
bytes AS (
    SELECT tag, [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(tag), '..')] AS bytes
    FROM (SELECT DISTINCT tag FROM tags)),
blocks AS (
    SELECT tag, len(bytes) AS size, [
        coalesce(list_sum([bytes[i + j] * (1::HUGEINT << (8 * j)) FOR j IN range(4)]), 0)
        FOR i IN range(1, len(bytes) + 2, 4)] AS blocks
    FROM bytes),
mixed AS (
    SELECT tag,
           list_reduce(list_prepend(42::HUGEINT, blocks[:-2]), lambda h, block:
               ({_rotate_left(f"xor(h, {_murmur3_mix_block('block')})", 13)} * 5
                + {0xE6546B64}) % {_UINT32_MODULUS}) AS h1,
           xor(xor(h1, {_murmur3_mix_block("blocks[-1]")}), size) AS h2
    FROM blocks),
features AS (
    SELECT tag, (xor(h4, h4 >> 16) % 262144)::INT AS feature_index
    FROM (SELECT tag, {_multiply_uint32("xor(h2, h2 >> 16)", 0x85EBCA6B)} AS h3,
                 {_multiply_uint32("xor(h3, h3 >> 13)", 0xC2B2AE35)} AS h4 FROM mixed))"""


def _tag_ctes(split_expr: str = "string_split(metadata, ',')") -> str:
    return f"""
lists AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, metadata FROM item_tags WHERE metadata IS NOT NULL),
tags AS (SELECT row_no, id, unnest({split_expr}) AS tag FROM lists),
vocabulary AS (
    SELECT tag, (row_number() OVER (ORDER BY count(*) DESC, tag) - 1)::INT AS tag_index,
           count(*) AS tag_count, count(DISTINCT row_no) AS doc_freq,
           ln(((SELECT count(*) FROM lists) + 1) / (doc_freq + 1)) AS idf
    FROM tags GROUP BY tag)"""


def _similarity_ctes(
    terms_query: str = "SELECT *, tag AS term FROM tags", counted: str = "true"
) -> str:
    """Build the ``row_pairs`` and ``similarities`` CTEs.

    Document frequencies are computed over the rows matching the ``counted`` predicate.
    """
    return f"""
terms AS (SELECT row_no, id, term, count(*) AS tf FROM ({terms_query}) GROUP BY ALL),
weights AS (
    SELECT *, tf * ln(((SELECT count(*) FROM lists WHERE {counted}) + 1)
                      / (count(*) FILTER ({counted}) OVER (PARTITION BY term) + 1)) AS weight
    FROM terms QUALIFY weight > 0),
units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY row_no)) AS unit FROM weights),
row_pairs AS (
    SELECT a.id AS season_id, b.id AS compare_season_id, sum(a.unit * b.unit) AS cos_sim
    FROM units a JOIN units b USING (term) WHERE a.id <> b.id
    GROUP BY a.row_no, a.id, b.row_no, b.id),
similarities AS (
    SELECT season_id, compare_season_id, max(cos_sim) AS cos_sim FROM row_pairs GROUP BY ALL)"""


_HASHED = "SELECT *, feature_index AS term FROM tags JOIN features USING (tag)"
_IN_VOCABULARY = "SELECT *, tag AS term FROM tags JOIN vocabulary USING (tag) WHERE"
_SPLIT_WITHOUT_TRAILING = (
    "if(regexp_full_match(metadata, ',+'), [], string_split(rtrim(metadata, ','), ','))"
)

SIMILARITIES = f"{_tag_ctes()}, {_similarity_ctes()}"
NEIGHBOR_RANK = """(row_number() OVER (
    PARTITION BY season_id ORDER BY round(cos_sim, 9) DESC, compare_season_id))::INT"""

VOCABULARY = f"WITH {_tag_ctes()} FROM vocabulary WHERE tag_index < 262144"

TAG_WEIGHTS = f"""
WITH {_tag_ctes()}, {_FEATURES}
SELECT id, tag, feature_index, count(*) AS tf, tf * idf AS weight
FROM tags JOIN vocabulary USING (tag) JOIN features USING (tag)
WHERE id IS NOT NULL GROUP BY row_no, id, tag, feature_index, idf"""

HASHED_PAIRS = (
    f"WITH {_tag_ctes()}, {_FEATURES}, {_similarity_ctes(_HASHED)} FROM row_pairs"
)

HASHED_PAIRS_WITHOUT_TRAILING_TAGS = f"""
WITH {_tag_ctes(_SPLIT_WITHOUT_TRAILING)}, {_FEATURES}, {_similarity_ctes(_HASHED)} FROM row_pairs"""

COUNTED_PAIRS = f"""
WITH {_tag_ctes()}, {_similarity_ctes(f"{_IN_VOCABULARY} tag_index < 262144")} FROM row_pairs"""

TOP_NEIGHBORS = f"""
WITH {SIMILARITIES} SELECT *, {NEIGHBOR_RANK} AS rank FROM similarities QUALIFY rank <= 10"""

NEAR_IDENTICAL_PAIRS = (
    f"WITH {SIMILARITIES} FROM similarities WHERE round(cos_sim, 9) >= 0.8"
)

NEIGHBORHOOD_PROFILES = f"""
WITH {SIMILARITIES}
SELECT season_id, count(*) AS neighbor_count, max(cos_sim) AS max_cos_sim,
       avg(cos_sim) AS mean_cos_sim
FROM similarities GROUP BY season_id"""

_IS_UNCOMMON = "doc_freq <= 10 OR doc_freq <= (SELECT count(*) FROM lists) / 100"

PAIRS_BY_UNCOMMON_TAGS = f"""
WITH {_tag_ctes()},
{_similarity_ctes(f"{_IN_VOCABULARY} {_IS_UNCOMMON}")}
SELECT s.*, count(DISTINCT a.term) AS shared_tags
FROM similarities s JOIN terms a ON a.id = season_id
JOIN terms b ON b.id = compare_season_id AND b.term = a.term
WHERE round(cos_sim, 9) >= 0.3 GROUP BY ALL"""

NEW_SEASON_PAIRS = f"""
WITH {_tag_ctes()},
debuts AS (SELECT season_id AS debut FROM catalog_main WHERE season_id IS NOT NULL
           GROUP BY season_id HAVING min(create_date) = DATE '2018-12-18'),
{_similarity_ctes(counted="id IS NULL OR id NOT IN (FROM debuts)")}
FROM similarities WHERE season_id IN (FROM debuts) OR compare_season_id IN (FROM debuts)"""

SIMILARITY_GROUPS = f"""
WITH RECURSIVE {SIMILARITIES},
nodes AS (SELECT id FROM lists WHERE id IS NOT NULL),
links AS MATERIALIZED (
    SELECT season_id AS a, compare_season_id AS b FROM similarities WHERE round(cos_sim, 9) >= 0.5),
{CONNECTED_COMPONENTS}"""

RELATED_TAGS = f"""
WITH {_tag_ctes()},
tagged AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT id, tag FROM tags WHERE id IS NOT NULL)),
pairs AS (
    SELECT a.tag, b.tag AS related_tag, count(*) AS shared_items,
           count(*) / sqrt(a.n * b.n) AS cos_sim
    FROM tagged a JOIN tagged b USING (id) WHERE a.tag <> b.tag
    GROUP BY a.tag, a.n, b.tag, b.n HAVING shared_items >= 2)
SELECT *, (row_number() OVER (
    PARTITION BY tag ORDER BY round(cos_sim, 9) DESC, related_tag))::INT AS rank
FROM pairs QUALIFY rank <= 10"""

SPELLING_VARIANTS = f"""
WITH {_tag_ctes()}
SELECT tag, doc_freq, first(tag) OVER alike AS usual_tag, max(doc_freq) OVER alike AS usual_doc_freq
FROM vocabulary WINDOW alike AS (PARTITION BY lower(trim(tag, ' ')) ORDER BY doc_freq DESC, tag)
QUALIFY tag <> usual_tag"""
