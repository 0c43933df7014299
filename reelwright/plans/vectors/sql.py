"""DuckDB reference queries for the exact vector searches."""

_PAIRS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
pairs AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS compare_vec_id, list_distance(a.v, b.v) AS euclidean_distance,
           if(list_dot_product(a.v, b.v) > 0, list_cosine_similarity(a.v, b.v), NULL) AS cos_sim
    FROM vectors a JOIN vectors b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id)"""

POSITIVE_COSINES = (
    f"{_PAIRS} SELECT vec_id, compare_vec_id, cos_sim FROM pairs WHERE cos_sim > 0"
)

CLOSE_PAIRS = (
    f"{_PAIRS} SELECT * EXCLUDE (cos_sim) FROM pairs WHERE euclidean_distance < 1.1"
)

COSINE_NEIGHBORS = f"""{_PAIRS}
SELECT vec_id, compare_vec_id, cos_sim, (row_number() OVER (
    PARTITION BY vec_id ORDER BY round(cos_sim, 9) DESC, compare_vec_id))::INT AS rank
FROM pairs WHERE cos_sim > 0 QUALIFY rank <= 10"""

DISTANCE_NEIGHBORS = f"""{_PAIRS}
SELECT vec_id, compare_vec_id, euclidean_distance, (row_number() OVER (
    PARTITION BY vec_id ORDER BY euclidean_distance, compare_vec_id))::INT AS rank
FROM pairs QUALIFY rank <= 10"""
