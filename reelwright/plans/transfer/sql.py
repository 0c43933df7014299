"""DuckDB reference queries for the transfer jobs."""

EXPORTED_CATALOG = "SELECT * FROM catalog_main"

USER_RANGES = """
SELECT least(greatest((coalesce(mid, 0) - 1000000) // 400000, 0), 9)::INT AS range_no,
       count(*) AS row_count, min(mid) AS min_mid, max(mid) AS max_mid
FROM short_ratings GROUP BY ALL"""
