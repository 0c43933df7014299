"""Explicit schemas for all input tables, so reads can skip schema inference."""

_RATINGS = "review_id bigint, media_id bigint, mid bigint, score int, ctime int"

SCHEMAS = {
    "item_tags": "id bigint, metadata string",
    "long_ratings": _RATINGS,
    "short_ratings": _RATINGS,
    "review_summaries": "_id string, ctime int, crawled_at timestamp_ntz",
    "review_details": """
        _id string, review_id bigint, media_id string, comment_detail string,
        crawled_at timestamp_ntz""",
    "short_reviews": """
        _id string, review_id bigint, content string, ctime int, crawled_at timestamp_ntz""",
    "catalog_main": """
        season_id bigint, title string, media_id bigint, is_started int, is_finish int,
        total_ep int, status int, danmakus bigint, views bigint, favorites bigint, score double,
        score_count bigint, can_watch int, region string, types string, create_date date""",
    "catalog_portal": """
        id bigint, season_id string, title string, region string, views bigint, pub_year int,
        score double, mark_v string, update_info string, types string, create_date date""",
    "catalog_video": """
        season_id string, title string, pub_web string, update_info string, screen_time string,
        score double, types string, create_date date""",
    "catalog_critic": """
        id bigint, season_id bigint, name string, alias string, region string, duration string,
        lang string, rating_count bigint, rating_value double, date_published string,
        types string, create_date date""",
    "lexicon": "word string, pos string, freq bigint",
    "stop_words": "word string",
    "tagged_sentences": """
        sentence_id bigint, subset string, tokens array<struct<word: string, pos: string>>""",
    "embeddings": "vec_id bigint, embedding array<float>",
    "documents": "doc_id bigint, text string, source string",
}
