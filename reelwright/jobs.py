"""Registry of the batch and streaming jobs exposed by the CLI."""

from reelwright.plans.catalog import audits, merge, titles
from reelwright.plans.ingest import catch_up, daily, quality
from reelwright.plans.ratings import (
    co_rating,
    evaluation,
    factors,
    links,
    prepare,
    statistics,
)
from reelwright.plans.recommend import agreement, nightly, refresh, shelves
from reelwright.plans.tags import embedded, features, neighbors, pairs, related
from reelwright.plans.text import clouds, insights, segmenting
from reelwright.plans.transfer import tables
from reelwright.plans.vectors import approximate, exact
from reelwright.streaming import loads, replay, summaries

# Each is called as ``job(spark, source, **options)`` and returns a DataFrame.
BATCH_JOBS = (
    # Review ingest
    daily.ingest_reviews_daily,
    daily.backfill_reviews,
    catch_up.load_arrived_reviews,
    catch_up.ingest_reviews_with_restart,
    quality.quarantine_documents,
    quality.validate_review_documents,
    quality.orphan_review_details,
    quality.audit_daily_ingest,
    # Catalogues
    merge.merge_catalogs,
    merge.catalog_title_types,
    merge.update_master_titles,
    merge.merge_catalogs_one_per_title,
    titles.normalize_season_titles,
    titles.complete_titles_from_alias,
    titles.series_rollup,
    titles.catalog_near_titles,
    titles.title_alias_groups,
    audits.audit_catalog_dedup,
    audits.catalog_source_overlap,
    audits.catalog_score_agreement,
    audits.catalog_daily_changes,
    # Review text mining
    clouds.review_word_clouds,
    clouds.warehouse_word_clouds,
    clouds.word_cloud_one_day,
    clouds.update_word_clouds,
    clouds.word_cloud_incremental,
    clouds.word_cloud_by_type,
    clouds.word_cloud_letter_runs,
    segmenting.segment_reviews,
    segmenting.segment_reviews_most_probable,
    segmenting.train_review_lexicon,
    segmenting.segment_reviews_statistical,
    segmenting.segmentation_accuracy,
    segmenting.lexicon_word_occurrences,
    segmenting.compare_segmentation_modes,
    segmenting.new_word_candidates,
    insights.media_keywords,
    insights.similar_media_by_review_words,
    insights.trending_words,
    insights.words_by_score,
    insights.frequent_words_approx,
    # Tags
    features.tag_vocabulary,
    features.item_tag_weights,
    pairs.similar_items_tfidf,
    pairs.similar_items_cvidf,
    pairs.similar_items_tfidf_to_files,
    pairs.similar_items_bucketed,
    pairs.similar_items_for_new_seasons,
    neighbors.similar_items_top_k,
    neighbors.similar_items_approx,
    neighbors.similar_items_pruned,
    neighbors.similar_item_groups,
    related.related_tags,
    related.audit_tag_spellings,
    embedded.similar_items_word2vec,
    embedded.similar_item_candidates_word2vec,
    embedded.similar_items_word2vec_top_k,
    embedded.tag_and_item_vectors,
    # Dense vectors
    exact.vector_cosine_pairs,
    exact.vector_distance_pairs,
    exact.vector_nearest_neighbors,
    approximate.vector_projection_buckets,
    approximate.vector_distance_pairs_approx,
    approximate.vector_nearest_neighbors_approx,
    # Ratings
    prepare.union_ratings,
    prepare.split_ratings,
    prepare.upsert_latest_ratings,
    links.audit_rating_links,
    statistics.top_rated_media_per_type,
    statistics.rating_baseline_rmse,
    statistics.rating_biases,
    statistics.distinct_raters_approx,
    co_rating.similar_media_by_co_rating,
    co_rating.recommend_by_co_rating,
    factors.als_factors,
    factors.similar_media_als,
    factors.similar_media_als_top_k,
    factors.als_top_media_per_user,
    factors.als_top_users_per_media,
    factors.recommend_from_saved_model,
    factors.als_recommend_for_active_users,
    factors.recommend_to_new_users,
    evaluation.als_holdout_predictions,
    evaluation.als_tuning,
    evaluation.recommendation_hit_rate,
    # Recommendations
    shelves.watchable_similar_titles,
    shelves.recommend_by_tags,
    shelves.hybrid_recommendations,
    agreement.tag_similarity_vs_ratings,
    refresh.run_similarity_jobs,
    refresh.refresh_similarity_tables,
    nightly.run_nightly_jobs,
    # Transfers
    tables.export_table,
    tables.refill_table,
    tables.export_table_to_database,
    tables.read_ratings_by_user_range,
    # Stored tables replayed through the streaming jobs
    replay.stream_ingest_short_reviews,
    replay.stream_ingest_long_reviews,
    replay.stream_word_cloud,
    replay.stream_daily_review_counts,
    replay.stream_rating_summary,
    replay.stream_catalog_upsert,
)

# Each is called as ``start(landing_zone, **options)`` and returns an active streaming query.
STREAMING_JOBS = (
    loads.start_short_review_load,
    loads.start_long_review_load,
    summaries.start_word_cloud,
    summaries.start_daily_review_counts,
    summaries.start_rating_summary,
    summaries.start_portal_state,
)
