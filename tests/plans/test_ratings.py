"""Test the rating jobs that do not require a trained model."""

import math
from collections import Counter

import pytest

from reelwright.operators.models import biases
from reelwright.plans.ratings import co_rating, links, prepare, sql, statistics
from reelwright.sources.inputs import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    make_source,
)

EXPECTED = {
    prepare.union_ratings: sql.COMBINED_RATINGS,
    prepare.upsert_latest_ratings: sql.LATEST_RATINGS,
    links.audit_rating_links: sql.BROKEN_LINKS,
    statistics.top_rated_media_per_type: sql.GENRE_CHARTS,
    statistics.rating_baseline_rmse: sql.BASELINE_ERRORS,
    statistics.rating_biases: sql.BIASES,
    co_rating.similar_media_by_co_rating: sql.CO_RATING_NEIGHBORS,
    co_rating.recommend_by_co_rating: sql.CO_RATING_RECOMMENDATIONS,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_reference_sql(check_job, job):
    check_job(job)


def test_split_is_complete_unbiased_and_independent_of_row_order(spark, folder):
    split = collect_rows(prepare.split_ratings(spark, folder))
    ratings = run_sql(f"WITH {sql.RATINGS} FROM ratings", folder)
    assert_same_rows([row[:3] for row in split], collect_rows(ratings))
    for key_slice in (slice(0), slice(0, 1), slice(1, 2), slice(2, 3)):
        test_counts = Counter(row[key_slice] for row in split if row[3] == "test")
        for group, count in Counter(row[key_slice] for row in split).items():
            assert abs(test_counts[group] - 0.2 * count) <= 5 + 2.4 * math.sqrt(count)
    tables = {name: read_table(spark, folder, name) for name in prepare.RATING_TABLES}
    shuffled = {name: df.repartition(5) for name, df in tables.items()}
    assert_same_rows(collect_rows(prepare.split_ratings(spark, shuffled)), split)


def test_rating_upserts_are_independent_of_batch_order(spark, awkward, warehouse):
    for name in prepare.RATING_TABLES:
        latest_df = prepare.merge_latest_ratings(
            read_table(spark, awkward, name), warehouse
        )
    assert_matches_sql(latest_df, sql.LATEST_RATINGS, awkward)


def test_biases_are_unaffected_by_heavy_user_threshold(spark, awkward, monkeypatch):
    monkeypatch.setattr(biases, "PROLIFIC_RATINGS", 12)
    assert_matches_sql(statistics.rating_biases(spark, awkward), sql.BIASES, awkward)


def test_approx_distinct_rater_counts_are_within_tolerance(spark, folder):
    exact = {
        media_id: counts
        for media_id, *counts in collect_rows(run_sql(sql.RATER_COUNTS, folder))
    }
    estimates = collect_rows(statistics.distinct_raters_approx(spark, folder))
    assert len(estimates) == len(exact)
    for media_id, row_count, rater_count in estimates:
        assert row_count == exact[media_id][0]
        assert rater_count == pytest.approx(exact[media_id][1], rel=0.1, abs=2)


def test_baselines_without_ratings(spark):
    source = make_source(spark, long_ratings=[], short_ratings=[])
    rmse_df = statistics.rating_baseline_rmse(spark, source)
    assert [row[1:] for row in collect_rows(rmse_df)] == [(0, None)] * 3
