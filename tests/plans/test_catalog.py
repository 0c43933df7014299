"""Test the catalog jobs."""

from datetime import date

import pytest

from reelwright.plans.catalog import audits, listings, merge, sql, titles
from tests.support import assert_matches_sql, get_physical_plan, reopen_warehouse

EXPECTED = {
    audits.audit_catalog_dedup: sql.DUPLICATE_TITLES,
    audits.catalog_source_overlap: sql.SOURCE_OVERLAP,
    audits.catalog_score_agreement: sql.SCORE_AGREEMENT,
    audits.catalog_daily_changes: sql.DAILY_CHANGES,
    merge.merge_catalogs: sql.MERGED_CATALOG,
    merge.catalog_title_types: sql.TITLE_GENRES,
    merge.merge_catalogs_one_per_title: sql.MASTER_TITLES,
    titles.normalize_season_titles: sql.NORMALIZED_TITLES,
    titles.complete_titles_from_alias: sql.COMPLETED_TITLES,
    titles.series_rollup: sql.SERIES_TOTALS,
    titles.catalog_near_titles: sql.SIMILAR_TITLES,
    titles.title_alias_groups: sql.ALIAS_GROUPS,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_reference_sql(check_job, job):
    check_job(job)


def test_backfill_does_not_overwrite_newer_data(spark, awkward, warehouse):
    for day in (18, 17):
        master_df = merge.update_master_titles(
            spark,
            awkward,
            run_date=date(2018, 12, day),
            warehouse=reopen_warehouse(warehouse),
        )
    assert_matches_sql(master_df, sql.MASTER_TITLES, awkward)


def test_run_date_filter_is_pushed_down_to_every_scan(spark, sample):
    for listings_df in listings.read_deduplicated_listings(
        spark, sample, date(2018, 12, 16)
    ).values():
        plan = get_physical_plan(listings_df)
        assert (
            plan.count("EqualTo(create_date,2018-12-16)")
            == plan.count("ReadSchema")
            > 0
        )
