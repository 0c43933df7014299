"""Tests for crawler id parsing and date conversions in the site's time zone."""

from datetime import date, datetime

from pyspark.sql import functions as F

from reelwright.functions import dates, ids
from tests.support import evaluate

MIDNIGHT = 1_544_976_000


def test_parse_numeric_id_accepts_only_ascii_digits(spark):
    invalid_ids = ["", " 7", "7\n", "+7", "-7", "7.0", "７", "5c1f", "1" * 19, None]
    cases = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid_ids)
    assert evaluate(
        spark, ids.parse_numeric_id(F.col("id")), "id string", cases
    ) == list(cases.values())


def test_extract_media_id_returns_prefix_before_review_id(spark):
    cases = {("173345", 45): 1733, ("1733xy", 45): 1733}
    cases |= dict.fromkeys([("45", 45), ("4", 12345), ("x145", 45), ("173345", None)])
    media_id = ids.extract_media_id(F.col("id"), F.col("review_id"))
    assert evaluate(spark, media_id, "id string, review_id bigint", cases) == list(
        cases.values()
    )


def test_day_boundaries_use_site_time_zone(spark):
    assert dates.day_start_seconds(date(2018, 12, 17)) == MIDNIGHT
    cases = {
        MIDNIGHT - 1: date(2018, 12, 16),
        MIDNIGHT: date(2018, 12, 17),
        -28_801: date(1969, 12, 31),
        2**31 - 1: date(2038, 1, 19),
        None: None,
    }
    assert evaluate(spark, dates.to_local_date(F.col("t")), "t int", cases) == list(
        cases.values()
    )


def test_milliseconds_do_not_overflow(spark):
    assert evaluate(spark, dates.to_epoch_ms(F.col("t")), "t int", [MIDNIGHT]) == [
        MIDNIGHT * 1000
    ]
    month_ago = dates.day_start_ms(F.col("ms"), offset_days=-30)
    actual = evaluate(spark, month_ago, "ms bigint", [MIDNIGHT * 1000 + 5])
    assert actual == [dates.day_start_seconds(date(2018, 11, 17)) * 1000]


def test_fractional_cutoff_rounds_up_to_next_second(spark):
    meets_cutoff = dates.is_at_or_after(F.col("t"), 10_001)
    assert evaluate(spark, meets_cutoff, "t int", [10, 11, None]) == [False, True, None]


def test_crawl_times_are_utc(spark):
    seconds = dates.to_epoch_seconds(F.col("t"))
    assert evaluate(
        spark, seconds, "t timestamp_ntz", [datetime(2018, 12, 16, 16)]
    ) == [MIDNIGHT]
