"""Tests for season marker normalization and Chinese numeral conversion."""

from pyspark.sql import functions as F

from reelwright.functions import titles
from reelwright.plans.catalog.sql import NORMALIZED_TITLES
from reelwright.plans.catalog.titles import normalize_season_titles
from tests.support import assert_matches_sql, evaluate, write_tables

NUMERALS = {
    0: "",
    2: "二",
    10: "十",
    12: "十二",
    20: "二十",
    101: "一百零一",
    110: "一百一十",
    1010: "一千零一十",
    2018: "二千零一十八",
    10_000: "一万零",
    10_005: "一万零五",
    12_345: "一万二千三百四十五",
    100_000: "一十万零",
    100_000_000: "一亿零",
    100_010_000: "一亿零一万零",
    -12: "负十二",
    None: None,
}


def test_to_chinese_numeral(spark):
    actual = evaluate(spark, titles.to_chinese_numeral(F.col("n")), "n int", NUMERALS)
    assert actual == list(NUMERALS.values())


def test_strict_numerals_omit_trailing_zero(spark):
    numeral = titles.to_chinese_numeral(F.col("n"), strict=True)
    assert evaluate(spark, numeral, "n int", [10_000, 10**8, 10_005]) == [
        "一万",
        "一亿",
        "一万零五",
    ]


def test_normalized_titles_match_sql_for_all_zero_digit_patterns(spark, tmp_path):
    numbers = [f"{bits:010b}" for bits in range(1024)] + [*map(str, range(2500))]
    tables = {f"catalog_{site}": [] for site in ("portal", "video", "critic")}
    tables["catalog_main"] = [{"title": f"第{number}季"} for number in numbers]
    folder = write_tables(tmp_path, tables)
    assert_matches_sql(
        normalize_season_titles(spark, folder), NORMALIZED_TITLES, folder
    )


def test_normalize_season_replaces_only_occurrences_of_first_numeric_marker(spark):
    cases = {
        "山城第1季第3季第1季": "山城第一季第3季第一季",
        "第02季第2季": "第二季第2季",
        "第2147483648季第2季": "第2147483648季第2季",
        "第２季 第2期": "第２季 第2期",
        None: None,
    }
    actual = evaluate(
        spark, titles.normalize_season(F.col("title")), "title string", cases
    )
    assert actual == list(cases.values())


def test_appends_missing_season_from_alias(spark):
    cases = {
        ("山城", "甲 第2季/乙 第三季"): "山城 第三季",
        ("山城", "甲 第2季"): "山城 第2季",
        ("山城第1季", "乙 第三季"): "山城第1季",
        ("山城", "第季"): "山城",
        ("山城", None): "山城",
        (None, "第2季"): None,
    }
    full_title = titles.append_season_from_alias(F.col("name"), F.col("alias"))
    assert evaluate(spark, full_title, "name string, alias string", cases) == list(
        cases.values()
    )


def test_extract_series_title_removes_leftmost_season_marker(spark):
    cases = {
        " 山城 第2季": "山城",
        "第一季和第二季 外传": "外传",
        "甲\n第1季第2季": "甲\n第2季",
    }
    actual = evaluate(
        spark, titles.extract_series_title(F.col("title")), "title string", cases
    )
    assert actual == list(cases.values())
