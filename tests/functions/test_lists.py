"""Tests for parsing tags and genres from delimited and JSON strings."""

from pyspark.sql import functions as F

from reelwright.functions import lists
from tests.support import evaluate


def assert_cases(spark, function, cases):
    assert evaluate(spark, function(F.col("text")), "text string", cases) == list(
        cases.values()
    )


def test_split_tags_keeps_empty_elements(spark):
    assert_cases(
        spark,
        lists.split_tags,
        {"a,b,,": ["a", "b", "", ""], "": [""], "甲，乙": ["甲，乙"]},
    )


def test_trailing_empty_tags_can_be_dropped(spark):
    cases = {
        "a,,b,,": ["a", "", "b"],
        ",,": [],
        "": [""],
        ",a": ["", "a"],
        ",\n": ["", "\n"],
    }
    assert_cases(spark, lambda text: lists.split_tags(text, keep_trailing=False), cases)


def test_split_slashes_drops_empty_elements(spark):
    assert_cases(
        spark, lists.split_slashes, {"/a// b/": ["a", " b"], "": [], None: None}
    )


def test_json_strings_accepts_only_string_arrays(spark):
    valid_cases = {'["a", null, "\\u683c"]': ["a", None, "格"], " [] ": []}
    invalid_inputs = [
        '["a"',
        '["a"] x',
        "['a']",
        "[1]",
        '["a", 1]',
        '[["a"]]',
        '"a"',
        "",
        None,
    ]
    assert_cases(spark, lists.json_strings, valid_cases | dict.fromkeys(invalid_inputs))


def test_json_names_accepts_only_object_arrays(spark):
    valid_cases = {
        '[{"id": 1, "name": "a"}, {"id": 2}, {"name": null}]': ["a", None, None]
    }
    invalid_inputs = ['{"name": "a"}', '[{"name": "a"}, "b"]', '[{"name": "a"}', None]
    assert_cases(spark, lists.json_names, valid_cases | dict.fromkeys(invalid_inputs))


def test_term_frequencies(spark):
    frequencies = lists.term_frequencies(F.col("terms"))
    actual = evaluate(
        spark, frequencies, "terms array<string>", [["b", "", "b", "a", "b"], []]
    )
    assert actual == [[("", 1), ("a", 1), ("b", 3)], []]
