"""Tests for dictionary-free tokenization."""

from pyspark.sql import functions as F

from reelwright.functions import text
from tests.support import evaluate


def test_letter_tokens_split_on_digits_combining_marks_and_apostrophes(spark):
    tokens = text.extract_letter_tokens(F.col("t"), min_length=2)
    assert evaluate(spark, tokens, "t string", ["l'été b2b cafés 𠀀𠀁"]) == [
        ["été", "cafe", "𠀀𠀁"]
    ]


def test_character_ngrams_overlap_and_use_code_points(spark):
    ngrams = text.character_ngrams(F.col("t"), 2)
    assert evaluate(spark, ngrams, "t string", ["a👍\nb", "👍"]) == [
        ["a👍", "👍\n", "\nb"],
        [],
    ]


def test_word_cloud_terms_exclude_single_characters_and_whitespace(spark):
    words = ["好看", "好", "👍", "a b", "\t\n", "　　"]
    actual = evaluate(spark, text.is_word_cloud_term(F.col("t")), "t string", words)
    assert actual == [True, False, False, False, False, False]


def test_classify_token_by_shape(spark):
    token_class = text.classify_token_by_shape(F.col("t"))
    assert evaluate(spark, token_class, "t string", ["233", "mp4", "！", "神"]) == [
        "m",
        "en",
        "w",
        "x",
    ]
