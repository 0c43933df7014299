"""Dictionary-free tokenization helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for one common Chinese character and for one code point of any kind.
HAN_CHARACTER = r"[一-龥]"
ANY_CHARACTER = "(?s:.)"


def extract_letter_tokens(text: Column, min_length: int = 1) -> Column:
    """Extract every maximal run of at least ``min_length`` Unicode letters."""
    return F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{min_length},}}+"), 0)


def character_ngrams(
    text: Column, length: int, char_pattern: str = ANY_CHARACTER
) -> Column:
    """Extract all overlapping n-grams of ``length`` characters in linear time."""
    return F.regexp_extract_all(
        text, F.lit(f"(?=({char_pattern}{{{length}}})){char_pattern}"), 1
    )


def classify_token_by_shape(token: Column) -> Column:
    """Tag an out-of-vocabulary token as a numeral, Latin word, punctuation or other."""
    return (
        F.when(token.rlike(r"\A\p{Nd}+\z"), "m")
        .when(token.rlike(r"\p{IsLatin}"), "en")
        .when(~token.rlike(r"\p{L}"), "w")
        .otherwise("x")
    )


def is_word_cloud_term(word: Column) -> Column:
    """Check whether a word is a valid word cloud term: 2+ characters, not blank, no spaces."""
    return (
        (F.length(word) > 1) & word.rlike(r"\P{javaWhitespace}") & ~word.contains(" ")
    )
