"""Test segmentation against reference implementations, and discovery of held-out lexicon words."""

import math
import re
from collections import Counter
from functools import cache
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.operators.text import learning, segmentation
from reelwright.operators.text.dictionary import Dictionary
from reelwright.operators.text.learning import adapt_lexicon
from tests.awkward import LEXICON
from tests.support import make_df, collect_rows, make_source

ALPHABET = "甲乙a𠀀 \0"
given_words_and_texts = given(
    st.dictionaries(
        st.text(ALPHABET, min_size=1, max_size=4), st.integers(1, 50), max_size=25
    ),
    st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=4),
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_dictionary(frequencies: dict[str, int]) -> Dictionary:
    log_freqs = pa.array(map(math.log, frequencies.values()), pa.float64())
    return Dictionary.of(
        pa.table({"word": pa.array(list(frequencies), "utf8"), "log_freq": log_freqs})
    )


def group_words_by_text(tokens: pa.Table, texts: list[str]) -> list[list[str]]:
    rows = tokens.to_pylist()
    return [
        [row["word"] for row in rows if row["text_no"] == n] for n in range(len(texts))
    ]


def reference_longest_match(text: str, words) -> list[str]:
    tokens = []
    while text:
        tokens.append(
            max((word for word in words if text.startswith(word)), default=text[0])
        )
        text = text.removeprefix(tokens[-1])
    return tokens


@deterministic_settings
@given_words_and_texts
def test_longest_cut(words, texts):
    actual = group_words_by_text(make_dictionary(words).longest_cut(texts), texts)
    assert actual == [reference_longest_match(text, words) for text in texts]


@deterministic_settings
@given_words_and_texts
def test_all_matches(words, texts):
    for text, actual in zip(
        texts, group_words_by_text(make_dictionary(words).all_matches(texts), texts)
    ):
        starts = range(len(text))
        assert actual == [
            word for n in starts for word in sorted(words) if text.startswith(word, n)
        ]


@deterministic_settings
@given_words_and_texts
def test_likeliest_cut(words, texts):
    total = sum(words.values()) or 1

    def token_log_prob(token: str) -> float:
        return math.log(
            (words[token] if len(token) > 1 else words.get(token, 1)) / total
        )

    @cache
    def max_log_prob(text: str) -> float:
        prefixes = [word for word in [*words, *text[:1]] if text.startswith(word)]
        return max(
            (token_log_prob(p) + max_log_prob(text.removeprefix(p)) for p in prefixes),
            default=0.0,
        )

    segmented = make_dictionary(words).likeliest_cut(
        texts, math.log(total), whole_runs=False
    )
    for text, tokens in zip(texts, group_words_by_text(segmented, texts)):
        assert "".join(tokens) == text
        assert sum(map(token_log_prob, tokens)) == pytest.approx(max_log_prob(text))


def test_segments_long_text_with_overlapping_matches():
    dictionary = make_dictionary({"哈哈": 5})
    texts = ["哈" * 50_001]
    assert group_words_by_text(dictionary.longest_cut(texts), texts) == [
        ["哈哈"] * 25_000 + ["哈"]
    ]
    assert dictionary.likeliest_cut(texts, 3.0, whole_runs=False).num_rows == 25_001


def test_trie_search_stops_at_leaf_nodes():
    dictionary = make_dictionary({"好看": 5})
    edges = Mock(wraps=dictionary.edges)
    tokens = dictionary._replace(edges=edges).likeliest_cut(
        ["好看" * 10], 3.0, whole_runs=False
    )
    assert tokens["word"].to_pylist() == ["好看"] * 10
    assert [len(call.args[0]) for call in edges.get_indexer.call_args_list] == [21, 10]


def test_whole_runs_preserves_alphanumeric_tokens():
    texts = ["好看mp4 233", "ok"]
    tokens = make_dictionary({"好看": 5}).likeliest_cut(texts, 3.0, whole_runs=True)
    assert group_words_by_text(tokens, texts) == [["好看", "mp4", " ", "233"], ["ok"]]


@pytest.mark.parametrize("broadcast_limit", [segmentation.MAX_BROADCAST_CHARACTERS, 0])
def test_broadcast_and_joined_lexicons_segment_identically(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(segmentation, "MAX_BROADCAST_CHARACTERS", broadcast_limit)
    monkeypatch.setattr(segmentation, "CHARACTERS_AT_ONCE", 4)
    tables = make_source(spark, lexicon=LEXICON, stop_words=[("因为",), ("好看 ",)])
    lexicon = segmentation.Lexicon(*tables.values())
    texts = ["研究生命👍", "因为北京没类这个好看", "new york", "神", "", None]
    segmented_df = lexicon.segment(
        make_df(spark, enumerate(texts), "id int, text string").coalesce(1)
    )
    assert [row[1:] for row in sorted(collect_rows(segmented_df))] == [
        (["研究生", "命", "👍"], ["n", "n", ""], ["研究生"]),
        (
            ["因为", "北京", "没类", "这个", "好看"],
            ["c", "ns", "", "rz", "a"],
            ["这个", "好看"],
        ),
        (["new york"], ["en"], []),
        (["神"], [""], []),
        ([], [], []),
        ([], [], []),
    ]


def test_udf_yields_tokens_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(segmentation, "CHARACTERS_AT_ONCE", 4)
    original_arrow_udf = F.arrow_udf
    captured_funcs = []

    def spy_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    lexicon = segmentation.Lexicon(make_source(spark, lexicon=LEXICON)["lexicon"])
    lexicon.all_matches(make_df(spark, [], "text string"))
    chunks = captured_funcs[0](iter([pa.array(["好看剧情"] * 5)]))
    assert [len(chunk) for chunk in chunks] == [1] * 5


def test_invalid_utf8_does_not_fail_job(spark):
    # The invalid byte is synthetic test data.
    text = F.concat(F.lit("好看"), F.unhex(F.lit("FF")).cast("string"), F.lit("剧情"))
    lexicon = segmentation.Lexicon(make_source(spark, lexicon=LEXICON)["lexicon"])
    words_df = lexicon.content_words(spark.range(1).select(text.alias("text")))
    assert collect_rows(words_df) == [("好看",), ("剧情",)]


@pytest.mark.parametrize("broadcast_limit", [segmentation.MAX_BROADCAST_CHARACTERS, 0])
def test_map_side_counts_match_counts_from_tokens(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(segmentation, "MAX_BROADCAST_CHARACTERS", broadcast_limit)
    lexicon = segmentation.Lexicon(make_source(spark, lexicon=LEXICON)["lexicon"])
    rng = Random(4)
    vocabulary = [*"甲乙丙的，𠀀\n", "mp4", "好看", "因为", "研究生", "没类"]
    texts = [("".join(rng.choices(vocabulary, k=n % 9)),) for n in range(90)] + [
        (None,)
    ]
    texts = make_df(spark, texts, "text string").coalesce(2)
    fragment_counts = Counter()
    context_counts = Counter()
    for tokens, tags, _ in collect_rows(lexicon.segment_by_probability(texts)):
        masked_tokens = [
            (
                word
                if re.fullmatch("[一-龥]+", word)
                and pos not in learning.FUNCTION_POS_TAGS
                else ""
            )
            for word, pos in zip(tokens, tags)
        ]
        runs = "".join(
            word if len(word) == 1 else " " for word in masked_tokens
        ).split()
        fragment_counts.update(("token", word, "") for word in masked_tokens)
        fragment_counts.update(
            ("pair", *pair) for pair in pairwise(masked_tokens) if all(pair)
        )
        fragment_counts.update(("run", run, "") for run in runs)
        context_counts.update(
            (word, "after", pos) for word, pos in zip(tokens, ["start", *tags])
        )
        context_counts.update(
            (word, "before", pos) for word, pos in zip(tokens, [*tags[1:], "end"])
        )
    for extractor, schema, expected in (
        (
            learning._extract_word_fragments,
            "kind string, head string, tail string",
            fragment_counts,
        ),
        (
            learning._extract_pos_contexts,
            "word string, side string, neighbor string",
            context_counts,
        ),
    ):
        actual = collect_rows(lexicon.count_in_cuts(texts, extractor, schema))
        assert sorted(actual) == sorted(
            (*key, count) for key, count in expected.items()
        )


def test_partial_counts_are_emitted_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(segmentation, "COUNTED_AT_ONCE", 4)
    tables = [pa.table({"word": pa.array(["好看"] * 2).dictionary_encode()})] * 5
    assert [
        batch["count"].to_pylist() for batch in segmentation._count_observations(tables)
    ] == [[4], [4], [2]]


def test_learns_held_out_words_and_their_pos_tags(spark):
    rng = Random(6)
    characters = iter(map(chr, range(0x4E00, 0x5E00)))
    words_by_pos = {
        pos: [
            "".join(next(characters) for _ in range(rng.randint(2, 3)))
            for _ in range(40)
        ]
        for pos in ("nr", "v", "n")
    }
    held_out = {word: pos for pos, words in words_by_pos.items() for word in words[:4]}
    known = [
        (word, pos, 10) for pos, words in words_by_pos.items() for word in words[4:]
    ]
    sentences = [
        ("{}{}的{}。".format(*map(rng.choice, words_by_pos.values())),)
        for _ in range(1200)
    ]
    lexicon_df = make_source(
        spark, lexicon=[*known, ("的", "u", 400), ("。", "w", 400)]
    )["lexicon"]
    trained_df = adapt_lexicon(
        lexicon_df, make_df(spark, [*sentences, (None,), ("",)], "text string")
    )
    assert (
        dict(collect_rows(trained_df.where("is_new").select("word", "pos"))) == held_out
    )
