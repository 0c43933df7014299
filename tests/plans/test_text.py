"""Test the review text jobs."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.operators.combine import union_all
from reelwright.operators.text import tagging
from reelwright.plans.ingest.reviews import REVIEW_KINDS
from reelwright.plans.text import corpus, segmenting, sql
from reelwright.sources.inputs import read_table
from tests.awkward import LEXICON
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    make_source,
)


def test_ngram_partitions_are_bounded_and_have_single_ngram_length(spark, monkeypatch):
    monkeypatch.setattr(segmenting, "CHARACTERS_PER_TASK", 1000)
    original_count_terms = segmenting.count_terms
    partition_stats = []

    def spy_count_terms(df):
        ngrams_df = df.select(
            F.spark_partition_id().alias("task"), F.explode("terms").alias("term")
        )
        aggregates = F.count_distinct("term"), F.count_distinct(F.length("term"))
        partition_stats.extend(collect_rows(ngrams_df.groupBy("task").agg(*aggregates)))
        return original_count_terms(df)

    monkeypatch.setattr(segmenting, "count_terms", spy_count_terms)
    # Synthetic reviews: random characters followed by one shared word.
    code_points = np.random.default_rng(1).integers(0x4E00, 0x9FA6, (2000, 12))
    texts = ["".join(map(chr, row)) + "，神作" for row in code_points]
    reviews = [{"_id": str(key), "content": text} for key, text in enumerate(texts)]
    source = make_source(spark, short_reviews=reviews, lexicon=[])
    assert [
        row[:3] for row in collect_rows(segmenting.new_word_candidates(spark, source))
    ] == [("神作", 2000, 2000)]
    assert partition_stats and all(
        size <= 1000 and lengths == 1 for _, size, lengths in partition_stats
    )


def test_new_words_are_unchanged_when_edge_case_texts_are_repartitioned(
    spark, awkward, monkeypatch
):
    ((total_chars,),) = collect_rows(
        run_sql("SELECT sum(length(content)) FROM short_reviews", awkward)
    )
    monkeypatch.setattr(segmenting, "CHARACTERS_PER_TASK", int(total_chars) // 20)
    assert_matches_sql(
        segmenting.new_word_candidates(spark, awkward), sql.NEW_WORDS, awkward
    )


@pytest.mark.parametrize("texts", [[], [None], [None, "", "abc"]])
def test_reviews_without_chinese_text_have_no_new_words(spark, texts):
    reviews = [{"_id": str(key), "content": text} for key, text in enumerate(texts)]
    source = make_source(spark, short_reviews=reviews, lexicon=LEXICON)
    assert not collect_rows(
        segmenting.new_word_candidates(spark, source, min_reviews=1)
    )


def test_segmentation_maximizes_log_probability(spark, folder):
    frequencies = dict(
        collect_rows(run_sql("SELECT word, greatest(freq, 1) FROM lexicon", folder))
    )
    total = sum(frequencies.values())
    max_word_length = max(map(len, frequencies))

    def token_log_prob(token: str) -> float:
        is_allowed = len(token) == 1 or token in frequencies
        return math.log(frequencies.get(token, 1) / total) if is_allowed else -math.inf

    def max_log_prob(text: str) -> float:
        scores = [0.0]
        for end in range(1, len(text) + 1):
            starts = range(max(0, end - max_word_length), end)
            scores.append(
                max(scores[start] + token_log_prob(text[start:end]) for start in starts)
            )
        return scores[-1]

    texts = run_sql(
        "SELECT _id, content FROM short_reviews WHERE content IS NOT NULL", folder
    )
    segmented = collect_rows(segmenting.segment_reviews_most_probable(spark, folder))
    assert_same_rows(
        [
            (key, "".join(tokens), log_prob, math.fsum(map(token_log_prob, tokens)))
            for key, tokens, log_prob in segmented
        ],
        [(key, text, *[max_log_prob(text)] * 2) for key, text in collect_rows(texts)],
    )


def test_statistical_segmentation_preserves_text_and_tags_every_token(spark, folder):
    texts = run_sql(
        """SELECT 'long', _id, coalesce(comment_detail, '') FROM review_details
        UNION ALL SELECT 'short', _id, coalesce(content, '') FROM short_reviews""",
        folder,
    )
    segmented = collect_rows(segmenting.segment_reviews_statistical(spark, folder))
    assert_same_rows(
        [(kind, key, "".join(tokens)) for kind, key, tokens, *_ in segmented],
        collect_rows(texts),
    )
    for _, _, tokens, tags, names in segmented:
        assert all(tags)
        assert set(names) == {
            token for token, tag in zip(tokens, tags, strict=True) if tag == "nr"
        }
    token_tag_pairs = {
        pair for _, _, tokens, tags, _ in segmented for pair in zip(tokens, tags)
    }
    assert len(token_tag_pairs) > len(dict(token_tag_pairs))


def test_model_meets_accuracy_thresholds_on_unseen_sentences(spark, sample):
    def load_sentences(subset: str) -> list[list[tuple]]:
        token_lists = run_sql(
            f"SELECT tokens FROM tagged_sentences WHERE subset = '{subset}'", sample
        )
        return [
            [
                (token["word"], token["pos"] or "")
                for token in sentence or []
                if token["word"]
            ]
            for (sentence,) in collect_rows(token_lists)
        ]

    def get_spans(words: list[str]) -> list[tuple]:
        return list(pairwise(accumulate(map(len, words), initial=0)))

    pos_by_word = dict(collect_rows(run_sql("SELECT word, pos FROM lexicon", sample)))
    train_words = {word for sentence in load_sentences("train") for word, _ in sentence}
    expected = defaultdict(lambda: np.zeros(3, int))
    for sentence in load_sentences("test"):
        rest, tokens = "".join(word for word, _ in sentence), []
        while rest:
            tokens.append(
                next(
                    (rest[:n] for n in range(20, 0, -1) if rest[:n] in pos_by_word),
                    rest[0],
                )
            )
            rest = rest[len(tokens[-1]) :]
        for (word, pos), span in zip(
            sentence, get_spans([word for word, _ in sentence])
        ):
            is_match = span in get_spans(tokens)
            counts = np.array(
                [1, is_match, is_match and pos == (pos_by_word.get(word) or "")]
            )
            expected["all"] += counts
            expected["unlisted"] += counts * (word not in pos_by_word)
            is_new = word not in pos_by_word and word not in train_words
            expected["new_name"] += counts * (pos == "nr" and is_new)
            expected["other_class"] += counts * (
                pos != "" and pos_by_word.get(word) not in (None, pos)
            )

    min_accuracy = {"all": 0.9, "unlisted": 0.7, "new_name": 0.7, "other_class": 0.5}
    result = segmenting.segmentation_accuracy(spark, sample).collect()
    assert {row[0]: list(row[1:4]) for row in result} == {
        k: v.tolist() for k, v in expected.items()
    }
    for row in result:
        assert row.token_count >= row.model_cut >= row.model_tagged
        assert row.model_tagged >= min_accuracy[row.token_group] * row.token_count


def test_lexicon_training_recovers_held_out_words(spark, sample):
    texts_df = union_all(
        corpus.read_review_texts(spark, sample, kind).select("text")
        for kind in REVIEW_KINDS
    )
    segmented_df = corpus.load_lexicon(spark, sample).segment_by_probability(texts_df)
    token_counts = Counter(
        dict(
            collect_rows(
                segmented_df.select(F.explode("tokens")).groupBy("col").count()
            )
        )
    )
    table_names = "lexicon", "review_details", "short_reviews", "tagged_sentences"
    source = {name: read_table(spark, sample, name) for name in table_names}
    is_held_out = F.col("word").rlike("^[一-龥]{2,6}$") & (F.crc32("word") % 10 == 0)
    held_out_rows = source["lexicon"].where(is_held_out).collect()
    expected = {
        row.word: row.pos for row in held_out_rows if token_counts[row.word] >= 5
    }

    source["lexicon"] = source["lexicon"].where(~is_held_out)
    trained = dict(
        collect_rows(
            segmenting.train_review_lexicon(spark, source).select("word", "pos")
        )
    )
    recovered = expected.keys() & trained.keys()
    correct_by_pos = Counter(
        expected[word] for word in recovered if trained[word] == expected[word]
    )
    assert len(recovered) > 0.8 * len(expected) and correct_by_pos.total() > 0.65 * len(
        recovered
    )
    assert correct_by_pos["nr"] >= 0.5 * Counter(expected.values())["nr"] > 5


def test_training_sentences_are_preprocessed_once(spark, awkward, monkeypatch):
    original_distinct, calls = tagging._distinct, []
    monkeypatch.setattr(
        tagging, "_distinct", lambda df: calls.append(df) or original_distinct(df)
    )
    assert len(collect_rows(segmenting.segmentation_accuracy(spark, awkward))) == 4
    assert len(calls) == 1


def test_duplicate_outcomes_are_aggregated_before_word_lookup(spark):
    sentences = [(i, "test", [("好看", "a"), ("好看", "v")]) for i in range(5)]
    source = make_source(spark, lexicon=LEXICON, tagged_sentences=sentences)
    segmenters = {
        "longest": corpus.load_lexicon(spark, source, with_stop_words=False).segment
    }
    outcomes_df = segmenting._compare_segmentations(
        source["tagged_sentences"], segmenters
    )
    assert sorted(collect_rows(outcomes_df)) == [
        ("好看", "a", True, True, 5),
        ("好看", "v", True, False, 5),
    ]
