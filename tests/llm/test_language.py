"""Tests for language detection: code lengths against a reference PPM coder, and held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelwright.llm import queries
from reelwright.llm.filters import language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, run_sql

NGRAM_ORDER = 3
LABELED_TEXTS = [
    ("the cat sat on the mat with the other cats", "en"),
    ("the cat sat on the mat with the other cats", "en"),
    ("a", "en"),
    ("die katze saß auf der matte bei den anderen", "de"),
    ("", "fr"),
    (None, "de"),
    ("not to be learned", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        with_conflicting_columns(
            make_df(spark, LABELED_TEXTS, "text string, lang string")
        )
    )


def reference_code_length(text: str, lang: str) -> float:
    def extract_ngrams(content: str | None) -> list[tuple[bytes, int]]:
        padded = b" " * NGRAM_ORDER + (content or "").encode()
        return [
            (padded[i - NGRAM_ORDER : i], padded[i])
            for i in range(NGRAM_ORDER, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram
        for train_text, label in LABELED_TEXTS
        if label == lang
        for ngram in extract_ngrams(train_text)
    ):
        for start in range(NGRAM_ORDER + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for byte_counts in filter(
            None,
            (counts_by_context[context[start:]] for start in range(NGRAM_ORDER + 1)),
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(spark, model):
    texts = [*EDGE_CASE_TEXTS, "the other mat", "der kater saß", "a", "th"]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (3, "word"), (None, "word")])
    )
    result = language.detect_language(docs, model).collect()
    assert list(model.trees) == ["de", "en"] and len(result) == len(texts) + 2
    for row in result:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)
            continue
        bits = {lang: reference_code_length(row.text, lang) for lang in model.trees}
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.code_bits == pytest.approx(min(bits.values()))
        bits["unknown"] = 8 * len(row.text.encode())
        odds = {
            lang: 2 ** (min(bits.values()) - length) for lang, length in bits.items()
        }
        assert row.score == pytest.approx(odds[row.lang_pred] / sum(odds.values()))


def test_unknown_languages_score_low(spark, model):
    texts = [
        "the other cat sat",
        "кошка сидела на коврике",
        "猫坐在垫子上",
        "QmFzZTY0/x9Kq+Zv7LwP",
    ]
    known, *unknown = (
        language.detect_language(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert known.score > 0.99
    assert all(row.score < 0.01 and row.lang_pred in model.trees for row in unknown)


@pytest.mark.parametrize("context", [b"the", b"e c", b"zzt", b"zzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    leaves = np.arange(256, dtype=np.uint64) + (int.from_bytes(context) << 8)
    bits = language.ContextTree(*model.trees["en"], NGRAM_ORDER).bits(leaves)
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(spark, model):
    text = "the cat " * 150_000 + "die katze " * 300_000
    assert (
        language.detect_language(make_documents(spark, [text]), model)
        .collect()[0]
        .lang_pred
        == "de"
    )


def test_handles_ties_node_limit_and_empty_tables(spark):
    tied_docs = make_df(
        spark,
        [("abab abab abc", "zz"), ("abab abab abc", "aa")],
        "text string, lang string",
    )
    model = language.train(tied_docs, max_nodes=12)
    assert model.trees == {}
    assert sorted(collect_rows(model.nodes)) == sorted(
        collect_rows(language.train(tied_docs).nodes)
    )
    assert {
        row[2:4] for row in collect_rows(language.detect_language(tied_docs, model))
    } == {("aa", 0.5)}
    empty_model = language.train(tied_docs.limit(0))
    assert {
        row[2:4]
        for row in collect_rows(language.detect_language(tied_docs, empty_model))
    } == {("und", 0)}
    assert language.detect_language(tied_docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("order", "max_nodes"), [(0, 0), (NGRAM_ORDER, 40), (language.MAX_ORDER, 40)]
)
def test_join_fallback_matches_broadcast_model(spark, order, max_nodes):
    labeled_docs = make_df(spark, LABELED_TEXTS, "text string, lang string")
    texts = [
        *EDGE_CASE_TEXTS,
        "the other mat",
        "der kater saß",
        "der kater saß",
        "a",
        "th",
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, list(enumerate(texts)))
    )
    broadcast_result, join_result = (
        language.detect_language(
            docs, language.train(labeled_docs, order=order, **train_kwargs)
        )
        for train_kwargs in ({}, {"max_nodes": max_nodes})
    )
    assert join_result.dtypes == broadcast_result.dtypes
    results = (
        sorted(result.collect(), key=lambda row: row.doc_id)
        for result in (join_result, broadcast_result)
    )
    for actual, expected in zip(*results, strict=True):
        approx_expected = (
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in expected
        )
        assert tuple(actual) == tuple(approx_expected)


def test_held_out_accuracy_on_sample(spark, sample):
    labels = dict(collect_rows(run_sql("SELECT doc_id, lang FROM documents", sample)))
    result = queries.document_languages(spark, sample).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert (
        len(result) == len(labels)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.98
    )
