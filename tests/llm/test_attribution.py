"""Test token attribution against a brute-force count over the reference tokenizer's offsets."""

from random import Random

import pytest

from reelwright.llm import queries
from reelwright.llm.tokens.attribution import count_tokens, join_fields
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    library_tokenizer,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, run_sql

SECTIONED_TEXT_SCHEMA = (
    "text string, parts array<struct<name: string, start: int, end: int>>"
)


def brute_force(
    text: str | None, spans: list[tuple], rule: str = "largest"
) -> list[list[int]]:
    counts = [[0, 0] for _ in spans]
    for token_start, token_end in (
        library_tokenizer().encode(text or "", add_special_tokens=False).offsets
    ):
        overlaps = [
            min(token_end, end) - max(token_start, start) for start, end in spans
        ]
        if candidates := [
            index for index, overlap in enumerate(overlaps) if overlap > 0
        ]:
            largest = max(candidates, key=overlaps.__getitem__)
            section_index = {
                "largest": largest,
                "first": candidates[0],
                "last": candidates[-1],
            }[rule]
            counts[section_index][0] += 1
            counts[section_index][1] += (
                overlaps[section_index] < token_end - token_start
            )
    return counts


def assert_attributed(row, text: str | None, rule: str = "largest") -> None:
    actual = [[section.n_tokens, section.n_crossing] for section in row.section_tokens]
    assert actual == brute_force(
        text, [(section.start, section.end) for section in row.section_tokens], rule
    )
    assert row.n_tokens == len(
        library_tokenizer().encode(text or "", add_special_tokens=False)
    )
    assert row.n_tokens == row.n_unattributed + sum(count for count, _ in actual)


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_random_sections_with_gaps(spark, rule):
    rng, rows = Random(3), []
    for _ in range(200):
        text = "".join(
            rng.choices(["understanding", " ", "the", "語", "👩", "\n", "é"], k=12)
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=8))
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8]
        rows.append((text, [("part", *span) for span in spans]))
    result_df = count_tokens(
        make_df(spark, rows, SECTIONED_TEXT_SCHEMA),
        vocabulary(),
        sections="parts",
        rule=rule,
    )
    for row in result_df.collect():
        assert [section[:3] for section in row.section_tokens] == list(
            map(tuple, row.parts)
        )
        assert_attributed(row, row.text, rule)


def test_unordered_overlapping_and_null_sections(spark):
    sections = [
        ("late", 6, 99),
        ("early", -4, 8),
        ("backward", 3, 1),
        (None, None, None),
        None,
    ]
    df = make_df(
        spark,
        [("hello there world", sections), ("hello", None), (None, sections[:1])],
        SECTIONED_TEXT_SCHEMA,
    )
    first, second, third = count_tokens(df, vocabulary(), sections="parts").collect()
    nonempty_sections = [
        section[:4] for section in first.section_tokens if section.n_tokens
    ]
    assert (
        nonempty_sections == [("early", 0, 8, 2), ("late", 8, 17, 1)]
        and len(first.section_tokens) == 5
    )
    assert (second.section_tokens, second.n_unattributed) == ([], 1)
    assert list(map(tuple, third.section_tokens)) == [("late", 0, 0, 0, 0)]


def test_line_attribution_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "one\n\n\n\ntwo\n", "long line " * 250_000 + "\nend"]
    df = with_conflicting_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (3, "word"), (None, "word")])
    )
    result = count_tokens(df, vocabulary()).collect()
    assert len(result) == len(texts) + 2
    for row in result:
        lines = [
            row.text[section.start : section.end] for section in row.section_tokens
        ]
        assert "".join(lines) == (row.text or "") and not any(
            "\n" in line[:-1] for line in lines
        )
        assert_attributed(row, row.text)
    assert count_tokens(make_documents(spark, []), vocabulary()).collect() == []


def test_joined_fields_are_tokenized_as_one_text(spark):
    df = make_df(
        spark, [("Hello", "world"), (None, "alone")], "title string, body string"
    )
    joined_df = join_fields(df, ["title", "body"], separator=" ")
    first, second = count_tokens(joined_df, vocabulary(), sections="sections").collect()
    assert list(map(tuple, first.section_tokens)) == [
        ("title", 0, 5, 1, 0),
        ("body", 6, 11, 1, 1),
    ]
    assert [section.n_tokens for section in second.section_tokens] == [0, 1]


def test_token_counts_match_reference_on_sample_data(spark, sample):
    texts = dict(collect_rows(run_sql("SELECT doc_id, text FROM documents", sample)))
    result = queries.token_counts(spark, sample).collect()
    assert len(result) == len(texts)
    for row in result[::10]:
        assert_attributed(row, texts[row.doc_id])
