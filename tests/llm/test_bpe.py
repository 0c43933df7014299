"""Test BPE encoding and decoding against the ``tokenizers`` package."""

from functools import cache
from hashlib import sha256
from os import environ
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.llm import queries
from reelwright.llm.texts import Texts
from reelwright.llm.tokens import bpe
from reelwright.llm.tokens.merging import Encoder
from reelwright.llm.tokens.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    library_tokenizer,
    vocabulary,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_rows, run_sql

TEXT_FRAGMENTS = [
    *"'stmdlrev  \n\t1!é 　",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|endoftext",
]


@cache
def encoder() -> Encoder:
    return Encoder(vocabulary())


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_encoding(texts: list[str]) -> None:
    ids, offsets = encoder().encode(Texts.of(pa.array(texts, pa.string())))
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


@settings(max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(texts):
    assert_matches_reference_encoding(texts)


def test_encoding_matches_reference_around_short_word_limit():
    rng = Random(1)
    texts = [
        "".join(rng.choices("aehinrst", k=length)) for length in (255, 256, 257, 5000)
    ]
    assert_matches_reference_encoding(
        [*texts, "a" * 256, "=" * 1001, " " * 700, "語" * 300]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_rows(spark, packed):
    texts = [*EDGE_CASE_TEXTS, " ".join(words(Random(2), 300_000))]
    df = with_conflicting_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (3, "word"), (None, "word")])
    )
    result = bpe.decode(
        bpe.encode(df, vocabulary(), packed=packed), vocabulary()
    ).collect()
    assert len(result) == len(texts) + 2
    for row in result:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert (ids, row.n_tokens) == (library_ids(row.text), len(ids))
        assert (row.decoded, row.score) == (row.text or "", "mine")


def test_handles_invalid_utf8_and_invalid_token_ids(spark):
    # Deliberately malformed: an invalid UTF-8 byte, and token ids truncated mid-character.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert bpe.encode(malformed_df, vocabulary()).first().token_ids == library_ids(
        "a�b"
    )
    truncated_ids = library_ids("👩")[:-1]
    df = make_df(
        spark,
        [(truncated_ids,), ([64, None, -5, 10**6, 65],), (None,)],
        "token_ids array<int>",
    )
    decoded = [row.decoded for row in bpe.decode(df, vocabulary()).collect()]
    assert decoded == [library_tokenizer().decode(truncated_ids), "ab", ""]


def test_round_trip_handles_empty_input(spark):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary()), vocabulary()
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json"))


def test_round_trip_digests_match_reference_on_sample_data(spark, sample):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(library_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = collect_rows(
        run_sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1", sample)
    )
    assert sorted(collect_rows(queries.bpe_round_trip(spark, sample))) == [
        make_expected_row(*row) for row in texts
    ]
