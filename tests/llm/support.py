"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from functools import cache
from os import environ
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwright.llm.tokens.vocabulary import (
    DEFAULT_TOKENIZER_FILE,
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
)
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "12345 !!!",
    "Tab\tand\x0bvertical tab\x0cand  two spaces ",
    "no break and others \x1c\x85",
    "naïve İstanbul 漢字 👩‍👩‍👧 \x00 end",
    "it's 'tis we'll I'M <|endoftext|> they've",
    "x" * 3000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred n_tokens token_ids decoded digest size label position count y lot winner "
    "n_words repeats contested others result keys host path shared lists rank kept component_id"
).split()

vocabulary = cache(Vocabulary.load)


@cache
def library_tokenizer() -> Tokenizer:
    """Load the default vocabulary with the ``tokenizers`` package, as a reference tokenizer."""
    return Tokenizer.from_file(
        str(Path(environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE))
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns that collide with operator column names, and one that needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def words(rng: Random, count: int, vocab_size: int = 10**6) -> list[str]:
    """Sample ``count`` words with replacement from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]
