"""Tests for the CLI export commands on a synthetic corpus."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from reelwright.llm import cli
from reelwright.llm.tokens.bpe import PACKED_ID_DTYPE
from tests.llm.support import make_documents, library_tokenizer, words
from tests.support import collect_rows

WORDS = words(Random(21), 12)
TEXTS = [" ".join(WORDS[:8]), " ".join(WORDS), None]


@pytest.fixture
def command(spark, tmp_path):
    make_documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))

    def run_command(command_line: str):
        path_args = ["--source", str(tmp_path), "--output", str(tmp_path / "result")]
        cli.run(
            spark, cli.build_parser().parse_args([*command_line.split(), *path_args])
        )
        return spark.read.parquet(path_args[-1])

    return run_command


def test_near_duplicate_export_respects_threshold_and_shingle_size(command):
    pairs = command("near_copy_pairs --threshold 0.6 --words-per-shingle 3")
    assert collect_rows(pairs) == [(0, 1, 6, 0.6)]


def test_repeated_span_removal_respects_window_size(command):
    texts = dict(
        collect_rows(
            command("texts_without_repeats --window 8").select("doc_id", "text")
        )
    )
    assert texts == {0: TEXTS[0], 1: " ".join(WORDS[8:]), 2: None}


def test_token_ids_are_written_and_never_overwritten(command):
    token_ids_by_doc = {
        row.doc_id: row.token_ids for row in command("token_ids").collect()
    }
    assert token_ids_by_doc == {
        doc_id: library_tokenizer().encode(TEXTS[doc_id] or "").ids
        for doc_id in range(3)
    }
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command("token_ids")


def test_training_sequence_stores_each_document_at_its_offset(command):
    (row,) = command("training_sequences --capacity 200 --end-id 50256").collect()
    pieces = np.split(np.frombuffer(row.token_ids, PACKED_ID_DTYPE), row.offsets[1:])
    assert sorted(row.doc_ids) == [0, 1, 2]
    for doc_id, piece in zip(row.doc_ids, pieces):
        assert piece.tolist() == [
            *library_tokenizer().encode(TEXTS[doc_id] or "").ids,
            50256,
        ]
