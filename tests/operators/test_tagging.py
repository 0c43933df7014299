"""Test the POS tagger on a synthetic corpus, and its decoder against exhaustive search."""

import tracemalloc
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelwright.operators.text import lattice, segmentation
from reelwright.operators.text.dictionary import END_OF_TEXT, Dictionary
from reelwright.operators.text.tagging import Tagger
from tests.support import make_df, collect_rows, make_source

WORDS = [
    ("研究", "v", 50),
    ("喜欢", "v", 50),
    ("剧情", "n", 50),
    ("的", "u", 90),
    ("。", "w", 90),
]


@pytest.mark.parametrize("broadcast_limit", [segmentation.MAX_BROADCAST_CHARACTERS, 0])
def test_tagger_uses_context_and_detects_unseen_names(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(segmentation, "MAX_BROADCAST_CHARACTERS", broadcast_limit)
    rng, sentences = Random(1), []
    for name in map("".join, product("王李张", "小大文志", "明华山")):
        verb = rng.choice(["研究", "喜欢"])
        noun = rng.choice(["研究", "剧情"])
        tokens = [(name, "nr"), (verb, "v"), ("的", "u"), (noun, "n"), ("。", "w")]
        sentences += [(len(sentences), "train", tokens)] * (name != "李文山")
    source = make_source(spark, lexicon=WORDS, tagged_sentences=sentences)
    texts_df = make_df(
        spark,
        [(1, "李文山研究的研究。"), (2, None), (3, "Hello2024👍")],
        "id int, text string",
    )
    tagged = sorted(
        collect_rows(
            Tagger(source["lexicon"], source["tagged_sentences"]).tag(texts_df)
        )
    )
    assert tagged[0] == (
        1,
        ["李文山", "研究", "的", "研究", "。"],
        ["nr", "v", "u", "n", "w"],
    )
    assert tagged[1] == (2, [], []) and tagged[2][1] == ["Hello", "2024", "👍"]


def test_decoder_finds_most_probable_path():
    rng = np.random.default_rng(2)
    emissions = {
        word: rng.normal(-3, 2, 2)
        for word in ("一", "一二", "二三", "一二三一二", "三")
    }
    entries = pa.table({"word": list(emissions), "emissions": list(emissions.values())})
    symbols = np.array([*sorted(map(ord, "一二三")), END_OF_TEXT])
    shapes = (3, 2), (4, 2), (2, 4, 2)
    transitions, lengths, char_emissions = (
        rng.normal(-2, 1, shape) for shape in shapes
    )
    model = lattice.PosModel(["0", "1"], transitions, lengths, symbols, char_emissions)

    def find_best_path(text: str, prev_pos: int) -> tuple[float, list]:
        candidates = [] if text else [(0.0, [])]
        for size, pos in product(range(1, len(text) + 1), (0, 1)):
            word, (suffix_score, path) = text[:size], find_best_path(text[size:], pos)
            scores = [emissions[word][pos]] if word in emissions else []
            if size <= lattice.MAX_UNKNOWN_LENGTH:
                char_indices = symbols.searchsorted(list(map(ord, word)))
                char_score = char_emissions[
                    np.arange(size).clip(max=1), char_indices, pos
                ].sum()
                scores.append(lengths[size - 1, pos] + char_score)
            path = [(word, str(pos)), *path]
            candidates += [
                (transitions[prev_pos, pos] + score + suffix_score, path)
                for score in scores
            ]
        return max(candidates)

    texts = ["".join(rng.choice(list("一二三"), rng.integers(7))) for _ in range(60)]
    words, tags = (
        column.to_pylist() for column in model.cut(Dictionary.of(entries), texts)
    )
    assert [list(zip(*row)) for row in zip(words, tags)] == [
        find_best_path(text, 2)[1] for text in texts
    ]


def test_batch_decoding_matches_single_decoding_with_bounded_memory():
    rng, num_tags = np.random.default_rng(3), 100
    entries = pa.table({"word": ["一二"], "emissions": [rng.normal(-3, 2, num_tags)]})
    symbols = np.array([*sorted(map(ord, "一二三")), END_OF_TEXT])
    shapes = (num_tags + 1, num_tags), (4, num_tags), (2, 4, num_tags)
    transitions, lengths, char_emissions = (
        rng.normal(-2, 1, shape) for shape in shapes
    )
    model = lattice.PosModel(
        [*map(str, range(num_tags))], transitions, lengths, symbols, char_emissions
    )

    def decode(texts: list[str]) -> list[tuple]:
        columns = model.cut(Dictionary.of(entries), texts)
        return list(zip(*(column.to_pylist() for column in columns)))

    texts = ["一二", "二三", "三一"] * 1000 + ["abcdefghijkl一二三"] * 60
    tracemalloc.start()
    batch_results = decode(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    single_results = {text: decode([text])[0] for text in set(texts)}
    assert batch_results == [single_results[text] for text in texts]
    assert peak_bytes < len(texts) * transitions.nbytes / 2
