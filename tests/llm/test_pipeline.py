"""Tests for the pipeline on a synthetic corpus with one test case per stage."""

from functools import partial
from pathlib import Path
from random import Random
from string import ascii_uppercase

import pytest

import corpus_pipeline
from reelwright.llm.filters import language
from reelwright.llm.tables import checkpoint_rows
from reelwright.sources.workspace import new_scratch_path
from tests.llm.support import library_tokenizer, with_conflicting_columns, words
from tests.support import get_data_folder, make_df, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_stages(spark, docs) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_rows(stage(spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_affects_only_its_target_documents(spark):
    rng = Random(15)
    words_a, words_b, words_c = (words(rng, 200) for _ in range(3))
    texts = {
        1: " ".join(words_a),
        2: None,
        3: "1234 !!",
        4: " ".join(words_b),
        5: " ".join(words_b),
        6: " ".join([*words_b, "more"]),
        7: " ".join([*words_c, *words_a[:60]]),
        8: " ".join(words_a[100:160]),
        9: "\n".join(words(rng, 30_000)),
    }
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    null_id_text = " ".join(words(rng, 30))
    unknown_lang_text = "кошка сидела на коврике"
    rows += [
        rows[0],
        (None, null_id_text, None, "web", None),
        (10, unknown_lang_text, None, "web", None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    lang_filtered, exact_deduped, near_deduped, span_deduped, packed = run_stages(
        spark, docs
    )

    def collect_doc_ids(df) -> list:
        return sorted(row.doc_id or 0 for row in df.select("doc_id").collect())

    assert collect_doc_ids(lang_filtered) == [0, 1, 1, 4, 5, 6, 7, 8, 9]
    assert collect_doc_ids(exact_deduped) == [1, 5, 6, 7, 8, 9]
    assert collect_doc_ids(near_deduped) == [1, 5, 7, 8, 9]
    expected_texts = {1: texts[1], 5: texts[5], 7: " ".join(words_c) + " ", 9: texts[9]}
    expected = [
        (doc_id, text, "en", len(text), "mine")
        for doc_id, text in expected_texts.items()
    ]
    assert (
        sorted(
            collect_rows(
                span_deduped.select("doc_id", "text", "lang", "n_chars", "n_words")
            )
        )
        == expected
    )
    token_counts = {
        doc_id: len(library_tokenizer().encode(text)) + 1
        for doc_id, text in expected_texts.items()
    }
    assert dict(collect_rows(packed.groupBy("doc_id").sum("length"))) == token_counts


def test_unlabeled_corpus_drops_only_documents_without_letters(spark):
    docs = make_df(spark, [(1, "words"), (2, "42"), (3, None)], DOCUMENTS_SCHEMA)
    filtered = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert collect_rows(filtered.select("doc_id")) == [(1,)]


def test_run_cleans_up_intermediate_output_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = get_data_folder("sf0.001")
    stages = corpus_pipeline.STAGES
    scratch_dir = Path(new_scratch_path(spark)).parent
    existing_paths = set(scratch_dir.glob("*"))
    expected = sorted(collect_rows(corpus_pipeline.run(spark, data_dir)))
    assert expected and len(set(scratch_dir.glob("*")) - existing_paths) == 1

    def raise_interrupted(*_):
        raise InterruptedError

    failing_stages = [(name, raise_interrupted) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert (
        sorted(collect_rows(corpus_pipeline.run(spark, data_dir, str(tmp_path))))
        == expected
    )


def test_empty_table(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("max_nodes", [1_000, 10_000])
def test_language_filter_keeps_all_documents_with_many_rare_languages(
    spark, monkeypatch, max_nodes
):
    # The serial codes and language labels are synthetic.
    rng = Random(16)
    codes = ("".join(rng.choices(ascii_uppercase, k=40)) for _ in range(10))
    labeled_texts = [
        ("the cat sat on the mat " * 50, "en"),
        *((f"the {code}", "en") for code in codes),
    ]
    labeled_texts += [(chr(0x4E00 + n) * 8, f"x{n}") for n in range(150)]
    docs = make_df(
        spark,
        [(n, *row, None, None) for n, row in enumerate(labeled_texts)],
        DOCUMENTS_SCHEMA,
    )

    def predict_languages(node_limit: int) -> dict:
        predictions = language.detect_language(
            docs, language.train(docs, max_nodes=node_limit)
        )
        return dict(collect_rows(predictions.select("doc_id", "lang_pred")))

    labels = {n: lang for n, (_, lang) in enumerate(labeled_texts)}
    assert predict_languages(max_nodes) == predict_languages(10**9) == labels
    monkeypatch.setattr(language, "train", partial(language.train, max_nodes=max_nodes))
    filtered = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(row.doc_id for row in filtered.collect()) == list(labels)
