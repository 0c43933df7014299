"""Adapt a lexicon to a corpus by adding missing words, frequencies and part-of-speech (POS) tags.

An out-of-vocabulary word is segmented into single characters or shorter words. Single-character
runs and bigrams that occur far more often than expected by chance are added as new words, along
with the words of a hand-tagged corpus. The texts are then segmented again to count all words.
An untagged word gets its most frequent tag in the tagged corpus, falling back to a naive Bayes
prediction from its spelling and the tags of its neighbors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.text import HAN_CHARACTER
from reelwright.operators.combine import union_all
from reelwright.operators.ranking import top_k
from reelwright.operators.sizing import ensure_min_partitions
from reelwright.operators.skew import join_aggregate
from reelwright.operators.text.segmentation import Lexicon
from reelwright.sources.workspace import materialize

MAX_WORD_LENGTH = 6
# Auxiliaries, interjections, prepositions and conjunctions are never treated as word fragments.
FUNCTION_POS_TAGS = ("u", "e", "p", "c")
# Minimum ratio of a new word's observed count to its expected count for independent characters.
MIN_LIFT = 20
# A bigram is a compound if it covers at least MIN_PAIRED_RATIO of the rarer token's occurrences
# and the probability of reaching its count by chance is at most about exp(-MIN_SURPRISE).
MIN_PAIRED_RATIO = 0.25
MIN_SURPRISE = 12


def adapt_lexicon(
    words: DataFrame,
    texts: DataFrame,
    min_count: int = 3,
    tagged_counts: DataFrame | None = None,
) -> DataFrame:
    """Train a ``word, pos, freq`` lexicon on the column ``text``; ``is_new`` marks added words.

    ``tagged_counts`` holds the ``word, pos, uses`` of a hand-tagged corpus. Texts are deduplicated,
    and a new word must occur in them at least ``min_count`` times.
    """
    corpus = ensure_min_partitions(materialize(texts.select("text").distinct()))
    extended = words.withColumn("is_new", F.lit(False))
    if tagged_counts is not None:
        extended = materialize(_with_tagged_words(extended, tagged_counts))
    schema = "kind string, head string, tail string"
    fragments = Lexicon(extended).count_in_cuts(corpus, _extract_word_fragments, schema)
    fragments = materialize(
        fragments.where((F.col("kind") != "pair") | (F.col("count") >= min_count))
    )
    candidates = _find_new_words(fragments, min_count).union(_find_compounds(fragments))
    candidates = candidates.groupBy("word").agg(
        F.max("freq").alias("freq"), F.lit(True).alias("is_new")
    )
    extended = materialize(
        union_all([extended, candidates.join(extended, "word", "left_anti")])
    )
    schema = "word string, side string, neighbor string"
    contexts = Lexicon(extended).count_in_cuts(
        corpus, _extract_pos_contexts, schema, whole_runs=True
    )
    contexts = materialize(contexts.withColumnRenamed("count", "uses"))
    counts = (
        contexts.where(F.col("side") == "after")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    base_freq = F.zeroifnull(F.when(~F.col("is_new"), F.col("freq")))
    return (
        extended.join(_predict_pos_tags(extended, contexts), "word", "left")
        .join(counts, "word", "left")
        .where(~F.col("is_new") | (F.col("uses") >= min_count))
        .select(
            "word",
            F.coalesce("pos", "guess").alias("pos"),
            (base_freq + F.zeroifnull("uses")).alias("freq"),
            "is_new",
        )
    )


def _with_tagged_words(words: DataFrame, tagged_counts: DataFrame) -> DataFrame:
    top_tags = tagged_counts.groupBy("word").agg(
        F.nullif(F.max_by("pos", F.struct("uses", "pos")), F.lit("")).alias("usual"),
        F.sum("uses").alias("uses"),
    )
    return words.join(top_tags.dropna(), "word", "full").select(
        "word",
        F.coalesce("pos", "usual").alias("pos"),
        F.when(F.col("is_new").isNull(), F.col("uses"))
        .otherwise(F.col("freq"))
        .alias("freq"),
        F.col("is_new").isNull().alias("is_new"),
    )


def _extract_word_fragments(tokens: pa.Table) -> Iterator[pa.Table]:
    """Yield ``kind, head, tail`` rows for possible fragments of out-of-vocabulary words.

    A fragment is a Chinese token that is not a function word. Emits one row per token (with an
    empty ``head`` unless it is a fragment), per fragment bigram and per single-character run.
    """
    words = tokens["word"].combine_chunks().dictionary_encode()
    word_ids = words.indices.to_numpy()
    is_han = np.asarray(
        pc.match_substring_regex(words.dictionary, f"^{HAN_CHARACTER}+\\z")
    )[word_ids]
    is_fragment = is_han & ~np.asarray(
        pc.is_in(tokens["pos"], pa.array(FUNCTION_POS_TAGS))
    )
    yield _build_observations(kind="token", head=words.filter(is_fragment), tail="")
    yield _build_observations(
        kind="token", head=_constant_array("", (~is_fragment).sum()), tail=""
    )

    is_bigram = (
        is_fragment[:-1]
        & is_fragment[1:]
        & (np.diff(tokens["text_no"].to_numpy()) == 0)
    )
    yield _build_observations(
        kind="pair", head=words[:-1].filter(is_bigram), tail=words[1:].filter(is_bigram)
    )

    is_single_char = (
        is_fragment & (pc.utf8_length(words.dictionary).to_numpy() == 1)[word_ids]
    )
    continues_run = np.append(False, is_bigram & is_single_char[:-1])[is_single_char]
    offsets = np.flatnonzero(np.append(~continues_run, True)).astype(np.int32)
    runs = pa.ListArray.from_arrays(
        offsets, words.filter(is_single_char).cast(pa.string())
    )
    yield _build_observations(
        kind="run", head=pc.binary_join(runs, "").dictionary_encode(), tail=""
    )


def _build_observations(**columns: pa.DictionaryArray | str) -> pa.Table:
    """Build a table for ``count_in_cuts``, expanding plain strings to constant columns."""
    num_rows = next(
        len(values) for values in columns.values() if not isinstance(values, str)
    )
    arrays = [
        _constant_array(v, num_rows) if isinstance(v, str) else v
        for v in columns.values()
    ]
    dictionary_type = pa.dictionary(pa.int32(), pa.string())
    return pa.table([values.cast(dictionary_type) for values in arrays], list(columns))


def _constant_array(value: str, size: int) -> pa.DictionaryArray:
    return pa.DictionaryArray.from_arrays(np.zeros(size, np.int32), [value])


def _find_compounds(fragments: DataFrame) -> DataFrame:
    """Return ``word, freq`` for Chinese token bigrams that meet the collocation thresholds."""
    unigrams = fragments.where(F.col("kind") == "token").select("head", "count")
    (total,) = unigrams.agg(F.sum("count")).first()
    freq = F.col("count")
    expected = F.col("head_uses") * (F.col("tail_uses") / (total or 1))
    bigrams = fragments.where(F.col("kind") == "pair")
    for join_key in ("head", "tail"):
        bigrams = join_aggregate(
            bigrams, unigrams.toDF(join_key, f"{join_key}_uses"), join_key
        )
    return (
        bigrams.where(freq >= MIN_PAIRED_RATIO * F.least("head_uses", "tail_uses"))
        .where(freq * (F.log(freq / expected) - 1) >= MIN_SURPRISE)
        .select(F.concat("head", "tail").alias("word"), freq.alias("freq"))
        .where(F.length("word") <= MAX_WORD_LENGTH)
    )


def _find_new_words(fragments: DataFrame, min_count: int) -> DataFrame:
    """Return ``word, freq`` for frequent, high-lift runs of single Chinese characters."""
    run_counts = (
        fragments.where(F.col("kind") == "run")
        .select("head", "count")
        .toDF("word", "freq")
    )
    freq, length = F.col("freq"), F.length("word")
    run_total, character_total = run_counts.agg(
        F.sum(freq), F.sum(freq * length)
    ).first()

    run_chars = run_counts.withColumn("character", F.explode(F.split("word", "")))
    char_probs = run_chars.groupBy("character").agg(
        (F.sum(freq) / (character_total or 1)).alias("share")
    )
    frequent = run_chars.where(length.between(2, MAX_WORD_LENGTH) & (freq >= min_count))
    candidates = materialize(
        join_aggregate(frequent, char_probs, "character")
        .groupBy("word", "freq")
        .agg((F.product("share") * (run_total or 1)).alias("expected"))
        .where(freq >= MIN_LIFT * F.col("expected"))
        .drop("expected")
    )
    # A word with extra characters attached also has high lift, but is rarer than the word alone.
    affixes = [
        slice_fn("word", F.lit(n))
        for n in range(2, MAX_WORD_LENGTH)
        for slice_fn in (F.left, F.right)
    ]
    rejected = (
        candidates.withColumn("part", F.explode(F.array(*affixes)))
        .join(candidates.toDF("part", "part_freq"), "part")
        .where(F.col("part_freq") > freq)
    )
    return candidates.join(rejected, "word", "left_anti")


def _extract_pos_contexts(tokens: pa.Table) -> Iterator[pa.Table]:
    """Yield ``word, side, neighbor`` rows with each token's previous and next POS tags."""
    words = tokens["word"].combine_chunks().dictionary_encode()
    pos = tokens["pos"].combine_chunks().fill_null("").dictionary_encode()
    is_boundary = np.diff(tokens["text_no"].to_numpy(), prepend=-1, append=-1) != 0
    sides = ("after", 1, is_boundary[:-1], "start"), (
        "before",
        -1,
        is_boundary[1:],
        "end",
    )
    for side, shift, at_boundary, boundary_tag in sides:
        tag_ids = np.where(
            at_boundary, len(pos.dictionary), np.roll(pos.indices.to_numpy(), shift)
        )
        tags = pa.array([*pos.dictionary.to_pylist(), boundary_tag]).dictionary_encode()
        yield _build_observations(word=words, side=side, neighbor=tags.take(tag_ids))


def _predict_pos_tags(words: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return ``word, guess`` for untagged words, using naive Bayes with add-one smoothing."""
    spelling_features = F.array(
        F.concat(F.lit("starts "), F.left("word", F.lit(1))),
        F.concat(F.lit("ends "), F.right("word", F.lit(1))),
    )
    features = contexts.select(
        "word",
        F.concat_ws(" ", "side", "neighbor").alias("clue"),
        F.log1p("uses").alias("weight"),
    ).union(words.select("word", F.explode(spelling_features), F.lit(1.0)))
    features = materialize(features.join(words.select("word", "pos"), "word"))
    feature_count = features.select("clue").distinct().count()

    labelled = features.where(F.col("pos").isNotNull())
    log_counts = labelled.groupBy("clue", "pos").agg(
        F.log1p(F.sum("weight")).alias("evidence")
    )
    tag_stats = labelled.groupBy("pos").agg(
        F.log(F.count_distinct("word")).alias("prior"),
        F.log(F.sum("weight") + feature_count).alias("scale"),
    )
    unlabelled = features.where(F.col("pos").isNull()).drop("pos")
    likelihoods = (
        unlabelled.join(log_counts, "clue")
        .groupBy("word", "pos")
        .agg(F.sum(F.col("weight") * F.col("evidence")).alias("support"))
        .join(unlabelled.groupBy("word").agg(F.sum("weight").alias("weight")), "word")
    )
    log_posterior = F.col("prior") + F.col("support") - F.col("weight") * F.col("scale")
    order = [F.round(log_posterior, 6).desc(), "pos"]
    predictions = top_k(join_aggregate(likelihoods, tag_stats, "pos"), "word", order, 1)
    return predictions.select("word", F.col("pos").alias("guess"))
