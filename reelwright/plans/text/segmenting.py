"""Review segmentation jobs and lexicon maintenance reports."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.text import (
    HAN_CHARACTER,
    character_ngrams,
    classify_token_by_shape,
    extract_letter_tokens,
)
from reelwright.operators.combine import union_all, union_labelled
from reelwright.operators.sizing import ensure_min_partitions, repartition_if_oversized
from reelwright.operators.skew import join_aggregate
from reelwright.operators.terms import count_terms
from reelwright.operators.text.learning import adapt_lexicon
from reelwright.operators.text.tagging import TaggedCorpus, Tagger, gold_tokens
from reelwright.plans.ingest.reviews import REVIEW_KINDS
from reelwright.plans.text.corpus import load_lexicon, read_review_texts
from reelwright.sources.inputs import Source, read_table
from reelwright.sources.warehouse import TableStore, publish
from reelwright.sources.workspace import materialize

# Part-of-speech (POS) tag for personal names.
NAME_POS_TAG = "nr"
# Input characters per task when counting n-grams of one length. If every n-gram is unique, this
# takes about 400 MB, the memory available to a task on a default Spark executor.
CHARACTERS_PER_TASK = 4_000_000


def segment_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Segment short reviews by longest match into tokens, POS tags and content words.

    Returns ``_id, tokens, pos_tags, words``. The tokens concatenate to the original text. ``words``
    holds the tokens that pass the stop filters and are counted for the word clouds.
    """
    texts = read_review_texts(spark, source, "short").select("_id", "text")
    return load_lexicon(spark, source).segment(texts)


def segment_reviews_most_probable(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most probable segmentation of each short review using lexicon frequencies.

    This resolves overlapping words better than longest match. Returns ``_id, tokens, log_prob``
    for reviews with non-null text.
    """
    texts = read_review_texts(spark, source, "short").select("_id", "text")
    lexicon = load_lexicon(spark, source, with_stop_words=False)
    return lexicon.segment_by_probability(texts.where(F.col("text").isNotNull())).drop(
        "pos_tags"
    )


def train_review_lexicon(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = 3,
    serving: TableStore | None = None,
) -> DataFrame:
    """Adapt the lexicon to all reviews and publish it as the ``trained_lexicon`` table.

    Returns ``word, pos, freq, is_new``: existing words with their observed counts added to their
    frequencies, plus newly discovered words. A missing POS tag is filled with the word's most
    frequent tag in the training split of ``tagged_sentences``, or else inferred from spelling and
    context.
    """
    adapted_lexicon = _build_adapted_lexicon(
        spark, source, _load_training_corpus(spark, source), min_count
    )
    return publish(adapted_lexicon, "trained_lexicon", serving)


def train_tagger(
    spark: SparkSession, source: Source, corpus: TaggedCorpus | None = None
) -> Tagger:
    """Train a tagger on the lexicon, the words found only in reviews and the tagged corpus."""
    corpus = corpus or _load_training_corpus(spark, source)
    new_words = (
        _build_adapted_lexicon(spark, source, corpus).where("is_new").drop("is_new")
    )
    review_only_words = new_words.join(corpus.uses, "word", "left_anti")
    return Tagger(
        read_table(spark, source, "lexicon").unionByName(review_only_words), corpus
    )


def segment_reviews_statistical(spark: SparkSession, source: Source) -> DataFrame:
    """Segment and POS-tag all reviews with a trained model that keeps new words and names intact.

    Returns ``kind, _id, tokens, pos_tags, names``. Each token is tagged according to its context,
    and ``names`` holds the distinct personal names. Latin-script words and numbers are single
    tokens.
    """
    texts_by_kind = {
        kind: read_review_texts(spark, source, kind).select("_id", "text")
        for kind in REVIEW_KINDS
    }

    def fill_missing_pos(token: Column, pos: Column) -> Column:
        return F.when(pos == "", classify_token_by_shape(token)).otherwise(pos)

    names = F.zip_with(
        "tokens", "pos_tags", lambda token, pos: F.when(pos == NAME_POS_TAG, token)
    )
    return (
        train_tagger(spark, source)
        .tag(union_labelled(texts_by_kind, "kind"))
        .withColumn("names", F.array_distinct(F.array_compact(names)))
        .withColumn("pos_tags", F.zip_with("tokens", "pos_tags", fill_missing_pos))
    )


def segmentation_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the trained model and the longest-match baseline on held-out tagged sentences.

    Returns ``token_group, token_count, longest_cut, longest_tagged, model_cut, model_tagged``: how
    many gold tokens each method segments correctly, and how many of those also get the correct POS
    tag. The groups are all tokens, out-of-vocabulary (OOV) words missing from the lexicon, OOV
    names also absent from the training set, and words whose POS tag differs from the lexicon's.
    """
    corpus = _load_training_corpus(spark, source)
    segmenters = {
        "longest": load_lexicon(spark, source, with_stop_words=False).segment,
        "model": train_tagger(spark, source, corpus).tag,
    }
    token_results = _compare_segmentations(
        ensure_min_partitions(_read_tagged_sentences(spark, source, "test")), segmenters
    )
    match_columns = [
        f"{method}_{outcome}" for method in segmenters for outcome in ("cut", "tagged")
    ]
    lexicon_entries = read_table(spark, source, "lexicon").select(
        "word", F.struct("pos").alias("listed")
    )
    training_words = corpus.uses.groupBy("word").count()
    token_results = join_aggregate(
        token_results.join(lexicon_entries, "word", "left"),
        training_words,
        "word",
        "left",
    )
    is_oov = F.col("listed").isNull()
    group_filters = {
        "all": F.lit(True),
        "unlisted": is_oov,
        "new_name": is_oov & (F.col("pos") == NAME_POS_TAG) & F.col("count").isNull(),
        "other_class": (F.col("pos") != "") & (F.col("pos") != F.col("listed.pos")),
    }

    def count_tokens(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("cases"))))

    group_metrics = [
        F.struct(
            F.lit(group).alias("token_group"),
            count_tokens(in_group).alias("token_count"),
            *(
                count_tokens(in_group & F.col(name)).alias(name)
                for name in match_columns
            ),
        )
        for group, in_group in group_filters.items()
    ]
    return token_results.agg(F.array(*group_metrics).alias("groups")).select(
        F.inline("groups")
    )


def _read_tagged_sentences(
    spark: SparkSession, source: Source, subset: str
) -> DataFrame:
    return read_table(spark, source, "tagged_sentences").where(
        F.col("subset") == subset
    )


def _load_training_corpus(spark: SparkSession, source: Source) -> TaggedCorpus:
    return TaggedCorpus(_read_tagged_sentences(spark, source, "train"))


def _build_adapted_lexicon(
    spark: SparkSession, source: Source, corpus: TaggedCorpus, min_count: int = 3
) -> DataFrame:
    texts = union_all(
        read_review_texts(spark, source, kind).select("text") for kind in REVIEW_KINDS
    )
    return adapt_lexicon(
        read_table(spark, source, "lexicon"), texts, min_count, corpus.uses
    )


def _compare_segmentations(
    sentences: DataFrame, segmenters: Mapping[str, Callable]
) -> DataFrame:
    """Count gold tokens as ``cases``, grouped by ``word, pos`` and each method's match flags.

    ``<method>_cut`` marks correct token boundaries; ``<method>_tagged`` also requires the correct
    POS tag.
    """
    df = sentences.select(gold_tokens(F.col("tokens")).alias("truth"))
    predicted_tokens = F.arrays_zip(
        F.col("tokens").alias("word"), F.col("pos_tags").alias("pos")
    )
    match_flags = {}
    for method, segment in segmenters.items():
        texts = df.withColumn("text", F.array_join("truth.word", ""))
        df = segment(texts).select(
            *df.columns, _align_tokens_to_characters(predicted_tokens).alias(method)
        )
        match_flags[f"{method}_cut"] = same_word = F.col(f"{method}.word") == F.col(
            "word"
        )
        match_flags[f"{method}_tagged"] = same_word & (
            F.col(f"{method}.pos") == F.col("pos")
        )
    aligned_tokens = F.arrays_zip(
        _align_tokens_to_characters(F.col("truth")).alias("truth"), *segmenters
    )
    tokens = (
        df.select(F.inline(aligned_tokens))
        .dropna(subset="truth")
        .select("truth.*", *segmenters)
    )
    return (
        tokens.withColumns(match_flags)
        .groupBy("word", "pos", *match_flags)
        .agg(F.count("*").alias("cases"))
    )


def _align_tokens_to_characters(tokens: Column) -> Column:
    """Return an array with the token starting at each character offset, or null if none does."""

    def pad_token(token: Column) -> Column:
        return F.concat(
            F.array(token), F.array_repeat(F.lit(None), F.length(token["word"]) - 1)
        )

    return F.flatten(F.transform(tokens, pad_token))


def lexicon_word_occurrences(spark: SparkSession, source: Source) -> DataFrame:
    """Count every lexicon word in the long reviews, including nested and overlapping matches.

    These are the terms a search index would hold. Returns ``word, pos, occurrences, review_count``.
    """
    lexicon = load_lexicon(spark, source, with_stop_words=False)
    matches = lexicon.all_matches(
        read_review_texts(spark, source, "long").select("text")
    )
    word_counts = count_terms(matches).toDF("word", "occurrences", "review_count")
    return (
        read_table(spark, source, "lexicon")
        .select("word", "pos")
        .join(word_counts, "word")
    )


def compare_segmentation_modes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare four tokenizations of the short reviews by token count, vocabulary size and length.

    The modes are runs of letters, Chinese character bigrams, longest matches and all matches.
    Returns ``mode, token_count, distinct_tokens, mean_length``.
    """
    lexicon = load_lexicon(spark, source, with_stop_words=False)
    texts = read_review_texts(spark, source, "short").select("text")
    tokens_by_mode = {
        "letters": texts.select(extract_letter_tokens(F.col("text")).alias("terms")),
        "bigrams": texts.select(
            character_ngrams(F.col("text"), 2, HAN_CHARACTER).alias("terms")
        ),
        "longest": lexicon.longest_matches(texts, content_only=False),
        "all_matches": lexicon.all_matches(texts),
    }
    stats_by_mode = {
        mode: tokens.select(F.explode_outer("terms").alias("token")).agg(
            F.count("token").alias("token_count"),
            F.count_distinct("token").alias("distinct_tokens"),
            F.avg(F.length("token")).alias("mean_length"),
        )
        for mode, tokens in tokens_by_mode.items()
    }
    return union_labelled(stats_by_mode, "mode")


def new_word_candidates(
    spark: SparkSession, source: Source, *, min_reviews: int = 5, max_length: int = 4
) -> DataFrame:
    """Find frequent character n-grams in the short reviews that are missing from the lexicon.

    Returns ``gram, occurrences, review_count, cohesion``. ``cohesion`` is the n-gram's count
    divided by the larger of the counts of its (n-1)-character prefix and suffix. A value near 1
    means these rarely occur outside the n-gram, which suggests a real word.
    """
    texts = read_review_texts(spark, source, "short").select("text")
    # A task keeps all its distinct n-grams in memory, so cap its input and count one length at a time.
    texts = repartition_if_oversized(texts, F.length("text"), CHARACTERS_PER_TASK)
    ngram_counts = union_all(
        count_terms(
            texts.select(
                character_ngrams(F.col("text"), length, HAN_CHARACTER).alias("terms")
            )
        )
        for length in range(1, max_length + 1)
    )
    # A frequent n-gram's prefix and suffix are also frequent, so prune rare n-grams before joining.
    frequent_ngrams = materialize(ngram_counts.where(F.col("doc_freq") >= min_reviews))
    substring_counts = frequent_ngrams.select("term", "occurrences")
    known_words = read_table(spark, source, "lexicon").select(
        F.col("word").alias("term")
    )
    substring_length = F.length("term") - 1
    return (
        frequent_ngrams.where(substring_length > 0)
        .join(known_words, "term", "left_anti")
        .withColumns(
            {
                "head": F.left("term", substring_length),
                "tail": F.right("term", substring_length),
            }
        )
        .join(substring_counts.toDF("head", "head_count"), "head")
        .join(substring_counts.toDF("tail", "tail_count"), "tail")
        .select(
            F.col("term").alias("gram"),
            "occurrences",
            F.col("doc_freq").alias("review_count"),
            (F.col("occurrences") / F.greatest("head_count", "tail_count")).alias(
                "cohesion"
            ),
        )
    )
