"""Segment and tag text with a hidden Markov model trained on hand-tagged sentences.

A word's part-of-speech (POS) tag depends on the word and the previous tag. Words that are rare in
the training data are smoothed toward their lexicon tag. Unknown words are scored by a per-tag
spelling model trained on rare out-of-lexicon words, which is how new names are recognized.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.text import HAN_CHARACTER
from reelwright.operators.text import lattice
from reelwright.operators.text.dictionary import END_OF_TEXT
from reelwright.operators.text.segmentation import Lexicon
from reelwright.sources.workspace import materialize

# Tables collected to the driver have one column per tag and at most one row per Chinese character.
MAX_POS_TAGS = 128
# Out-of-lexicon words with at most this many occurrences train the unknown-word model.
MAX_RARE_WORD_COUNT = 2
# Prior weights, as pseudocounts, for a word's lexicon tag and the overall symbol distribution.
PRIOR_USES = 1
PRIOR_SYMBOLS = 50
# Per-tag pseudocount of words whose corpus tag matches their lexicon tag.
PRIOR_WORDS = 5
# Additive smoothing to avoid zero probabilities.
SMOOTHING = 0.05


def gold_tokens(tokens: Column) -> Column:
    """Return a sentence's ``word, pos`` tokens without empty words; null tags become ''."""
    words = F.filter(F.coalesce(tokens, F.array()), lambda token: token["word"] != "")
    cleaned = F.transform(
        words, lambda word: word.withField("pos", F.nvl(word["pos"], F.lit("")))
    )
    # Lambdas are slow and few sentences need them. A null element makes ``array_contains`` null.
    has_empty_field = F.array_contains(tokens["word"], "") | F.array_contains(
        tokens["pos"], ""
    )
    return F.when(~has_empty_field, tokens).otherwise(cleaned)


class TaggedCorpus:
    """Deduplicated ``sentences`` (``tokens``) and their counts in ``uses`` (``word, pos, uses``).

    Both are materialized so that all training steps share one pass over the input.
    """

    def __init__(self, sentences: DataFrame):
        self.sentences = materialize(_distinct(sentences))
        self.uses = materialize(_uses(self.sentences))


class Tagger:
    """A POS tagger trained on a ``word, pos, freq`` lexicon and ``sentences`` with ``tokens``."""

    def __init__(self, words: DataFrame, sentences: DataFrame | TaggedCorpus):
        lexicon_df = words.select(
            "word", F.coalesce("pos", F.lit("")).alias("listed"), "freq"
        )
        corpus = (
            sentences
            if isinstance(sentences, TaggedCorpus)
            else TaggedCorpus(sentences)
        )
        word_counts = materialize(corpus.uses.join(lexicon_df, "word", "full"))
        tags = (
            word_counts.select(F.explode(F.array("pos", "listed")).alias("name"))
            .dropna()
            .distinct()
        )
        self._classes = sorted({"", *(row.name for row in tags.take(MAX_POS_TAGS + 1))})
        if len(self._classes) > MAX_POS_TAGS:
            raise ValueError(f"A tagger takes at most {MAX_POS_TAGS} word classes")
        word_counts = word_counts.withColumns(
            {name: self._number(F.col(name)) for name in ("pos", "listed")}
        )

        transition_counts = self._table(
            self._steps(corpus.sentences), len(self._classes) + 1
        )
        tag_totals = transition_counts.sum(axis=0)
        word_shapes = word_counts.where("word != ''").withColumn(
            "shape", _word_shape(F.col("word"))
        )
        self._model = lattice.PosModel(
            self._classes,
            np.log(_normalize_rows(transition_counts)),
            self._unknown_lengths(word_shapes, tag_totals),
            *self._spelling(word_shapes),
        )
        self._lexicon = Lexicon(
            materialize(self._known_words(word_counts, tag_totals)),
            extras=["emissions"],
        )

    def tag(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``tokens``, which concatenate back to it, and ``pos_tags``."""
        schema = "tokens array<string>, pos_tags array<string>"
        return self._lexicon.apply(texts, self._model.cut, schema)

    def _number(self, name: Column) -> Column:
        return F.array_position(F.lit(self._classes), name) - 1

    def _table(self, observations: DataFrame, num_rows: int) -> np.ndarray:
        """Count (row index, tag id) pairs into a smoothed matrix; a null row index is the last."""
        counts_df = (
            observations.toDF("row", "column")
            .fillna(num_rows - 1)
            .groupBy("row", "column")
            .count()
        )
        rows, columns, counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        matrix = np.full((num_rows, len(self._classes)), SMOOTHING)
        matrix[rows, columns] += counts
        return matrix

    def _steps(self, sentences: DataFrame) -> DataFrame:
        """Return (previous, current) tag id transitions; previous is null at a sentence start."""
        neighbors = F.arrays_zip(F.concat(F.array(F.lit(None)), "tokens"), "tokens")
        bigrams = sentences.select(F.inline(neighbors).alias("last", "own"))
        continues_sentence = ~F.right("last.word", F.lit(1)).isin(
            *lattice.SENTENCE_TERMINATORS
        )
        tags = F.when(continues_sentence, F.col("last.pos")), F.col("own.pos")
        return bigrams.dropna(subset="own").select(*map(self._number, tags))

    def _known_words(self, word_counts: DataFrame, tag_totals: np.ndarray) -> DataFrame:
        """Build a lexicon of all known words with ``emissions``: log P(word | tag) for each tag."""
        num_tags = len(self._classes)
        # Count corpus tags per lexicon tag, with an extra row for out-of-lexicon words.
        tag_confusion = self._table(
            word_counts.where("uses > 1").select("listed", "pos"), num_tags + 1
        )
        priors = F.lit(
            _normalize_rows(
                tag_confusion + PRIOR_WORDS * np.eye(num_tags + 1, num_tags)
            ).tolist()
        )
        counts_by_tag = (
            F.expr(f"sum(if(pos = {tag_id}, uses, 0))") for tag_id in range(num_tags)
        )
        words = word_counts.groupBy("word", "listed", "freq").agg(
            F.zeroifnull(F.sum("uses")).alias("total"),
            F.array(*counts_by_tag).alias("uses"),
        )
        frequency = F.when(
            F.col("listed").isNotNull(), F.greatest("freq", F.lit(1))
        ).otherwise(0)
        (total_freq,) = words.agg(F.sum(frequency.cast("double"))).first()
        word_prob = (
            F.col("total") / float(tag_totals.sum()) + frequency / (total_freq or 1)
        ) / 2

        def compute_log_emission(count: Column, tag_id: Column) -> Column:
            prior = priors[F.coalesce("listed", F.lit(num_tags))][tag_id]
            tag_given_word = (count + PRIOR_USES * prior) / (
                F.col("total") + PRIOR_USES
            )
            tag_prob = F.lit((tag_totals / tag_totals.sum()).tolist())[tag_id]
            return F.log(word_prob * tag_given_word / tag_prob).cast("float")

        emissions = F.transform("uses", compute_log_emission).alias("emissions")
        return words.select("word", F.lit("").alias("pos"), "freq", emissions)

    def _unknown_lengths(
        self, word_shapes: DataFrame, tag_totals: np.ndarray
    ) -> np.ndarray:
        """Estimate the log probability of an unknown word of each length, given the tag."""
        observations = word_shapes.where(_is_rare()).select(
            F.length("shape") - 1, "pos"
        )
        length_counts = self._table(observations, lattice.MAX_UNKNOWN_LENGTH)
        return np.log(length_counts / (tag_totals + PRIOR_SYMBOLS), dtype=np.float32)

    def _spelling(self, word_shapes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and their word-initial and non-initial log probabilities per tag."""
        symbols_df = word_shapes.select(
            "*", F.posexplode(F.split("shape", "")).alias("place", "symbol")
        )
        # Count rare words by tag. The rest go in a last column that only contributes to the prior.
        column = F.when(_is_rare(), F.col("pos")).otherwise(-1)
        counts_df = symbols_df.groupBy(
            F.least("place", F.lit(1)), F.ascii("symbol"), column
        ).count()
        non_initial, symbol, pos, count = (
            values.to_numpy() for values in counts_df.toArrow().columns
        )
        symbols = np.union1d(symbol, [END_OF_TEXT])
        counts = np.zeros((2, len(symbols), len(self._classes) + 1))
        counts[non_initial, np.searchsorted(symbols, symbol), pos] = count
        symbol_prior = _normalize_rows(counts.sum(axis=2, keepdims=True) + 0.5)
        symbol_probs = _normalize_rows(counts[..., :-1] + PRIOR_SYMBOLS * symbol_prior)
        return symbols, np.log(symbol_probs, dtype=np.float32)


def _distinct(sentences: DataFrame) -> DataFrame:
    return sentences.select(gold_tokens(F.col("tokens")).alias("tokens")).distinct()


def _uses(sentences: DataFrame) -> DataFrame:
    tokens = sentences.select(F.inline("tokens"))
    return tokens.groupBy("word", "pos").agg(F.count("*").alias("uses"))


def _word_shape(word: Column) -> Column:
    """Encode a word using the symbols of the spelling model."""
    symbols = {
        f"(?s)(?!{HAN_CHARACTER}|[A-Za-z0-9]).": lattice.OTHER,
        "[A-Za-z]+": lattice.LETTERS,
        "[0-9]+": lattice.DIGITS,
    }
    for pattern, symbol in symbols.items():
        word = F.regexp_replace(word, pattern, symbol)
    return word


def _is_rare() -> Column:
    is_short = F.length("shape") <= lattice.MAX_UNKNOWN_LENGTH
    return F.col("listed").isNull() & (F.col("uses") <= MAX_RARE_WORD_COUNT) & is_short


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)
