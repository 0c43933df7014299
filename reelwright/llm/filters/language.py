"""Language detection using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language has a tree of byte contexts with next-byte counts. A text is assigned the language
whose tree encodes it in the fewest bits. Spark aggregates the counts over all labelled texts. The
trees are then frozen, so texts are scored independently. Small trees are broadcast, which avoids a
shuffle during scoring. Large trees stay in a DataFrame, and joins compute the same code lengths.

A node is a string of up to seven bytes, packed into an integer with a leading sentinel bit.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    KeyIndex,
    list_array,
    offsets_to_row_indices,
    row_sums,
    struct_array,
)
from reelwright.llm.tables import (
    with_kernel_columns,
    approx_most_frequent_rows,
    checkpoint_rows,
)
from reelwright.llm.texts import Texts, iter_chunk_slices

UNDETERMINED = "und"
MAX_ORDER = 6
# Bits per byte for the unknown-language baseline.
UNKNOWN_BITS = 8
# Sum bits as decimals in Spark so that summation order cannot break a tie between languages.
_BITS_SUM_TYPE = "decimal(26, 13)"
_PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with sorted ``languages`` and all tree ``nodes`` as ``lang, node, count`` rows.

    ``trees`` holds each language's nodes and counts in memory. It is empty above ``max_nodes``
    total nodes.
    """

    order: int
    languages: list[str]
    nodes: DataFrame
    max_nodes: int
    trees: dict[str, tuple[np.ndarray, np.ndarray]]


def train(
    rows: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 3,
    max_nodes: int = 500_000,
) -> LanguageModel:
    """Count contexts of up to ``order`` bytes over the full text of every labelled row.

    Nodes are never pruned. ``max_nodes`` only limits what is collected and broadcast and does not
    affect predictions. Duplicate rows are counted each time, and empty texts contribute nothing.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    suffixes = F.array(
        *(_node_suffix_column("leaf", length) for length in range(1, order + 2))
    )
    nodes = checkpoint_rows(
        _count_leaves(rows, text, F.col(lang), order)
        .select("lang", F.explode(suffixes).alias("node"), "count")
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )
    tree_sizes = dict(sorted(nodes.groupBy("lang").count().collect()))
    trees = {}
    if sum(tree_sizes.values()) <= max_nodes:
        collected = nodes.toArrow().sort_by("node")
        for language in tree_sizes:
            tree = collected.filter(pc.field("lang") == language)
            trees[language] = (
                tree["node"].to_numpy().view(np.uint64),
                tree["count"].to_numpy(),
            )
    return LanguageModel(order, list(tree_sizes), nodes, max_nodes, trees)


def _count_leaves(rows: DataFrame, text: str, lang: Column, order: int) -> DataFrame:
    """Return ``lang, leaf, count`` aggregated over texts with a non-null ``lang``."""

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_chunk_slices(texts):
                    leaves = _extract_leaves(Texts.of(texts[chunk]), order).view(
                        np.int64
                    )
                    leaf, count = pc.value_counts(leaves).flatten()
                    labels = pa.repeat(language, len(leaf))
                    yield pa.record_batch(
                        {"lang": labels, "leaf": leaf, "count": count}
                    )

    return (
        rows.select(lang.cast("string").alias("lang"), F.col(text).alias("text"))
        .dropna()
        .mapInArrow(count_leaves, "lang string, leaf bigint, count bigint")
        .groupBy("lang", "leaf")
        .agg(F.sum("count").alias("count"))
    )


def detect_language(
    rows: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` and the full text's code length ``code_bits``.

    The prior is uniform, and ties are broken alphabetically. The posterior includes a baseline for
    unknown languages, so a text that no tree can compress scores close to 0. Null texts and texts
    without letters get ``und`` with score 0 and null bits, as do all texts if the model has no
    languages. No rows are dropped.
    """
    if model.languages and not model.trees:
        return _detect_language_with_joins(rows, model, text)
    order = model.order
    languages = model.languages
    tree_arrays = model.trees

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        trees = [ContextTree(*tree, order) for tree in tree_arrays.values()]
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                texts = Texts.of(batch["text"][chunk])
                bits = _compute_code_lengths(texts, trees, order)
                yield _predict_from_bits(
                    languages, bits, np.diff(texts.offsets), batch["has_letter"][chunk]
                )

    return with_kernel_columns(
        rows, kernel, _PREDICTION_SCHEMA, text=F.col(text), has_letter=has_letter(text)
    )


def _detect_language_with_joins(
    rows: DataFrame, model: LanguageModel, text: str
) -> DataFrame:
    """Run ``detect_language`` using joins, for models too large to broadcast.

    Each distinct leaf's code length is computed once. Code lengths of the most frequent leaves are
    broadcast and summed map-side. The rest are aggregated and joined back on the text digest.
    """
    order = model.order
    languages = model.languages
    n_languages = len(model.languages)
    leaves = checkpoint_rows(
        _count_leaves(rows, text, F.lit(UNDETERMINED), order).drop("lang")
    )
    leaf_bits = checkpoint_rows(_compute_leaf_bits(leaves, model))
    top_leaves = checkpoint_rows(
        approx_most_frequent_rows(
            leaves, "leaf", "count", model.max_nodes // n_languages
        )
    )
    common_table = leaf_bits.join(
        F.broadcast(top_leaves), "leaf", "left_semi"
    ).toArrow()
    common_leaves = common_table["leaf"].to_numpy().view(np.uint64)
    # Append a row of zeros as the default for leaves missing from the lookup.
    common_bits = np.append(
        pc.list_flatten(common_table["bits"]), np.zeros(n_languages)
    ).reshape(-1, n_languages)

    @F.arrow_udf("array<double>")
    def sum_common_bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = KeyIndex(common_leaves)
        for batch in batches:
            for chunk in iter_chunk_slices(batch):
                texts = Texts.of(batch[chunk])
                leaf_indices = index.find(_extract_leaves(texts, order))
                sums = np.column_stack(
                    [row_sums(b[leaf_indices], texts.offsets) for b in common_bits.T]
                )
                yield list_array(np.arange(0, sums.size + 1, n_languages), sums.ravel())

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        for batch in batches:
            bits = batch["bits"].flatten().to_numpy().reshape(-1, n_languages).T
            yield _predict_from_bits(
                languages, bits, batch["size"].to_numpy(), batch["has_letter"]
            )

    summary_col, rare_col = (f"{name}_{uuid.uuid4().hex}" for name in ("own", "rare"))
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    summary = F.struct(
        digest,
        sum_common_bits.asNondeterministic()(content).alias("bits"),
        F.octet_length(content).cast("bigint").alias("size"),
        has_letter(text).alias("has_letter"),
    )
    rare_bits = checkpoint_rows(
        _sum_rare_leaf_bits(
            rows.select(digest, content.alias("text")), leaf_bits, common_leaves, order
        )
    )
    joined = rows.withColumn(summary_col, summary).join(
        rare_bits.select(F.struct("*").alias(rare_col)),
        F.col(summary_col).digest == F.col(rare_col).digest,
        "left",
    )
    total_bits = F.zip_with(
        F.col(summary_col).bits, F.col(rare_col).bits, lambda a, b: a + b
    )
    inputs = {name: F.col(summary_col)[name] for name in ("size", "has_letter")}
    inputs["bits"] = F.coalesce(total_bits, F.col(summary_col).bits)
    return with_kernel_columns(joined, kernel, _PREDICTION_SCHEMA, **inputs).drop(
        summary_col, rare_col
    )


def _compute_leaf_bits(leaves: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``ContextTree.bits`` for every language using joins, returning ``leaf, bits``.

    Suffixes of each length build on those one byte shorter, which limits every join key to 256 rows
    per language.
    """
    nodes = model.nodes
    context = F.shiftright("node", 8).alias("context")
    lengths = range(1, model.order + 2)
    backoff_node = F.coalesce(
        *(
            F.when(F.shiftright("node", 8 * n) == 1, _node_suffix_column("node", n - 1))
            for n in lengths
        )
    )
    backoff_counts = nodes.withColumnsRenamed(
        {"node": "shorter", "count": "shorter_count"}
    )
    contexts = checkpoint_rows(
        nodes.withColumn("shorter", backoff_node)
        .join(backoff_counts, ["lang", "shorter"], "left")
        .groupBy("lang", context)
        .agg(
            (F.sum("count") + F.count("*")).alias("mass"),
            F.count("*").alias("escapes"),
            F.zeroifnull(F.sum("shorter_count")).alias("ruled_out"),
        )
    )
    unseen_byte_bits = F.log2(F.greatest(256 - F.col("escapes"), F.lit(1)))
    node_bits = contexts.where("context = 1").select(
        "lang", "context", "mass", unseen_byte_bits
    )
    exclusion_factor = (F.col("shorter_mass") - F.col("ruled_out")) / F.col(
        "shorter_mass"
    )
    escape_bits = F.zeroifnull(
        F.log2(F.col("mass") / F.col("escapes") * exclusion_factor)
    )
    bits = F.coalesce(
        F.log2(F.col("mass") / F.col("count")), escape_bits + F.col("shorter_bits")
    )
    for length in lengths:
        level_contexts = contexts.where(F.shiftright("context", 8 * (length - 1)) == 1)
        node_bits = (
            leaves.select(_node_suffix_column("leaf", length).alias("node"))
            .distinct()
            .withColumn("shorter", _node_suffix_column("node", length - 1))
            .join(
                node_bits.toDF("lang", "shorter", "shorter_mass", "shorter_bits"),
                "shorter",
            )
            .withColumn("context", context)
            .join(level_contexts, ["lang", "context"], "left")
            .join(
                nodes.where(F.shiftright("node", 8 * length) == 1),
                ["lang", "node"],
                "left",
            )
            .select("lang", "node", "mass", bits.alias("bits"))
        )
    leaf = F.col("node") - (1 << 8 * lengths[-1])
    return _sum_bits_by_language(node_bits.withColumn("leaf", leaf), "leaf")


def _sum_rare_leaf_bits(
    rows: DataFrame, leaf_bits: DataFrame, common_leaves: np.ndarray, order: int
) -> DataFrame:
    """Return ``digest, bits`` per distinct text, summed over leaves not in ``common_leaves``."""

    def count_rare_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(common_leaves)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                texts = Texts.of(batch["text"][chunk])
                leaves = _extract_leaves(texts, order)
                is_rare = index.find(leaves) < 0
                occurrences = {
                    "row": offsets_to_row_indices(texts.offsets)[is_rare],
                    "leaf": leaves[is_rare].view(np.int64),
                }
                counts = (
                    pa.table(occurrences)
                    .group_by(["row", "leaf"])
                    .aggregate([([], "count_all")])
                )
                for count_batch in counts.to_batches():
                    digests = batch["digest"][chunk].take(count_batch["row"])
                    yield pa.record_batch(
                        {
                            "digest": digests,
                            "leaf": count_batch["leaf"],
                            "count": count_batch["count_all"],
                        }
                    )

    sums = (
        rows.mapInArrow(count_rare_leaves, "digest binary, leaf bigint, count bigint")
        .distinct()
        .join(leaf_bits, "leaf")
        .select("digest", "count", F.posexplode("bits").alias("lang", "bits"))
        .groupBy("digest", "lang")
        .agg(
            F.sum(F.expr("count * bits").cast(_BITS_SUM_TYPE))
            .cast("double")
            .alias("bits")
        )
    )
    return _sum_bits_by_language(sums, "digest")


def _sum_bits_by_language(rows: DataFrame, key: str) -> DataFrame:
    sorted_by_lang = F.sort_array(F.collect_list(F.struct("lang", "bits")))
    return rows.groupBy(key).agg(sorted_by_lang["bits"].alias("bits"))


def _predict_from_bits(
    languages: list[str],
    bits: np.ndarray,
    byte_lengths: np.ndarray,
    contains_letter: pa.Array,
) -> pa.StructArray:
    """Predict each text's language and score from ``bits``, a language-by-text matrix."""
    is_scorable = contains_letter.to_numpy(zero_copy_only=False) & bool(languages)
    min_bits = bits.min(axis=0)
    best_indices = np.where(is_scorable, bits.argmin(axis=0), len(languages))
    candidate_bits = np.vstack([bits, UNKNOWN_BITS * byte_lengths])
    return struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(best_indices),
        score=is_scorable * np.exp2(-np.logaddexp2.reduce(min_bits - candidate_bits)),
        code_bits=pa.array(min_bits, mask=~is_scorable),
    )


def has_letter(text: str) -> Column:
    """Return whether a text column contains a Unicode letter, or false for nulls."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


class ContextTree:
    """Static PPM model with escape method C and full exclusion (Moffat 1990)."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._order = order
        self._nodes = KeyIndex(nodes)
        self._counts = counts
        contexts, context_indices = np.unique(nodes >> 8, return_inverse=True)
        self._contexts = KeyIndex(contexts)
        backoff_counts = np.zeros(len(nodes))
        for length in range(1, order + 1):
            level_mask = nodes >> 8 * (length + 1) == 1
            backoff_counts[level_mask] = counts[
                self._nodes.find(_node_suffix(nodes[level_mask], length))
            ]
        # The last entry of each array is the default for unseen contexts, which escape in 0 bits.
        self._total = np.append(np.bincount(context_indices, counts), 0)
        self._escapes = np.append(np.bincount(context_indices), 1)
        self._ruled_out = np.append(np.bincount(context_indices, backoff_counts), 0)

    def bits(self, leaves: np.ndarray) -> np.ndarray:
        """Return the code length of each leaf's last byte, given the preceding bytes."""
        bits, excluded_mass = np.zeros(len(leaves)), 0
        pending = np.arange(len(leaves))
        for length in range(self._order + 1, 0, -1):
            suffixes = _node_suffix(leaves[pending], length)
            node_indices = self._nodes.find(suffixes)
            context_indices = self._contexts.find(suffixes >> 8)
            weight = np.where(
                node_indices >= 0,
                self._counts[node_indices],
                self._escapes[context_indices],
            )
            mass = (
                self._total[context_indices]
                + self._escapes[context_indices]
                - excluded_mass
            )
            bits[pending] += np.log2(mass / weight)
            pending = pending[node_indices < 0]
            excluded_mass = self._ruled_out[context_indices[node_indices < 0]]
        bits[pending] += np.log2(max(1, 256 - self._escapes[0]))
        return bits


def _compute_code_lengths(
    texts: Texts, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return a language-by-text matrix of code lengths, scoring each distinct leaf only once."""
    leaves = pa.array(_extract_leaves(texts, order)).dictionary_encode()
    unique_leaves = leaves.dictionary.to_numpy()
    leaf_indices = leaves.indices.to_numpy().astype(np.int64)
    lengths = np.zeros((max(1, len(trees)), len(texts.offsets) - 1))
    for lang_index, tree in enumerate(trees):
        lengths[lang_index] = row_sums(
            tree.bits(unique_leaves).take(leaf_indices), texts.offsets
        )
    return lengths


def _extract_leaves(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte with its ``order`` preceding bytes, left-padding each text with spaces."""
    padded = np.append(np.zeros(8, np.uint8), texts.data)
    leaves = np.ndarray(len(texts.data), ">u8", padded, offset=1, strides=(1,)).astype(
        np.uint64
    )
    leaves &= (1 << 8 * (order + 1)) - 1
    for prefix_length in range(1, order + 1):
        positions = (
            texts.offsets[:-1][np.diff(texts.offsets) >= prefix_length]
            + prefix_length
            - 1
        )
        spaces = int.from_bytes(
            b" " * (order + 1 - prefix_length) + bytes(prefix_length)
        )
        leaves[positions] = leaves[positions] & ((1 << 8 * prefix_length) - 1) | spaces
    return leaves


def _node_suffix(nodes: np.ndarray, length: int) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return nodes & (sentinel_bit - 1) | sentinel_bit


def _node_suffix_column(column: str, length: int) -> Column:
    sentinel_bit = 1 << 8 * length
    return F.col(column) % sentinel_bit + sentinel_bit
