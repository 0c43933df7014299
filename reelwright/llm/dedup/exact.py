"""Exact deduplication against a static index of previously seen texts.

The index is a table with one row per shard of SHA-256 digests. Each shard has a minimal perfect
hash whose slots store the full digest and the canonical document id (``winner``), about 40 bytes
per distinct text. It can be saved like any table and reused for later crawls without rehashing the
history. Digests are deduplicated before lookup, so each distinct text is looked up only once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.dedup.perfect_hash import PerfectHash
from reelwright.llm.tables import deduplicate_by_key, checkpoint_rows
from reelwright.llm.texts import Texts
from reelwright.operators.sizing import task_count
from reelwright.operators.skew import join_aggregate

SHARD_DIGESTS = 65_536
SHARDS_PER_TASK = 4
_INDEX_SCHEMA = """
    shard bigint, shards bigint, level_offsets array<bigint>, bits binary, digests binary,
    winners array<bigint>"""


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return F.unhex(F.sha2(text, 256))


def build_index(history: DataFrame) -> DataFrame:
    """Index the distinct texts of ``doc_id, text``, using each text's largest id as canonical."""
    texts = _texts(history)
    min_shards = math.ceil(texts.count() / SHARD_DIGESTS)
    shards = max(min_shards, SHARDS_PER_TASK * task_count(history.sparkSession))

    def build_shard(entries: pa.Table) -> pa.Table:
        digests = _digests_to_uint64(entries["digest"])
        perfect_hash = PerfectHash.build(digests)
        slot_order = np.argsort(perfect_hash.slots(digests))
        shard = {
            "shard": entries["shard"][0],
            "shards": shards,
            "level_offsets": perfect_hash.level_offsets,
            "bits": np.packbits(perfect_hash.bits).tobytes(),
            "digests": digests[slot_order].tobytes(),
            "winners": entries["newest"].to_numpy()[slot_order],
        }
        return pa.Table.from_pylist([shard])

    entries = _shard_distinct_digests(
        texts.withColumn("digest", text_digest(F.col("text"))), shards
    )
    return checkpoint_rows(
        entries.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def find_exact_duplicates(
    documents: DataFrame, index: DataFrame, archive: DataFrame | None = None
) -> DataFrame:
    """Group documents with identical text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, historical_id``. ``keep_id`` is the
    largest id among the identical ``documents``, and ``historical_id`` is the text's canonical id
    in ``index``, if any. Texts missing from the index are grouped among themselves. Every digest
    match is verified byte by byte against the canonical text, which is read from ``documents`` or
    from ``archive``, the remaining historical documents. Matches that fail verification are
    regrouped by their full text.

    Texts are compared without truncation or normalization, and null equals the empty string.
    Rows with a null id are dropped, rows that share an id count as one document, other columns are
    ignored, and either table may be empty.
    """
    texts = _texts(documents)
    digests = checkpoint_rows(
        texts.select("doc_id", text_digest(F.col("text")).alias("digest"))
    )
    matches = checkpoint_rows(digests.join(_look_up_digests(digests, index), "digest"))
    collisions = _resolve_hash_collisions(
        matches, texts if archive is None else texts.union(_texts(archive))
    )
    is_verified = F.col("regrouped").isNull()
    members = matches.join(collisions, "doc_id", "left").withColumns(
        {
            "group": F.coalesce("regrouped", "winner"),
            "historical_id": F.when(F.col("indexed") & is_verified, F.col("winner")),
        }
    )
    groups = members.groupBy("group").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_aggregate(members, groups, "group").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "historical_id",
    )


def filter_new_documents(
    incoming: DataFrame, index: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one ``incoming`` row per distinct text that is not in the indexed ``history``."""
    new_documents = find_exact_duplicates(incoming, index, history).where(
        "kept AND historical_id IS NULL"
    )
    return deduplicate_by_key(incoming, "doc_id").join(
        new_documents, "doc_id", "left_semi"
    )


def deduplicate(documents: DataFrame) -> DataFrame:
    """Run ``find_exact_duplicates`` on a corpus that has no index yet.

    Ids increase over time, so the lower half of the id range is indexed as the history, and then
    all documents are looked up. The split point affects only ``historical_id``.
    """
    min_id, max_id = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    history = documents.where(F.col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2)
    return find_exact_duplicates(documents, build_index(history))


def _texts(documents: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return deduplicate_by_key(texts, "doc_id")


def _shard_distinct_digests(digests: DataFrame, shards: int) -> DataFrame:
    distinct_digests = digests.groupBy("digest").agg(F.max("doc_id").alias("newest"))
    return distinct_digests.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(shards))
    )


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return Texts.of(digests.combine_chunks()).data.view(np.uint64).reshape(-1, 4)


def _look_up_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``digest, indexed, winner``; unindexed digests fall back to their largest ``doc_id``."""

    def probe_shard(lookups: pa.Table, shard: pa.Table) -> pa.Table:
        is_indexed = np.zeros(lookups.num_rows, bool)
        canonical_ids = lookups["newest"].to_numpy()
        if shard.num_rows and lookups.num_rows:
            bits = np.unpackbits(
                np.frombuffer(shard["bits"][0].as_py(), np.uint8)
            ).view(bool)
            perfect_hash = PerfectHash(
                bits, shard["level_offsets"][0].values.to_numpy()
            )
            lookup_keys = _digests_to_uint64(lookups["digest"])
            slots = perfect_hash.slots(lookup_keys)
            is_indexed = (
                _digests_to_uint64(shard["digests"])[slots] == lookup_keys
            ).all(axis=1)
            canonical_ids = np.where(
                is_indexed, shard["winners"][0].values.to_numpy()[slots], canonical_ids
            )
        return pa.table(
            {
                "digest": lookups["digest"],
                "indexed": is_indexed,
                "winner": canonical_ids,
            }
        )

    shards = index.agg(F.max("shards")).first()[0] or 1
    # When lookups outnumber the history, split them into parts and replicate the shard to each.
    parts_per_shard = max(1, math.ceil(digests.count() / shards / SHARD_DIGESTS))
    lookups = _shard_distinct_digests(digests, shards)
    lookups = lookups.withColumn("part", F.pmod(F.hash("digest"), parts_per_shard))
    replicated_index = index.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts_per_shard - 1)))
    )
    cogrouped = lookups.groupBy("shard", "part").cogroup(
        replicated_index.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(
        probe_shard, "digest binary, indexed boolean, winner bigint"
    )


def _resolve_hash_collisions(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id, regrouped`` for documents whose text differs from their canonical text."""
    duplicates = matches.where("doc_id != winner").select("doc_id", "winner")
    canonical_ids = (
        duplicates.select("winner")
        .distinct()
        .select(F.col("winner").alias("doc_id"), "winner")
    )
    matched_texts = checkpoint_rows(
        texts.join(duplicates.union(canonical_ids), "doc_id")
    )
    canonical_texts = matched_texts.where("doc_id = winner").select(
        "winner", F.col("text").alias("original")
    )
    mismatches = checkpoint_rows(
        matched_texts.where("doc_id != winner")
        .join(canonical_texts, "winner", "left")
        .where(~F.col("text").eqNullSafe(F.col("original")))
        .select("doc_id", "text")
    )
    groups = mismatches.groupBy("text").agg(F.max("doc_id").alias("regrouped"))
    return join_aggregate(mismatches, groups, "text").drop("text")
