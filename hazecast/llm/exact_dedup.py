"""Exact deduplication against a minimal perfect hash index of historical documents.

Distinct historical digests are hash-partitioned into shards of bounded size. Each shard is one row
holding a minimal perfect hash. Each slot stores a full digest and the id of the canonical document
(``winner``), the first one with that text. A document matches the index if its slot holds the same
digest. Unmatched documents are deduplicated against each other. Before a document is marked as a
duplicate, its text is compared byte for byte with the canonical text, so hash collisions cannot
cause data loss.

Only digests and ids are shuffled for every document. Text is shuffled only for duplicates and
their canonical documents.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import binary_to_matrix, find_run_offsets, rebatch_by_key
from hazecast.llm.joins import hot_keys, salted_join, split_by_bloom_filter, anti_join
from hazecast.llm.perfect_hash import PerfectHash
from hazecast.llm.texts import (
    column_named,
    comparable_columns,
    select_id_and_text,
    with_row_key,
)
from hazecast.sources.scratch import store

_SHARD_SCHEMA = "shard int, level_sizes array<int>, bits binary, digests binary, winners array<long>"
_SHARDS_PER_TASK = 4


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces need no replacement."""
    return regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


Digest = Callable[[Column], Column]


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index of historical documents, with their ``texts`` and the ``digest`` function."""

    shards: DataFrame
    n_shards: int
    texts: DataFrame
    digest: Digest = sha256

    def save(self, path: str) -> None:
        """Write the shards to a new directory for lookups by later incremental loads."""
        self.shards.withColumn("n_shards", lit(self.n_shards)).write.parquet(path)

    @classmethod
    def load(
        cls, path: str, history: DataFrame, digest: Digest = sha256
    ) -> "DigestIndex":
        """Load the saved index for ``history``, which has ``doc_id`` and ``text`` columns."""
        shards = history.sparkSession.read.parquet(path)
        n_shards = shards.agg(F.max("n_shards")).first()[0] or 1
        return cls(
            shards.drop("n_shards"),
            n_shards,
            with_row_key(select_id_and_text(history)),
            digest,
        )


def build_history_index(
    history: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = sha256,
    shard_keys: int = 100_000,
) -> DigestIndex:
    """Index the distinct texts of rows with a non-null id, up to about ``shard_keys`` per shard.

    ``digest`` maps a text to a fixed-width binary value.
    """
    texts = with_row_key(select_id_and_text(history, id_col, text_col))
    return DigestIndex(
        *_build_shards(_compute_digests(texts, digest), shard_keys), texts, digest
    )


def find_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_keys: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Texts are compared after collapsing ASCII whitespace; null is treated as empty. If a text is in
    ``history``, the historical document stays canonical. Otherwise the smallest id is kept.
    ``group_size`` counts the rows of ``docs`` with the same text. Without a history, the lower half
    of the ids is indexed instead, so every group keeps its smallest id.

    Rows with the same id and text get the same result. A row with a null id is kept only if none of
    its duplicates has an id. Other columns are ignored, and empty input returns an empty result.
    """
    groups = _group_duplicates(
        with_row_key(select_id_and_text(docs, id_col, text_col)), history, shard_keys
    )
    return groups.select("row_key.doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_keys: int = 100_000,
) -> DataFrame:
    """Return exactly one row per distinct text not in ``history``, with its columns unchanged.

    This is the row ``find_exact_duplicates`` keeps. Ties caused by duplicate or null ids are broken
    by a hash of the row's columns. Different texts are kept even if they share an id.
    """
    row_struct = struct(*map(column_named, docs.columns)).alias("row")
    tiebreaker = xxhash64(*comparable_columns(docs, docs.columns)).alias("draw")
    rows = with_row_key(
        select_id_and_text(docs, id_col, text_col, row_struct, tiebreaker)
    )
    groups = _group_duplicates(rows.drop("row", "draw"), history, shard_keys)
    duplicate_keys = store(
        groups.filter("NOT kept").select("row_key").distinct(), "dropped"
    )
    retained = anti_join(rows, duplicate_keys, ["row_key"])

    canonical_counts = (
        groups.filter("kept AND group_size > 1")
        .groupBy("row_key.doc_id", "digest")
        .count()
    )
    tied_ids = store(canonical_counts.filter("count > 1").select("doc_id"), "tied-ids")
    if tied_ids.isEmpty():
        return retained.select("row.*")
    candidates, unique_rows = split_by_bloom_filter(retained, tied_ids, ["doc_id"])
    by_text = candidates.groupBy("doc_id", normalise_whitespace(col("text")))
    deduplicated = by_text.agg(min_by("row", "draw").alias("row"))
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _group_duplicates(
    texts: DataFrame, history: DigestIndex | None, shard_keys: int
) -> DataFrame:
    """Return ``row_key``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` per row."""
    digests = store(
        _compute_digests(texts, history.digest if history else sha256), "digests"
    )
    index = history
    if index is None:
        median_id = digests.agg(approx_percentile("doc_id", 0.5)).first()[0] or 0
        lower_half = digests.filter(col("doc_id") <= median_id)
        index = DigestIndex(*_build_shards(lower_half, shard_keys), texts)

    probed = store(_probe_index(digests, index), "looked-up")
    # Use the indexed canonical id if there is a match, otherwise the group's smallest id.
    groups = probed.groupBy("digest").agg(
        coalesce(F.min("winner"), F.min("row_key.doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    assignments = store(
        salted_join(probed.drop("winner"), groups, ["digest"]), "claims"
    )
    is_canonical = col("row_key.doc_id").eqNullSafe(col("keep_id"))
    return _resolve_hash_collisions(assignments, texts, history).withColumn(
        "kept", is_canonical
    )


def _compute_digests(texts: DataFrame, digest: Digest) -> DataFrame:
    return texts.select(
        "doc_id", "row_key", digest(normalise_whitespace(col("text"))).alias("digest")
    )


def _with_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    return rows.withColumn("shard", pmod(xxhash64("digest"), n_shards).cast("int"))


def _build_shards(digests: DataFrame, shard_keys: int) -> tuple[DataFrame, int]:
    digests = digests.filter("doc_id IS NOT NULL")
    n_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        math.ceil(digests.count() / shard_keys), _SHARDS_PER_TASK * n_partitions
    )
    canonical_ids = _with_shard(
        digests.groupBy("digest").agg(F.min("doc_id").alias("winner")), n_shards
    )

    def build_shard_rows(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "shard"):
            for start, stop in pairwise(find_run_offsets(batch["shard"].to_numpy())):
                shard = batch[start:stop]
                perfect_hash = PerfectHash.build(shard["digest"])
                slots = shard.take(np.argsort(perfect_hash.slots(shard["digest"])))
                payload = (
                    binary_to_matrix(slots["digest"]).tobytes(),
                    slots["winner"].to_numpy(),
                )
                row = (
                    shard["shard"][0].as_py(),
                    perfect_hash.level_sizes,
                    perfect_hash.bits,
                    *payload,
                )
                yield [[value] for value in row]

    by_shard = canonical_ids.repartition("shard").sortWithinPartitions("shard")
    return (
        store(map_batches(by_shard, build_shard_rows, _SHARD_SCHEMA), "digest-index"),
        n_shards,
    )


def _probe_index(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """Return each ``row_key`` and ``digest`` with its canonical id (``winner``), null if unmatched.

    Each shard row sorts directly before its probe rows, so they can be streamed. Probes are salted
    to handle skew from heavily duplicated texts, and shards are replicated for each salt.
    """
    probes = _with_shard(digests.drop("doc_id"), index.n_shards)
    n_salts = hot_keys(probes, ["shard"]).pieces
    probes = probes.withColumn("salt", pmod(F.hash("row_key"), n_salts))
    shards = index.shards.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    merged = (
        probes.unionByName(shards, allowMissingColumns=True)
        .repartition("shard", "salt")
        .sortWithinPartitions("shard", col("bits").isNull())
    )

    def probe_batches(batches: Batches) -> Iterator[list]:
        current_shard = perfect_hash = slot_digests = canonical_ids = None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, stop in pairwise(find_run_offsets(shard_ids)):
                rows = batch[start:stop]
                if rows["bits"][0].is_valid:
                    current_shard = shard_ids[start]
                    canonical_ids = rows["winners"][0].values.to_numpy()
                    perfect_hash = PerfectHash(
                        rows["level_sizes"][0].as_py(), rows["bits"][0].as_py()
                    )
                    slot_digests = binary_to_matrix(rows["digests"][:1]).reshape(
                        len(canonical_ids), -1
                    )
                probe_rows = rows.select(["row_key", "digest"]).filter(
                    rows["bits"].is_null()
                )
                matched_ids = pa.nulls(probe_rows.num_rows, pa.int64())
                if probe_rows.num_rows and current_shard == shard_ids[start]:
                    slots = perfect_hash.slots(probe_rows["digest"])
                    is_match = (
                        slot_digests[slots] == binary_to_matrix(probe_rows["digest"])
                    ).all(axis=1)
                    matched_ids = pa.array(canonical_ids[slots], mask=~is_match)
                yield [*probe_rows.columns, matched_ids]

    return map_batches(
        merged, probe_batches, f"{digests.drop('doc_id').schema.toDDL()}, winner long"
    )


def _resolve_hash_collisions(
    assignments: DataFrame, texts: DataFrame, history: DigestIndex | None
) -> DataFrame:
    """Verify that duplicates match their canonical text, and regroup hash collisions by text."""
    duplicates = assignments.filter("group_size > 1 OR NOT row_key.doc_id <=> keep_id")
    incoming = split_by_bloom_filter(texts, duplicates, ["row_key"])[0].join(
        duplicates.select("row_key", "digest").distinct(), "row_key"
    )
    historical = canonical_docs = incoming.limit(0)
    if history:
        historical = history.texts.withColumn(
            "digest", history.digest(normalise_whitespace(col("text")))
        )
        canonical_keys = duplicates.select(col("keep_id").alias("doc_id"), "digest")
        candidates = split_by_bloom_filter(historical, canonical_keys, ["doc_id"])[0]
        canonical_docs = candidates.join(
            canonical_keys.distinct(), ["doc_id", "digest"]
        )

    text_counts = (
        _group_by_text(_union_candidates(incoming, canonical_docs))
        .groupBy("digest")
        .count()
    )
    collisions = store(text_counts.filter("count > 1").drop("count"), "clashes")
    if collisions.isEmpty():
        return assignments
    colliding_rows = store(
        salted_join(_union_candidates(incoming, historical), collisions, ["digest"]),
        "clashing",
    )
    regrouped = salted_join(
        colliding_rows.filter("NOT is_past"),
        _group_by_text(colliding_rows),
        ["digest", "text"],
    )
    collision_free = salted_join(assignments, collisions, ["digest"], "left_anti")
    return collision_free.unionByName(regrouped.select(*assignments.columns))


def _union_candidates(incoming: DataFrame, historical: DataFrame) -> DataFrame:
    flagged_history = historical.withColumn("is_past", lit(True))
    combined = incoming.withColumn("is_past", lit(False)).unionByName(flagged_history)
    return combined.withColumn("text", normalise_whitespace(col("text")))


def _group_by_text(candidates: DataFrame) -> DataFrame:
    historical_id = when(col("is_past"), col("doc_id"))
    return candidates.groupBy("digest", "text").agg(
        coalesce(F.min(historical_id), F.min("doc_id")).alias("keep_id"),
        count_if(~col("is_past")).alias("group_size"),
    )
