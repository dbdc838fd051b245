"""Near-duplicate detection using MinHash LSH banding with sequential Bayesian verification.

This follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012). Texts that share a bucket in any band are candidate pairs. Their signatures are
compared in batches to prune clearly dissimilar pairs early, and the remaining pairs are verified on
their full shingle sets.

A bucket's full set of pairs is never materialized, and no bucket is truncated:

1. Identical texts are deduplicated to one representative.
2. Each member of a bucket is compared with the bucket's pivot. This connects even a very large
   group of near-duplicates in linear time.
3. Members that are still in different connected components are compared pairwise, in tiles of
   bounded size. Only edges that merge components are kept.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import (
    matrix_to_binary,
    binary_to_matrix,
    to_list_array,
    to_python_values,
    slice_batches,
    rebatch_by_key,
)
from hazecast.llm.joins import (
    lookup_join,
    hot_keys,
    salted_join,
    split_by_bloom_filter,
    anti_join,
)
from hazecast.llm.minhash import MinHash
from hazecast.llm.texts import select_id_and_text
from hazecast.operators.components import find_component_roots
from hazecast.operators.skew import skew_aware_join
from hazecast.sources.scratch import store

_BLOCK_BYTES = 8 << 20
_PIVOT_BLOCK_BYTES = 1 << 20
_PIVOT_BLOCK_ROWS = 32
# Side bit flags: two rows in a tile are compared unless both are _LEFT or both are _RIGHT.
_LEFT, _RIGHT, _BOTH = 1, 2, 3


def find_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in a connected component of similar texts, and that document
    is kept. Words are split on ASCII whitespace, and A-Z are lowercased. A tile holds at most two
    blocks of about ``block_rows`` texts.

    A text that is null or has no words matches nothing. The same applies to a row with a null id,
    which is kept with a null component. Rows that share an id share a component. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sketches = store(_compute_sketches(texts, method), "sketches")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicates = _find_identical_texts(valid_sketches)
    distinct_sketches = anti_join(valid_sketches, duplicates, ["doc_id", "digest"])
    members = _get_bucket_members(distinct_sketches)

    def find_edges(tile_rows: DataFrame) -> DataFrame:
        candidates = store(
            _prune_candidates(store(tile_rows, "seats"), valid_sketches, method),
            "plausible-pairs",
        )
        return store(_verify_candidates(candidates, texts, method), "links")

    pivot_roots = find_component_roots(find_edges(_assign_pivot_tiles(members)))
    remaining_edges = find_edges(
        _assign_remaining_tiles(members, pivot_roots, block_rows)
    )
    components = _assign_component_ids(
        sketches.select("doc_id", "n_shingles"),
        duplicates,
        pivot_roots,
        remaining_edges,
    )
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            contents = to_python_values(batch["text"].cast(pa.binary()))
            shingle_sets = list(method.hashed_shingles(batch["text"]))
            buckets, signatures = method.sketch(shingle_sets)
            yield [
                batch["doc_id"],
                [len(hashes) for hashes in shingle_sets],
                [len(content) for content in contents],
                [hashlib.sha256(content).digest() for content in contents],
                to_list_array(
                    buckets.ravel(), np.arange(len(shingle_sets) + 1) * method.n_bands
                ),
                matrix_to_binary(signatures),
            ]

    schema = """doc_id long, n_shingles long, n_bytes long, digest binary,
        buckets array<long>, signature binary"""
    return map_batches(texts, sketch_batches, schema)


def _find_identical_texts(sketches: DataFrame) -> DataFrame:
    """Return each exact duplicate's ``doc_id`` and ``digest``, and the ``first`` id with its text."""
    digests = sketches.select("doc_id", "digest")
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return store(
        salted_join(digests, first_ids, ["digest"]).filter("doc_id != first"), "copies"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each non-singleton ``bucket``, with its ``band`` and ``pivot``.

    The pivot is the member with the smallest id hash, so it tends to come from the bucket's largest
    group and to be the same in all bands.
    """
    members = sketches.select(
        "doc_id", "n_bytes", posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = store(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("n"), min_by("doc_id", xxhash64("doc_id")).alias("pivot")
        )
        .filter("n > 1"),
        "shared-buckets",
    )
    candidates = split_by_bloom_filter(members, shared_buckets, ["bucket"])[0]
    hot_buckets = hot_keys(shared_buckets, ["bucket"], "n")
    return store(
        skew_aware_join(candidates, shared_buckets, ["bucket"], hot=hot_buckets),
        "bucket-members",
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Tile each pivot with blocks of its members, so its text is shuffled once per block.

    A member is compared with each of its pivots once, in the largest bucket that they share.
    """
    pairs = (
        members.filter("doc_id != pivot")
        .groupBy("doc_id", "pivot")
        .agg(F.max(struct("n", "bucket", "n_bytes")).alias("largest"))
        .select("doc_id", "pivot", "largest.*")
    )
    # Round the block count up to a power of two so that members of similar length share blocks.
    estimated_bytes = col("n") * greatest(
        "n_bytes", lit(_PIVOT_BLOCK_BYTES // _PIVOT_BLOCK_ROWS)
    )
    n_blocks = F.pow(2, ceil(log2(ceil(estimated_bytes / _PIVOT_BLOCK_BYTES)))).cast(
        "long"
    )
    tile = xxhash64("bucket", n_blocks, pmod(xxhash64("doc_id", "pivot"), n_blocks))
    sides = create_map(lit(_LEFT), "doc_id", lit(_RIGHT), "pivot")
    tile_rows = pairs.select(
        tile.alias("tile"), explode(sides).alias("side", "doc_id")
    ).distinct()
    return tile_rows.withColumns({"label": col("doc_id"), "band": lit(0)})


def _assign_remaining_tiles(
    members: DataFrame, roots: DataFrame, block_rows: int
) -> DataFrame:
    """Assign tiles that cover all pairs in a bucket whose component ``label`` values differ.

    A large bucket is split into blocks, with its largest component in separate blocks. Those need
    not be compared with each other, so the cost of a very large component is linear in its size.
    """
    non_pivots = members.filter("doc_id != pivot AND n > 2")
    labelled = store(
        non_pivots.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            "bucket",
            "band",
            "doc_id",
            "n_bytes",
            coalesce("root", "doc_id").alias("label"),
        ),
        "labelled-members",
    )
    # Weight rows by size so that blocks of long texts hold fewer rows.
    weighted_size = F.sum(greatest("n_bytes", lit(_BLOCK_BYTES // block_rows))).alias(
        "load"
    )
    multi_component_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(weighted_size)
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("load"), F.max(struct("load", "label")).alias("largest")
        )
        .filter("load > largest.load")
    )

    def count_blocks(size: Column) -> Column:
        return ceil(size / _BLOCK_BYTES).cast("int")

    is_large = col("load") > _BLOCK_BYTES
    layout = multi_component_buckets.select(
        "bucket",
        when(is_large, col("largest.label")).alias("major"),
        count_blocks(col("load") - col("largest.load")).alias("n_minor"),
        when(is_large, count_blocks(col("largest.load"))).otherwise(0).alias("n_major"),
    )
    block_expr = "if(label = major, n_minor + pmod(hash(doc_id), n_major), pmod(hash(doc_id), n_minor))"
    n_paired_blocks = "if(label = major, n_minor, n_minor + n_major)"
    return (
        salted_join(labelled, layout, ["bucket"])
        .withColumn("block", expr(block_expr))
        .withColumn("other", expr(f"explode(sequence(0, {n_paired_blocks} - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "doc_id",
            "label",
            f"if(block = other, {_BOTH}, if(block < other, {_LEFT}, {_RIGHT})) AS side",
            "band",
        )
    )


def _partition_by_tile(tile_rows: DataFrame) -> DataFrame:
    return tile_rows.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _prune_candidates(
    tile_rows: DataFrame, sketches: DataFrame, method: MinHash
) -> DataFrame:
    """Return the rows that are in a candidate pair, each with its later ``partners`` in the tile."""

    def prune_batches(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "tile"):
            left, right = _find_candidate_pairs(batch, method)
            order = np.argsort(left, kind="stable")
            paired_rows = np.union1d(left, right)
            offsets = np.append(left[order].searchsorted(paired_rows), len(left))
            partners = to_list_array(batch["doc_id"].take(right[order]), offsets)
            yield [
                *batch.select(["tile", "doc_id", "label"]).take(paired_rows).columns,
                partners,
            ]

    sketch_lookup = sketches.select("doc_id", "n_shingles", "buckets", "signature")
    with_sketches = lookup_join(tile_rows, sketch_lookup, ["doc_id"])
    schema = "tile long, doc_id long, label long, partners array<long>"
    return map_batches(_partition_by_tile(with_sketches), prune_batches, schema)


def _find_candidate_pairs(batch: pa.RecordBatch, method: MinHash) -> np.ndarray:
    """Return the row pairs within each tile that pass the Bayesian test, scanning by row offset."""
    columns = ("tile", "side", "label", "band", "n_shingles")
    tile, side, label, band, size = (batch[name].to_numpy() for name in columns)
    buckets = batch["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    signatures = binary_to_matrix(batch["signature"])
    is_earlier_band = np.arange(buckets.shape[1]) < band[:, None]

    pairs = [np.zeros((2, 0), np.int32)]
    rows = np.arange(len(tile), dtype=np.int32)
    for offset in count(1):
        rows = rows[rows + offset < len(tile)]
        rows = rows[tile[rows] == tile[rows + offset]]
        if not len(rows):
            return np.concatenate(pairs, axis=1)
        a, b = rows, rows + offset
        passes_size_filter = method.is_similar(
            np.minimum(size[a], size[b]), size[a], size[b]
        )
        a = a[
            (side[a] | side[b] == _BOTH) & (label[a] != label[b]) & passes_size_filter
        ]
        b = a + offset
        # A pair that shares several buckets is only compared in the first matching band.
        a = a[~((buckets[a] == buckets[b]) & is_earlier_band[a]).any(axis=1)]
        a = a[method.survivors(signatures, a, a + offset)]
        pairs.append(np.stack([a, a + offset]))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Verify candidate pairs and return edges between labels that span the resulting components."""

    def verify_batches(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_key(slice_batches(batches), "tile"):
            yield list(
                np.array(list(_find_spanning_edges(batch, method)), np.int64)
                .reshape(-1, 2)
                .T
            )

    return map_batches(
        _partition_by_tile(lookup_join(candidates, texts, ["doc_id"])),
        verify_batches,
        "a long, b long",
    )


def _find_spanning_edges(
    batch: pa.RecordBatch, method: MinHash
) -> Iterator[tuple[int, int]]:
    labels = batch["label"].to_pylist()
    shingle_hashes = [
        hashes
        for chunk in slice_batches([batch])
        for hashes in method.hashed_shingles(chunk["text"])
    ]
    contents = batch["text"].cast(pa.binary())
    rows_by_key: dict[tuple[int, int], list[int]] = {}
    for row, key in enumerate(
        zip(batch["tile"].to_pylist(), batch["doc_id"].to_pylist())
    ):
        rows_by_key.setdefault(key, []).append(row)
    parent = dict(zip(labels, labels))

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    @lru_cache(maxsize=2)
    def get_shingles(row: int) -> set[tuple[bytes, ...]]:
        return method.shingles(contents[row].as_py())

    def are_similar(a: int, b: int) -> bool:
        """Reject most pairs cheaply on shingle hashes, then confirm on the exact shingles."""
        nearest = shingle_hashes[b].take(
            shingle_hashes[b].searchsorted(shingle_hashes[a]), mode="clip"
        )
        n_common = np.count_nonzero(nearest == shingle_hashes[a])
        if not method.is_similar(
            n_common, len(shingle_hashes[a]), len(shingle_hashes[b])
        ):
            return False
        left, right = get_shingles(a), get_shingles(b)
        return method.is_similar(len(left & right), len(left), len(right))

    for a, (tile, partners) in enumerate(
        zip(batch["tile"].to_pylist(), batch["partners"])
    ):
        for partner in partners.values.to_numpy().tolist():
            for b in rows_by_key[tile, partner]:
                low, high = sorted((find_root(labels[a]), find_root(labels[b])))
                if low != high and are_similar(a, b):
                    parent[high] = low
                    yield high, low


def _assign_component_ids(
    docs: DataFrame, duplicates: DataFrame, *edge_dfs: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest id connected to each ``doc_id`` by duplicates or edges."""
    edges = duplicates.select("doc_id", "first")
    for edge_df in edge_dfs:
        edges = edges.union(edge_df)
    roots = find_component_roots(edges).withColumnRenamed("node", "doc_id")
    return docs.join(roots, "doc_id", "left").select(
        *docs.columns, coalesce("root", "doc_id").alias("component_id")
    )
