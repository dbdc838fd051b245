"""BPE encoding that tokenizes passages shared across documents only once.

Content-defined chunking with a rolling hash splits a passage into the same chunks regardless of
its position. Each chunk that occurs in multiple documents is encoded once, and its token ids are
joined back to those documents. The remaining text is encoded per document.

A chunk boundary may fall inside a word, where concatenating token ids differs from encoding the
full text. Each boundary is therefore re-encoded in a window that grows until it exactly matches
the ids on both sides. Windows end at a single space between two words. The tokenizer must never
merge across such a space, which holds for BPE with end-of-word markers and for byte-level BPE.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import (
    to_binary_array,
    to_python_values,
    get_bytes_and_offsets,
    slice_batches,
)
from hazecast.llm.joins import annotate, hot_keys, split_by_bloom_filter
from hazecast.llm.texts import (
    ROW_KEY_FIELD,
    column_named,
    select_id_and_text,
    with_row_key,
)
from hazecast.llm.tokenizing import broadcast_tokenizer, load_codec, unpack_ids
from hazecast.operators.skew import skew_aware_join
from hazecast.sources.scratch import store

_GEAR_TABLE = np.random.default_rng(0).integers(1 << 32, size=256, dtype=np.uint32)
_DIGEST_BYTES = 16
# For shorter chunks, re-encoding the boundaries would cost more than encoding the chunk.
_MIN_REUSED_CHUNK_BYTES = 128
_IDS_PER_BATCH = 1 << 20

_WORD_BREAK = re.compile(rb"(?<=[!-~]) (?=[!-~])")


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    mean_chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, token ``ids`` and ``reused_bytes``.

    The ids match the ``tokenizers`` library's output without special tokens, truncation or padding.
    If ``decode`` is set, a ``decoded`` column holds the text ``decode_documents`` would return.

    Null or empty text yields no tokens. Every row is encoded, even with a null or duplicate id.
    Other columns are ignored, and empty input returns an empty result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = with_row_key(select_id_and_text(docs, id_col, text_col))
    occurrences = _find_shared_chunks(texts, mean_chunk_bytes)
    encoded_chunks = _encode_shared_chunks(
        texts, occurrences.filter("row_key = owner"), tokenizer
    )
    reused_by_row = (
        skew_aware_join(
            occurrences.drop("owner"),
            encoded_chunks,
            ["digest"],
            hot=hot_keys(occurrences, ["digest"]),
        )
        .groupBy("row_key")
        .agg(sort_array(collect_list(struct("start", "length", "ids"))).alias("reused"))
    )

    def encode_batches(batches: Batches) -> Iterator[list]:
        codec = load_codec(tokenizer.value)
        for batch in slice_batches(batches):
            contents = to_python_values(batch["text"].cast(pa.binary()))
            reused = [chunks or [] for chunks in batch["reused"].to_pylist()]
            doc_spans = list(map(_split_into_spans, contents, reused))
            unencoded = [
                text for spans in doc_spans for text, ids in spans if ids is None
            ]
            new_ids = iter(
                to_python_values(codec.encode(pa.array(unencoded, pa.string())))
            )
            packed_ids = [
                join_chunks(
                    [
                        (text, next(new_ids) if ids is None else ids)
                        for text, ids in spans
                    ],
                    codec.encode_phrase,
                )
                for spans in doc_spans
            ]
            ids = unpack_ids(pa.array(packed_ids, pa.binary()))
            reused_bytes = [
                sum(chunk["length"] for chunk in chunks) for chunks in reused
            ]
            yield [
                batch["doc_id"],
                ids,
                reused_bytes,
                *([codec.decode(ids)] if decode else []),
            ]

    schema = (
        "doc_id long, ids array<int>, reused_bytes long" + ", decoded string" * decode
    )
    return map_batches(
        annotate(texts, reused_by_row, ["row_key"], occurrences).drop("row_key"),
        encode_batches,
        schema,
    )


def decode_documents(
    encoded: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text for each row, including special tokens.

    Null arrays decode to empty text. Null and out-of-vocabulary token ids are skipped.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    vocab_size = load_codec(tokenizer.value).n_ids
    valid_ids = F.filter(
        column_named(ids_col), lambda token: token.between(0, vocab_size - 1)
    )
    rows = encoded.select(
        column_named(id_col).cast("long").alias("doc_id"),
        coalesce(valid_ids, array()).cast("array<int>").alias("ids"),
    )

    def decode_batches(batches: Batches) -> Iterator[list]:
        codec = load_codec(tokenizer.value)
        for batch in slice_batches(batches, "ids", _IDS_PER_BATCH):
            yield [batch["doc_id"], codec.decode(batch["ids"])]

    return map_batches(rows, decode_batches, "doc_id long, decoded string")


def find_chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Find chunk offsets in concatenated UTF-8 texts using a gear hash over a 32-byte window.

    Boundaries never split a character and do not depend on preceding texts.
    """
    hashes = _GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    offsets = np.flatnonzero(hashes <= 0xFFFFFFFF // mean_bytes)
    text_start = text_offsets[text_offsets.searchsorted(offsets, "right") - 1]
    return np.union1d(
        offsets[(offsets - text_start >= 32) & (data[offsets] & 0xC0 != 0x80)],
        text_offsets,
    )


def join_chunks(
    chunks: Sequence[tuple[bytes, bytes]], encode: Callable[[bytes], bytes]
) -> bytes:
    """Merge (text, packed ids) chunks into the packed token ids of the full text."""
    text, ids = bytearray(), bytearray()
    for next_text, next_ids in chunks:
        left_trim, right_trim, boundary_ids = _reencode_boundary(
            text, ids, next_text, next_ids, encode
        )
        ids[len(ids) - left_trim :] = boundary_ids + next_ids[right_trim:]
        text += next_text
    return bytes(ids)


def _reencode_boundary(
    left: bytes,
    left_ids: bytes,
    right: bytes,
    right_ids: bytes,
    encode: Callable[[bytes], bytes],
) -> tuple[int, int, bytes]:
    """Return how many bytes of ids to trim on each side of a boundary, and the replacement ids."""
    if not left:
        return 0, 0, b""
    n_words = 1
    while True:
        tail = _last_words(left, n_words)
        head = _first_words(right, n_words)
        if len(tail) == len(left) and len(head) == len(right):
            return len(left_ids), len(right_ids), encode(tail + head)
        tail_ids, head_ids = encode(tail), encode(head)
        if left_ids.endswith(tail_ids) and right_ids.startswith(head_ids):
            return len(tail_ids), len(head_ids), encode(tail + head)
        n_words *= 2


def _first_words(text: bytes, n: int) -> bytes:
    """Return the prefix before the n-th word break, or the full text if it has fewer breaks."""
    match = next(islice(_WORD_BREAK.finditer(text), n - 1, None), None)
    return text[: match.start()] if match else text


def _last_words(text: bytes, n: int) -> bytes:
    """Return the suffix from the n-th last word break, or the full text if it has fewer breaks."""
    lookback = 32 * n
    while True:
        breaks = list(_WORD_BREAK.finditer(text, max(len(text) - lookback, 0)))
        if len(breaks) >= n or lookback >= len(text):
            return bytes(text[breaks[-n].start() if len(breaks) >= n else 0 :])
        lookback *= 4


def _find_shared_chunks(texts: DataFrame, mean_bytes: int) -> DataFrame:
    """Find each occurrence of a chunk shared across rows, with the ``owner`` row to encode from."""

    def chunk_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            data, text_offsets = get_bytes_and_offsets(batch["text"])
            offsets = find_chunk_offsets(data, text_offsets, mean_bytes)
            eligible = np.flatnonzero(
                np.diff(offsets) >= min(_MIN_REUSED_CHUNK_BYTES, mean_bytes)
            )
            row_idx = text_offsets.searchsorted(offsets[eligible], "right") - 1
            contents = to_python_values(to_binary_array(data, offsets).take(eligible))
            digests = [
                hashlib.sha256(chunk).digest()[:_DIGEST_BYTES] for chunk in contents
            ]
            start = offsets[eligible] - text_offsets[row_idx]
            length = np.diff(offsets)[eligible]
            yield [batch["row_key"].take(row_idx), start, length, digests]

    schema = f"{ROW_KEY_FIELD}, start int, length int, digest binary"
    chunks = store(map_batches(texts.drop("doc_id"), chunk_batches, schema), "chunks")
    # Count by a short hash first so that most chunks skip the wider shuffle below.
    hashed = chunks.withColumn("code", xxhash64("digest"))
    duplicate_hashes = store(
        hashed.groupBy("code").count().filter("count > 1"), "repeated-chunks"
    )
    candidates = split_by_bloom_filter(hashed, duplicate_hashes, ["code"])[0].drop(
        "code"
    )
    owners = (
        candidates.groupBy("digest")
        .agg(F.min("row_key").alias("owner"), F.max("row_key").alias("last"))
        .filter("owner != last")
        .drop("last")
    )
    return store(
        skew_aware_join(
            candidates, owners, ["digest"], hot=hot_keys(candidates, ["digest"])
        ),
        "chunk-uses",
    )


def _encode_shared_chunks(
    texts: DataFrame, owner_chunks: DataFrame, tokenizer: Broadcast
) -> DataFrame:
    """Return token ``ids`` per ``digest``, encoded from its first occurrence in the owner row."""
    first_occurrences = owner_chunks.groupBy("row_key", "digest", "length").agg(
        F.min("start").alias("start")
    )
    chunks_by_row = first_occurrences.groupBy("row_key").agg(
        collect_list(struct("digest", "start", "length")).alias("chunks")
    )
    chunk_texts = (
        split_by_bloom_filter(texts, owner_chunks, ["row_key"])[0]
        .join(chunks_by_row, "row_key")
        .select(col("text").cast("binary").alias("whole"), inline("chunks"))
        .selectExpr(
            "digest", "CAST(substring(whole, start + 1, length) AS string) AS text"
        )
    )

    def encode_batches(batches: Batches) -> Iterator[list]:
        codec = load_codec(tokenizer.value)
        for batch in slice_batches(batches):
            yield [batch["digest"], codec.encode(batch["text"])]

    return map_batches(chunk_texts, encode_batches, "digest binary, ids binary")


def _split_into_spans(
    text: bytes, reused: list[dict]
) -> list[tuple[bytes, bytes | None]]:
    """Split text into consecutive spans, paired with packed ids if reused and None otherwise."""
    ids_by_offset = {0: None, len(text): None}
    ids_by_offset.update((chunk["start"] + chunk["length"], None) for chunk in reused)
    ids_by_offset.update((chunk["start"], chunk["ids"]) for chunk in reused)
    return [
        (text[start:stop], ids_by_offset[start])
        for start, stop in pairwise(sorted(ids_by_offset))
    ]
