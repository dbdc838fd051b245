"""Apply a pretrained tokenizer to Arrow arrays inside Spark tasks."""

import os
from array import array
from functools import cached_property, lru_cache
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazecast.llm.batches import (
    to_binary_array,
    to_list_array,
    to_python_values,
    get_bytes_and_offsets,
)
from hazecast.llm.texts import split_words

# Token IDs are packed into one binary value as consecutive little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_FILE_BYTES = 64 << 20
_WORD_CACHE_SIZE = 340_000
_MAX_CACHED_WORD_LENGTH = 48
# The fast path is used if encoding this text word by word gives the same IDs as encoding it whole.
_PROBE_TEXT = " It's  two\twords,\n\n3.5 -- (é)\r\nEND?! \x0b\x0c. " + " ".join(
    ascii_letters + char for char in punctuation
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or Spark URL, failing if too large to broadcast."""
    if "://" in path:
        content = bytes(spark.read.format("binaryFile").load(path).first().content)
    else:
        content = Path(path).read_bytes()
    if len(content) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer file")
    return content


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need access to its file."""
    return spark.sparkContext.broadcast(read_vocabulary(spark, path))


class Codec:
    """Encoder and decoder matching the ``tokenizers`` library without special tokens or padding.

    If the tokenizer ignores case and whitespace and splits on punctuation, a text's token IDs are
    the concatenation of its words' IDs. Frequent words are then encoded once and cached, which is
    many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        self._merge_letters = self._tokenizer.model.tokenize
        self._ids_of_word: dict[str, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        self._by_word = self.encode_one(probe) == b"".join(
            map(self._learn, probe.split())
        )

    def encode_one(self, text: str) -> bytes:
        """Encode a single text as packed token IDs."""
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def encode_phrase(self, phrase: bytes) -> bytes:
        """Encode a short UTF-8 phrase as packed token IDs."""
        if not self._by_word:
            return self.encode_one(phrase.decode())
        words = map(bytes.decode, phrase.split())
        return b"".join(
            [self._ids_of_word.get(word) or self._learn(word) for word in words]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as packed token IDs."""
        if not self._by_word:
            return pa.array(map(self.encode_one, to_python_values(texts)), pa.binary())
        words = split_words(texts)
        get_cached = self._ids_of_word.get
        encoded = [
            get_cached(word) or self._learn(word)
            for word in to_python_values(words.distinct)
        ]
        data, offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        return to_binary_array(data, offsets[words.bounds])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each non-null list of token IDs to text, keeping special tokens."""
        if self._tokenizer.decoder is not None:
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        # Without a decoder, the library joins tokens with spaces.
        offsets = ids.offsets.to_numpy()
        return pc.binary_join(
            to_list_array(self._tokens.take(ids.flatten()), offsets - offsets[0]), " "
        )

    def _learn(self, word: str) -> bytes:
        cache = self._ids_of_word
        stem = word.rstrip(punctuation)
        if not (stem.isascii() and stem.isalpha()):
            ids = self.encode_one(word)
        elif (normalized := stem.lower()) == word:
            ids = array(
                "I", [token.id for token in self._merge_letters(word)]
            ).tobytes()
        else:
            ids = cache.get(normalized) or self._learn(normalized)
            if suffix := word[len(stem) :]:
                ids += cache.get(suffix) or self._learn(suffix)
        if len(cache) >= _WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(_WORD_CACHE_SIZE // 4):
                cache.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            cache[word] = ids
        return ids

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self.n_ids)), pa.string()
        )


@lru_cache(maxsize=1)
def load_codec(definition: bytes) -> Codec:
    """Return the codec for a tokenizer, cached per worker for reuse across tasks."""
    return Codec(definition)


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Convert packed token IDs to lists of integers."""
    data, offsets = get_bytes_and_offsets(packed)
    return to_list_array(data.view(np.int32), offsets // ID_TYPE.itemsize)
