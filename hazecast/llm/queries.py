"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs one operator on a full table.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Large outputs are returned as digests; call the
operators directly to get the texts and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from hazecast.llm import language, lm_scoring, main_text, neighbours, packing, sharding
from hazecast.llm.chunk_encoding import encode_documents
from hazecast.llm.exact_dedup import find_exact_duplicates
from hazecast.llm.line_dedup import drop_repeated_lines
from hazecast.llm.minhash import MinHash
from hazecast.llm.near_dedup import find_near_duplicates
from hazecast.llm.texts import select_id_and_text
from hazecast.llm.tokenizing import vocabulary_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
N_SHARDS = 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold of a deterministic split by id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by cosine similarity for each vector with an id divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    weights = main_text.learn_weights(pages)
    texts = main_text.extract_main_text(pages, weights, keep=("page_id", "url"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using a model trained with a quarter of them held out."""
    docs = read_documents(spark, data_dir)
    docs = docs.select("doc_id", "text", "lang", _in_fold(4, 2).alias("held_out"))
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).drop("text", "lang")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and text."""
    path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(read_documents(spark, data_dir), path, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the last one."""
    docs = read_documents(spark, data_dir)
    cleaned = drop_repeated_lines(docs, min_length=40, min_documents=5, keep="last")
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under models trained with a fifth held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(5, 1)
    path = vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    model = lm_scoring.train_unigram_model(docs.filter(~held_out), path)
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its ids."""
    path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, returning one row per piece."""
    return sequence_layout(read_documents(spark, data_dir), tokenizer_dir)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalised text."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its cluster (Jaccard >= 0.8 on four-word shingles)."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 40 shards of equal row count."""
    doc_metadata = select_id_and_text(read_documents(spark, data_dir)).select(
        "doc_id",
        (octet_length("text").cast("long") + 16).alias("size"),
        crc32("text").alias("text_crc32"),
    )
    sharded = sharding.shuffle_into_shards(doc_metadata, N_SHARDS, keys=["doc_id"])
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
