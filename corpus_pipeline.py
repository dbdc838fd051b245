"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.llm.exact_dedup import drop_exact_duplicates
from hazecast.llm.joins import anti_join
from hazecast.llm.language import filter_identified_languages, train_language_model
from hazecast.llm.near_dedup import find_near_duplicates
from hazecast.llm.queries import read_documents, sequence_layout
from hazecast.session import build_session
from hazecast.sources.scratch import store


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts it cannot identify."""
    return filter_identified_languages(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest ID.

    Null is treated as empty text. Identical rows collapse to one; distinct texts may share an ID.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by 80% five-word shingle overlap; keep the smallest ID per cluster.

    Rows that share an ID are kept or dropped together. Rows with a null ID or no words are kept.
    """
    doc_id_col = col("doc_id").cast(docs.schema["doc_id"].dataType)
    duplicate_ids = store(
        find_near_duplicates(docs).filter("NOT kept").select(doc_id_col), "dropped"
    )
    return anti_join(docs, duplicate_ids, ["doc_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, storing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the layout of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
