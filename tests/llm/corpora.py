"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazecast.sources.tables import small_table

# Column names that the operators use internally.
COLLIDING_COLUMNS = """row_key digest key row shard slot score kept length label draw source rank position
    n count lines _salt _pile _filter_word _filter_bits""".split()


def random_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words from ``alphabet``, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (rng.choices(alphabet, k=rng.randint(2, 9)) for _ in range(n_words))
    return " ".join(map("".join, words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "x",
    "It's   ÉTÉ, İstanbul's ΟΔΟΣ; e\u0301 \u0301a 3.14 -- don't!!",
    "no\xa0break\u2028line\u0085next \x00 \x1c \U0001f3ed\U0001f3ed 漢字 ▁",
    "<|endoftext|> inside<|startoftext|>a word <0x41> </s>",
    "z" * 6000,
    "again and " * 3000,
    random_text(30_000, seed=99),
]


def make_corpus(spark, texts, ids=None) -> DataFrame:
    """Build a three-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    records = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return small_table(spark, records, "doc_id long, text string").repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    extra_columns = [
        name for name in [*COLLIDING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_columns``."""
    return (
        df.toArrow().sort_by([(name, "ascending") for name in sort_columns]).to_pylist()
    )


def run_duckdb_query(sql: str, **tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the named Arrow tables."""
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()
