"""Helpers for generating synthetic corpora and checking query results against reference SQL."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "document",
    "normalised",
    "fingerprint",
    "kept",
    "keep_id",
    "serial",
    "block",
    "node",
    "words",
    "score",
    "predicted",
    "spans",
    "kind",
    "count",
    "component_id",
    "item_id",
    "token_ids",
    "n_tokens",
    "toxic",
    "_salt",
    "_bucket",
    "_word",
    "a.b",
)

# Synthetic rows covering nulls, blank and short texts, duplicates, extreme IDs and Unicode.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "o n e"),
    (9007, "twice the same row"),
    (9007, "twice the same row"),
    (9008, "one id"),
    (9008, "with two texts"),
    (None, "no id"),
    (None, None),
    (-(2**63), "no id"),
    (2**63 - 2, "no  id"),
    (9009, "no break ▁ \U0001f600 \0 É é   \x1c \x85"),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with skewed frequencies, up to 20 letters long by default."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        "".join("taeónsrildhu"[int(d)] for d in str(r)) * (1 + r % 5) for r in ranks
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(df, *columns) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def assert_matches_sql(df, statement: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = conn.sql(statement).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )
