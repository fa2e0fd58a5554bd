"""Corpus preprocessing pipeline that filters, deduplicates and tokenizes raw documents.

Each stage takes a Spark session, the output of the previous stage and the data directory, which
contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Every stage except the last
filters rows and preserves all input columns, regardless of their names. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.queries import toxicity_model
from tillroll.llm.toxicity import drop_toxic
from tillroll.llm.unigram import encode
from tillroll.llm.vocabularies import load_piece_tokenizer
from tillroll.plans.staging import stage
from tillroll.sources.parquet import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the ``labels`` table. Null text is scored as an empty string.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID.

    Null and empty texts form a single duplicate group. Identical rows are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents match when their 5-word shingles have a Jaccard similarity of at least 0.8. Rows with
    no words or a null ID never match and are always retained.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether decoding reproduces the original text. Null and empty texts
    produce no tokens. Other columns are preserved unless they collide with these three names.
    """
    passthrough_columns = [name for name in docs.columns if name != "text"]
    return encode(docs, load_piece_tokenizer(), keep=passthrough_columns, verify=True)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("ngram_jaccard_join", ngram_jaccard_join),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
