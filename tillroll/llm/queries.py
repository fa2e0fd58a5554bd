"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillroll.llm.decontamination import score_contamination
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.pii import detect_pii
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.toxicity import ToxicityModel, score_toxicity, train
from tillroll.llm.unigram import encode
from tillroll.llm.vocabularies import load_piece_tokenizer
from tillroll.sources.parquet import read_table


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size, the id to keep and the text digest."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    digest = sha2("normalised", 256).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word passages; return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=4, threshold=0.85).components()


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and the closest matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return score_contamination(docs, benchmark)


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return encode(
        read_table(spark, data_dir, "documents"), load_piece_tokenizer(), verify=True
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the strictest of their terms."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scores.select("doc_id", _is_holdout(), "score", "predicted")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels table, holding out a third for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train(docs, labels.filter(~_is_holdout()))


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
