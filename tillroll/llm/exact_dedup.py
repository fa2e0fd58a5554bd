"""Exact deduplication of documents by text, ignoring whitespace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillroll.llm.documents import with_row_key, split
from tillroll.llm.quotient_filter import find_duplicate_fingerprints
from tillroll.plans.joins import join_lookup, salted_join
from tillroll.plans.staging import stage


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group texts that are equal after removing ASCII whitespace, and mark one row per group to keep.

    For every row, returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``normalised``
    text and the original row as ``document``. The row with the longest text is kept, with ties
    broken by the smallest id.

    Counting quotient filters detect duplicate fingerprints. Only those candidates are compared
    byte for byte, so lowering ``fingerprint_bits`` increases runtime but never changes the result.

    Null text is treated as empty, and all empty texts form one group. Null ids sort last in ties.
    Exactly one copy of a duplicated row is kept, and rows that share only an id are separate documents.
    """

    def add_fingerprint(df: DataFrame) -> DataFrame:
        fingerprint = shiftrightunsigned(xxhash64("normalised"), 64 - fingerprint_bits)
        return df.select("*", _normalise_text()).withColumn("fingerprint", fingerprint)

    keyed_df = with_row_key(docs)
    fingerprints_df = stage(add_fingerprint(keyed_df).select("row_key", "fingerprint"))
    duplicate_fingerprints_df = stage(find_duplicate_fingerprints(fingerprints_df))
    candidate_keys_df = stage(
        join_lookup(
            fingerprints_df, duplicate_fingerprints_df, ["fingerprint"], "left_semi"
        )
    )
    candidates_df, unique_df = split(keyed_df.drop("doc_id"), candidate_keys_df)
    singleton_groups_df = unique_df.select(
        "row_key.doc_id",
        col("row_key.doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        _normalise_text(),
        "document",
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(lit(0)))
    numbered_df = add_fingerprint(candidates_df.withColumn("repeat", row_number))
    return singleton_groups_df.unionByName(
        _verify_duplicate_candidates(numbered_df, candidate_keys_df)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return find_exact_duplicates(docs).filter("kept").select("document.*")


def _normalise_text() -> Column:
    return regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("normalised")


def _verify_duplicate_candidates(
    candidates_df: DataFrame, candidate_keys_df: DataFrame
) -> DataFrame:
    rank_key = struct(-length("text"), isnull("row_key.doc_id"), "row_key")
    groups_df = candidates_df.groupBy(
        "fingerprint", col("normalised").alias("shared")
    ).agg(count("*").alias("group_size"), F.min(rank_key)["row_key"].alias("winner"))
    joined_df = salted_join(
        candidates_df,
        groups_df,
        ["fingerprint"],
        count_keys_in=candidate_keys_df,
        salt_by=["row_key"],
    )
    return joined_df.filter("normalised = shared").select(
        "row_key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        expr("row_key = winner AND repeat = 1").alias("kept"),
        "normalised",
        "document",
    )
