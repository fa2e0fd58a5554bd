"""Assign row keys to documents and select a subset by key without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillroll.plans.joins import split_by_candidate_keys


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (null as empty), ``row_key`` and the original row as ``document``.

    Nesting the row in a struct avoids name collisions with operator columns. ``row_key`` is never
    null and distinguishes rows with duplicate or null ids, unless their texts are also equal.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = coalesce(col("text").cast("string"), lit(""))
    row_key = struct(doc_id, xxhash64(text).alias("text_hash"))
    return docs.select(
        doc_id,
        text.alias("text"),
        row_key.alias("row_key"),
        struct("*").alias("document"),
    )


def split(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows by ``row_key`` in the materialized table ``keys``.

    Most unmatched rows bypass the shuffle. An exact join resolves the remaining candidates.
    """
    keys = keys.select("row_key")
    candidates_df, non_candidates_df = split_by_candidate_keys(df, keys, ["row_key"])
    unmatched_df = non_candidates_df.unionByName(
        candidates_df.join(keys, "row_key", "left_anti")
    )
    return candidates_df.join(keys, "row_key", "left_semi"), unmatched_df
