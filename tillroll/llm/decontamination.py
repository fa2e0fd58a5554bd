"""Detect benchmark contamination in documents using only built-in Spark functions."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
)

from tillroll.llm.documents import with_row_key, split
from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import stage


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A passage is contaminated if it contains at least ``threshold`` of the total weight of an item's
    ``shingle_words``-word shingles. A passage spans the item's length plus an eighth on each side to
    allow for inserted words. ``index_rows`` limits the size of the broadcast index; larger
    benchmarks are searched in multiple passes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index_rows: int = 2_000_000


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's best passage for every ``benchmark`` item (item_id, text) it matches.

    The result has ``row_key``, ``doc_id``, ``item_id``, ``first_word`` (zero-based), the item's
    ``n_words`` and the ``similarity``. Words are alphanumeric sequences, matched case-insensitively.

    Benchmark shingles are looked up at every word position, so every passage that meets the
    threshold is found regardless of where the item was edited. Shingles are weighted by inverse item
    frequency, so shared templates contribute little.

    Documents and items with null text or no words never match. An item shorter than a shingle is
    treated as one shingle. Duplicate rows and items count once; null ids are preserved.
    """
    min_similarity = config.threshold - 1e-12
    shingles_df = stage(
        _compute_shingle_weights(
            stage(_tokenize_benchmark(benchmark)), config.shingle_words
        )
    )
    occurrences_df = stage(
        _find_shingle_occurrences(with_row_key(docs), shingles_df, config.index_rows)
    )
    # Prefix filter: a match must contain one of these shingles, as the rest cannot reach the threshold.
    prefix_df = shingles_df.filter(
        _weight_fraction("remaining") >= min_similarity
    ).select("shingle", "item_key")
    candidates_df = (
        join_lookup(occurrences_df, prefix_df, ["shingle"])
        .select("row_key", "item_key")
        .distinct()
    )
    candidate_shingles_df = join_lookup(
        stage(candidates_df), shingles_df.drop("key", "remaining"), ["item_key"]
    )
    passages_df = _score_passages(
        candidate_shingles_df.join(occurrences_df, ["row_key", "shingle"])
    )
    rank_key = struct(
        _weight_fraction("held").alias("similarity"), -col("offset"), -col("start")
    )
    first_word = greatest(col("start") - col("offset"), lit(0))
    best_passages_df = passages_df.groupBy("row_key", "item_id", "n_words").agg(
        max_by(first_word, rank_key).alias("first_word"),
        F.max(_weight_fraction("held")).alias("similarity"),
    )
    return best_passages_df.filter(col("similarity") >= min_similarity).select(
        "row_key", "row_key.doc_id", "item_id", "first_word", "n_words", "similarity"
    )


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matched items (``n_items``).

    ``similarity`` and ``item_id`` describe the best-matching item, and are 0 and null for clean rows.
    """
    best_match = F.min(struct(-col("similarity"), "item_id"))
    scores_df = (
        stage(find_contaminated_passages(docs, benchmark, config))
        .groupBy("row_key")
        .agg(
            count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            best_match["item_id"].alias("item_id"),
        )
    )
    joined_df = with_row_key(docs).select("row_key").join(scores_df, "row_key", "left")
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    report_df = joined_df.select(
        "row_key.doc_id", is_contaminated, "n_items", "similarity", "item_id"
    )
    return report_df.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    return split(
        with_row_key(docs), stage(find_contaminated_passages(docs, benchmark, config))
    )[1].select("document.*")


def _tokenize() -> Column:
    return regexp_extract_all(upper("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0).alias(
        "words"
    )


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    texts_df = benchmark.select(
        "item_id", col("text").cast("string").alias("text")
    ).distinct()
    items_df = texts_df.select(
        xxhash64("item_id", "text").alias("item_key"), "item_id", _tokenize()
    )
    return items_df.withColumn("n_words", size("words")).filter("n_words > 0")


def _explode_windows(df: DataFrame, max_width: int) -> DataFrame:
    """Explode ``hashes`` into sliding windows of ``width``, each with its ``start`` and hash ``key``."""
    last_start = size("hashes") - col("width")
    windows_df = df.filter(last_start >= 0).withColumn(
        "start", explode(sequence(lit(0), last_start))
    )
    word_hashes = [
        expr(f"if(width > {j}, get(hashes, start + {j}), NULL)")
        for j in range(max_width)
    ]
    return windows_df.withColumn("key", xxhash64(*word_hashes))


def _shingle_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("width")), " ").alias(
        "shingle"
    )


def _weight_fraction(weight_column: str) -> Column:
    return col(weight_column).cast("double") / col("total").cast("double")


def _compute_shingle_weights(items_df: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct shingles with their first ``offset`` and inverse item frequency.

    ``total`` sums ``weight`` over the item, and ``remaining`` sums it from this shingle onward in
    descending weight order. Weights are decimals so that sums are exact regardless of order.
    """
    hashed_df = items_df.select("*", _hash_words(col("words")))
    windows_df = _explode_windows(
        hashed_df.withColumn("width", least("n_words", lit(width))), width
    )
    item_shingles = windows_df.groupBy(
        "item_key", "item_id", "n_words", "width", "key", _shingle_text()
    )
    item_shingles = stage(item_shingles.agg(F.min("start").alias("offset")))
    weight = log1p(items_df.count() / count("*")).cast("decimal(18,16)").alias("weight")
    weighted_df = join_lookup(
        item_shingles, stage(item_shingles.groupBy("shingle").agg(weight)), ["shingle"]
    )
    item_window = Window.partitionBy("item_key")
    return weighted_df.select(
        "*",
        F.sum("weight").over(item_window).alias("total"),
        F.sum("weight")
        .over(item_window.orderBy("weight", "offset"))
        .alias("remaining"),
    )


def _find_shingle_occurrences(
    keyed_df: DataFrame, shingles_df: DataFrame, index_rows: int
) -> DataFrame:
    """Return each row's sorted ``starts`` for every ``shingle`` whose hash is in ``shingles_df``."""
    counts_by_width = dict(
        shingles_df.groupBy("width").agg(count_distinct("key")).collect()
    )
    width = explode(lit(sorted(counts_by_width)).cast("array<int>")).alias("width")
    hashed_df = keyed_df.select("row_key", _tokenize()).select(
        "*", _hash_words(col("words"))
    )
    windows_df = _explode_windows(
        hashed_df.select("*", width), max(counts_by_width, default=1)
    )
    num_passes = max(1, math.ceil(sum(counts_by_width.values()) / index_rows))
    matched_dfs = []
    for pass_index in range(num_passes):
        index_df = (
            shingles_df.filter(pmod("key", lit(num_passes)) == pass_index)
            .select("key")
            .distinct()
        )
        matched_df = windows_df.join(broadcast(index_df), "key", "left_semi")
        matched_dfs.append(
            stage(matched_df.select("row_key", _shingle_text(), "start"))
        )
    starts = sort_array(collect_set("start")).alias("starts")
    return (
        reduce(DataFrame.union, matched_dfs).groupBy("row_key", "shingle").agg(starts)
    )


def _score_passages(matches_df: DataFrame) -> DataFrame:
    """Compute the matched weight (``held``) of the passage at each matching shingle's ``start``.

    No other start position can score higher. A sweep line adds an occurrence's weight once it is in
    the sliding window and the shingle's previous occurrence has left, and subtracts it on exit.
    """
    max_distance = col("n_words") + 2 * shiftright("n_words", 3) - col("width")

    def build_events(start: Column, i: Column) -> Column:
        entry_position = greatest(start - max_distance, get("starts", i - 1) + 1)
        return array(
            struct(entry_position.alias("start"), col("weight").alias("change")),
            struct(start.alias("start"), (-col("weight")).alias("change")),
        )

    exploded_events = inline(flatten(transform("starts", build_events)))
    events_df = matches_df.select(
        "row_key", "item_key", "item_id", "n_words", "offset", "total", exploded_events
    )
    sweep_window = Window.partitionBy("row_key", "item_key").orderBy(
        "start", desc("change")
    )
    preceding_weight = F.sum("change").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return events_df.withColumn("held", preceding_weight).filter("change < 0")
