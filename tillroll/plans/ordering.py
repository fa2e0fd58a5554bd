"""Ranks and running totals over groups too large for one task.

Spark processes each window partition in a single task. This module instead range-partitions the
rows into ranges of similar size. Windows run within each range, and a summary with one row per
range supplies the offset from the preceding ranges. Grouping columns (``by``) must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillroll.plans.parallelism import get_shuffle_partitions
from tillroll.plans.staging import checkpoint

RANGE_ID = "_slice"


def assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``RANGE_ID``, a range partition id that is non-decreasing in ``order_by`` order.

    Range boundaries are sampled, so the result is checkpointed to give every reader the same ids.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Put each range in its own partition. Hashing would cause collisions and leave tasks idle."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), RANGE_ID)


def join_on_range_id(
    partitioned: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on ``keys`` and ``RANGE_ID``; a window over those columns needs no further shuffle."""
    return repartition_by_range_id(partitioned).join(
        repartition_by_range_id(summary), [*keys, RANGE_ID]
    )


def exclusive_cumulative_sum(amount: Column | str, window: WindowSpec) -> Column:
    """Sum the window's preceding rows, returning 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(amount).over(preceding_rows), lit(0))


def cumulative_sum(amount: Column | str, window: WindowSpec) -> Column:
    """Sum the window's rows up to and including the current row."""
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``amounts``.

    ``order_by`` must be unique within each group, and the amounts must not be null.
    """
    partitioned = assign_range_ids(df, [*by, *order_by])
    offset_window = Window.partitionBy(*by).orderBy(RANGE_ID)
    offsets = (
        partitioned.groupBy(*by, RANGE_ID)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *by,
            RANGE_ID,
            *[
                exclusive_cumulative_sum(name, offset_window).alias(f"_{name}")
                for name in amounts
            ],
        )
    )
    local_window = Window.partitionBy(*by, RANGE_ID).orderBy(*order_by)
    total_columns = [
        (col(f"_{name}") + cumulative_sum(amount, local_window)).alias(name)
        for name, amount in amounts.items()
    ]
    return join_on_range_id(partitioned, offsets, by).select(
        *df.columns, *total_columns
    )


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_column: str,
    by: Sequence[str] = (),
    group_size_column: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, and optionally add the group size.

    Sorted rows have consecutive ids within a range, so one shuffle is enough. Offsets are broadcast
    for every range and group, so ``by`` must have bounded cardinality, such as measures or quarters.
    Otherwise, use ``running_totals``.
    """
    id_columns = {RANGE_ID: spark_partition_id(), "_id": monotonically_increasing_id()}
    numbered = checkpoint(df.orderBy(*by, *order_by).withColumns(id_columns))
    group_window = Window.partitionBy(*by)
    offsets = (
        numbered.groupBy(*by, RANGE_ID)
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first"))
        .withColumn(
            "_shift",
            exclusive_cumulative_sum("_rows", group_window.orderBy(RANGE_ID))
            - col("_first")
            + 1,
        )
        .withColumn("_size", F.sum("_rows").over(group_window))
    )
    new_columns = [(col("_id") + col("_shift")).alias(rank_column)]
    if group_size_column:
        new_columns.append(col("_size").alias(group_size_column))
    return numbered.join(broadcast(offsets), [*by, RANGE_ID]).select(
        *df.columns, *new_columns
    )


def global_rank_with_ties(
    df: DataFrame,
    value: Column,
    rank_column: str,
    identity: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank each row as 1 plus the number of group rows with a smaller ``value``, like ``rank``.

    ``identity`` distinguishes tied rows, so even a very large tie is spread across ranges. A tie
    continuing from earlier ranges comes first in the current range, and its rank is reduced by the
    number of tied rows in those earlier ranges.
    """
    partitioned = assign_range_ids(
        df.withColumn("_value", value), [*by, "_value", *identity]
    )
    tie_window = Window.partitionBy(*by, "_value").orderBy(RANGE_ID)
    offsets = (
        partitioned.groupBy(*by, RANGE_ID, "_value")
        .count()
        .withColumn("_tied", exclusive_cumulative_sum("count", tie_window))
        .groupBy(*by, RANGE_ID)
        .agg(F.sum("count").alias("_rows"), F.max("_tied").alias("_tied"))
        .withColumn(
            "_offset",
            exclusive_cumulative_sum(
                "_rows", Window.partitionBy(*by).orderBy(RANGE_ID)
            ),
        )
    )
    local_rank = F.rank().over(Window.partitionBy(*by, RANGE_ID).orderBy("_value"))
    rank = (
        col("_offset") + local_rank - when(local_rank == 1, col("_tied")).otherwise(0)
    )
    return join_on_range_id(partitioned, offsets, by).select(
        *df.columns, rank.alias(rank_column)
    )


def head_tail(df: DataFrame, order_by: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first and last ``num_rows`` rows, nulls last, with ``table_end`` and ``place``."""
    ascending = [asc_nulls_last(name) for name in order_by]
    descending = [desc_nulls_first(name) for name in order_by]
    head, tail = (
        df.orderBy(*sort_order).limit(num_rows).withColumn("table_end", lit(label))
        for label, sort_order in (("head", ascending), ("tail", descending))
    )
    position = row_number().over(Window.partitionBy("table_end").orderBy(*ascending))
    return (
        head.unionByName(tail)
        .select("table_end", position.alias("place"), *df.columns)
        .orderBy("table_end", "place")
    )
