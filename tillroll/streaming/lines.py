"""Streaming tables updated incrementally from raw order lines.

Duplicate or late lines can arrive at any time, so there is no watermark. State holds one small
entry per distinct line, order or customer, partitioned by that key, and never a set per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StringType

from tillroll.functions.measures import total, totals
from tillroll.functions.text import FINGERPRINT_COLUMNS, fingerprint
from tillroll.operators import cohorts, rfm
from tillroll.operators.cleaning import (
    add_date_columns,
    normalise,
    normalise_with_fingerprint,
)
from tillroll.plans.staging import checkpoint
from tillroll.schema import columns_of_type
from tillroll.sinks.tables import Table
from tillroll.streaming.runner import RunningStream, start_grouped_stream, start_stream

_LINE_KIND = "line"


def stream_clean_orders(
    raw: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Clean and deduplicate order lines, appending the first occurrence of each to a table.

    Only fingerprints are kept as state.
    """
    table = Table(raw.sparkSession, f"{output}/table")
    lines = normalise(raw)
    hashed = lines.select("*", *_line_fingerprint(lines))

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(
            add_date_columns(batch.filter("is_new").select(*lines.columns)), label
        )

    return start_stream(
        hashed,
        output,
        write_batch,
        table,
        every,
        distinct_by=FINGERPRINT_COLUMNS,
        sift=True,
    )


def stream_monthly_totals(
    raw: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Aggregate lines, sales, profit and exact order and customer counts per month and region."""
    keys = ["order_month", "region"]
    id_cols = ["order_id", "customer_id"]
    table = Table(raw.sparkSession, f"{output}/table", keys)
    lines = add_date_columns(
        normalise_with_fingerprint(raw, ["region", *id_cols])
    ).dropna(subset=keys)

    def write_batch(batch: DataFrame, label: str) -> None:
        batch_metrics = (
            batch.filter("is_new")
            .groupBy(*keys)
            .agg(
                _count_kind(_LINE_KIND).alias("line_count"),
                *totals("sales", "profit"),
                _count_kind("order_id").alias("orders"),
                _count_kind("customer_id").alias("customers"),
            )
        )
        table.accumulate(batch_metrics, label)

    exploded = _explode_for_distinct_counts(lines, keys, id_cols, ["sales", "profit"])
    return start_stream(
        exploded, output, write_batch, table, every, distinct_by=exploded.columns
    )


def stream_customer_metrics(
    raw: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Maintain per-customer metrics. Recency changes for all customers, so it is computed on read.

    Only fingerprints are kept as state: one per line and one per customer order.
    """
    keys = rfm.CUSTOMER_NAME_KEYS
    table = Table(raw.sparkSession, f"{output}/table", keys)
    order_keys = [*keys, "order_id"]
    lines = normalise_with_fingerprint(raw, order_keys)
    hashed = lines.select(
        *order_keys, "order_date", "sales", "profit", *_line_fingerprint(lines)
    )
    order_aggs = [
        *[
            F.sum(when(col("is_new"), col(name))).alias(name)
            for name in ("sales", "profit")
        ],
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
    ]

    def write_batch(orders: DataFrame, label: str) -> None:
        sales, profit = (
            total(n).cast(orders.schema[n].dataType) for n in ("sales", "profit")
        )
        batch_metrics = orders.groupBy(*keys).agg(
            count_if(col("is_new") & isnotnull("order_id")).alias("frequency"),
            sales.alias("monetary"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            profit.alias("total_profit"),
        )
        table.accumulate(
            batch_metrics, label, first_purchase=F.min, last_purchase=F.max
        )

    query = start_grouped_stream(
        hashed, output, write_batch, table, order_keys, order_aggs, every
    ).query
    return RunningStream(query, lambda: rfm.add_recency(table.read(), keys))


def stream_cohort_counts(
    raw: DataFrame, output: str, every: str | None = None
) -> RunningStream:
    """Maintain cohort counts, retracting and recomputing them for customers active in a new month.

    This moves all of a customer's activity to an earlier cohort when an older order arrives late.
    """
    spark = raw.sparkSession
    activity = Table(spark, f"{output}/customer_months", ["customer_id"])
    counts = Table(spark, f"{output}/table")

    def write_batch(batch: DataFrame, label: str) -> None:
        active_months = batch.filter("is_new").select("customer_id", "order_month")
        if activity.latest() is None:
            counts.replace(cohorts.cohort_counts(active_months), label)
        else:
            stored = checkpoint(activity.lookup(active_months))
            stored_months = stored.select(
                "customer_id", explode("months").alias("order_month")
            )
            active_months = stored_months.unionByName(active_months)
            retractions = cohorts.cohort_counts(stored_months).withColumn(
                "active_customers", -col("active_customers")
            )
            additions = cohorts.cohort_counts(active_months)
            cells = counts.read().unionByName(retractions).unionByName(additions)
            updated = cells.groupBy(*cohorts.COHORT_CELL_KEYS).agg(
                *totals("active_customers")
            )
            counts.replace(updated.filter(col("active_customers") > 0), label)
        # Upsert activity after the counts so a replayed batch still reads the pre-batch activity.
        months_agg = collect_set("order_month").alias("months")
        activity.upsert(
            active_months.groupBy("customer_id").agg(months_agg), label=label
        )

    months = (
        add_date_columns(normalise(raw)).select("customer_id", "order_month").dropna()
    )
    query = start_stream(
        months, output, write_batch, activity, every, distinct_by=months.columns
    ).query
    return RunningStream(query, counts.read)


def _line_fingerprint(lines: DataFrame) -> list[Column]:
    string_cols = columns_of_type(lines, StringType)
    return fingerprint(
        string_cols, [name for name in lines.columns if name not in string_cols]
    )


def _explode_for_distinct_counts(
    lines: DataFrame,
    group_keys: Sequence[str],
    id_cols: Sequence[str],
    fact_cols: Sequence[str],
) -> DataFrame:
    """Explode each line into a ``fact_cols`` row and one row per non-null ID, keeping group keys.

    Streaming does not support ``count_distinct``; counting the new rows by ``kind`` is equivalent.
    """
    fact_cols = [*fact_cols, *FINGERPRINT_COLUMNS]
    values = [
        lit("").alias(_LINE_KIND),
        *[col(name).cast("string") for name in id_cols],
    ]
    return (
        lines.withColumns(
            dict(zip(FINGERPRINT_COLUMNS, _line_fingerprint(lines), strict=True))
        )
        .unpivot([*group_keys, *fact_cols], values, "kind", "value")
        .dropna(subset="value")
        .withColumns(
            {name: when(col("kind") == _LINE_KIND, col(name)) for name in fact_cols}
        )
    )


def _count_kind(kind: str) -> Column:
    return count_if(col("kind") == kind)
