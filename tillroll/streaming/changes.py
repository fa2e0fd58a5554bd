"""Streaming tables updated incrementally from the change feed. Late changes are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.measures import totals
from tillroll.jobs.line_table import LineTable
from tillroll.jobs.refresh import refresh_order_totals
from tillroll.operators.cleaning import normalise
from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import checkpoint
from tillroll.sinks.tables import Table
from tillroll.streaming.runner import RunningStream, start_stream

UNSCORED = "Unscored"


def stream_order_totals(
    changes: DataFrame, line_table: LineTable, output: str, every: str | None = None
) -> RunningStream:
    """Merge changes into ``line_table`` and maintain totals for orders with at least one line."""
    path = f"{output}/table"

    def write_batch(batch: DataFrame, _label: str) -> None:
        # Both steps are idempotent, so replaying a batch is safe without a label.
        line_table.merge(batch)
        refresh_order_totals(line_table, path)

    refresh_order_totals(line_table, path)
    table = Table(changes.sparkSession, path, ["order_id"])
    query = start_stream(
        changes, output, write_batch, table, every, reads_once=True
    ).query
    return RunningStream(query, lambda: table.read().drop("line_count"))


def stream_feed_lateness(
    changes: DataFrame,
    output: str,
    every: str | None = None,
    late_after_seconds: int = 3600,
) -> RunningStream:
    """Count deliveries and distinct, late and undated changes per change date and type."""
    table = Table(
        changes.sparkSession, f"{output}/table", ["change_day", "change_type"]
    )
    delay = (col("received_at") - col("changed_at")).cast("decimal(20,6)")
    deliveries = changes.select(
        col("changed_at").cast("date").alias("change_day"),
        "change_type",
        "change_id",
        delay.cast("double").alias("delay"),
        parse_date("order_date").isNull().alias("undated"),
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        is_new = col("is_new")
        batch_metrics = batch.groupBy(*table.keys).agg(
            F.sum("copies").alias("deliveries"),
            count_if(is_new).alias("changes"),
            count_if(is_new & (col("delay") > late_after_seconds)).alias(
                "late_changes"
            ),
            F.max("delay").alias("max_delay_seconds"),
            count_if(is_new & col("undated")).alias("undated_changes"),
        )
        table.accumulate(batch_metrics, label, max_delay_seconds=F.max)

    return start_stream(
        deliveries, output, write_batch, table, every, distinct_by=deliveries.columns
    )


def stream_segment_sales(
    changes: DataFrame,
    rfm_by_id: DataFrame,
    output: str,
    every: str | None = None,
    days: int = 7,
) -> RunningStream:
    """Aggregate inserted lines, sales and profit per customer segment over daily sliding windows.

    Segment assignments are snapshotted on the first start so they stay consistent across restarts.
    """
    spark = changes.sparkSession
    segments = Table(spark, f"{output}/labels", ["customer_id"])
    table = Table(spark, f"{output}/table", ["window_end", "segment_rfm"])
    segments.replace(
        rfm_by_id.select("customer_id", "segment_rfm"), label="first-start"
    )
    inserts = (
        normalise(changes.filter(col("change_type") == "insert"), keep=["change_id"])
        .select("change_id", "customer_id", "order_date", "sales", "profit")
        .dropna(subset="order_date")
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        new_rows = batch.filter("is_new")
        batch_metrics = (
            join_lookup(
                new_rows, checkpoint(segments.lookup(new_rows)), ["customer_id"], "left"
            )
            .groupBy(
                "order_date",
                coalesce("segment_rfm", lit(UNSCORED)).alias("segment_rfm"),
            )
            .agg(count("*").alias("line_count"), *totals("sales", "profit"))
            .withColumn("days_later", explode(sequence(lit(0), lit(days - 1))))
            .groupBy(
                date_add("order_date", "days_later").alias("window_end"), "segment_rfm"
            )
            .agg(*totals("line_count", "sales", "profit"))
        )
        table.accumulate(batch_metrics, label)

    return start_stream(
        inserts, output, write_batch, table, every, distinct_by=inserts.columns
    )
