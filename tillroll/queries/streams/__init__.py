"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import rfm
from tillroll.plans.staging import fresh_folder
from tillroll.queries import inputs
from tillroll.schema import (
    LINE_CHANGE_SCHEMA,
    ORDER_FILE_SCHEMA,
    RAW_LINE_SCHEMA,
    money_as_double,
)
from tillroll.sources.parquet import stream_parquet, table_path
from tillroll.streaming import changes, files, lines


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files and return the per-file ingestion log."""
    landed_files = stream_parquet(
        spark, table_path(data_dir, "order_files"), ORDER_FILE_SCHEMA
    )
    return money_as_double(
        files.stream_file_ingest(landed_files, _new_output_folder(spark)).result()
    )


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate order lines, regardless of how late duplicates arrive."""
    job = lines.stream_clean_orders(
        _stream_raw_lines(spark, data_dir), _new_output_folder(spark)
    )
    return money_as_double(job.result())


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, sales, profit, orders and customers by month and region."""
    job = lines.stream_monthly_totals(
        _stream_raw_lines(spark, data_dir), _new_output_folder(spark)
    )
    return money_as_double(job.result())


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value."""
    job = lines.stream_customer_metrics(
        _stream_raw_lines(spark, data_dir), _new_output_folder(spark)
    )
    return money_as_double(job.result())


def stream_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by cohort and months since first purchase."""
    job = lines.stream_cohort_counts(
        _stream_raw_lines(spark, data_dir), _new_output_folder(spark)
    )
    return money_as_double(job.result())


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise order totals from the export and update them from the change feed."""
    line_table = inputs.create_line_table(spark, data_dir, "order_id")
    job = changes.stream_order_totals(
        _stream_change_feed(spark, data_dir), line_table, _new_output_folder(spark)
    )
    return money_as_double(job.result())


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late arrivals and unparseable dates in the change feed by day."""
    return changes.stream_feed_lateness(
        _stream_change_feed(spark, data_dir), _new_output_folder(spark)
    ).result()


def stream_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate newly inserted sales by customer segment over sliding seven-day windows."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    scores = rfm.customer_rfm(lines, rfm.CUSTOMER_ID_KEYS)
    job = changes.stream_segment_sales(
        _stream_change_feed(spark, data_dir), scores, _new_output_folder(spark)
    )
    return money_as_double(job.result())


def _stream_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "order_lines"), RAW_LINE_SCHEMA)


def _stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "order_line_changes"), LINE_CHANGE_SCHEMA
    )


def _new_output_folder(spark: SparkSession) -> str:
    return fresh_folder(spark, "stream")
