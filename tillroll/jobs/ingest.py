"""CSV ingestion. Unparseable files and records are quarantined in ``<output>/rejected``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tillroll.jobs.line_table import LineTable
from tillroll.operators.cleaning import clean_orders
from tillroll.operators.quality import delivery_duplicates
from tillroll.plans.staging import stage
from tillroll.schema import WIDE_MONEY, downcast_money
from tillroll.sinks.tables import Table
from tillroll.sources import csv_files


def read_orders_csv(
    files_df: DataFrame, output: str, amounts: DataType = WIDE_MONEY
) -> DataFrame:
    """Parse each delivered file using its own header and return the valid records."""
    return _quarantine_bad_records(csv_files.split_records(files_df), output, amounts)


def read_large_export(
    spark: SparkSession, path: str, output: str, encoding: str = csv_files.ENCODING
) -> DataFrame:
    """Read CSV files of any size from ``path`` and return the valid records."""
    return _quarantine_bad_records(
        csv_files.scan_records(spark, path, encoding), output
    )


def ingest_order_files(files_df: DataFrame, output: str) -> LineTable:
    """Clean the records from all files as one dataset and overwrite the order lines table."""
    return store_lines(
        files_df.sparkSession, lambda: read_orders_csv(files_df, output), output
    )


def report_duplicates(files_df: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/delivery_duplicates`` with a per-file duplicate report and return it."""
    report_table = Table(files_df.sparkSession, f"{output}/delivery_duplicates")
    report_table.replace(
        delivery_duplicates(read_orders_csv(files_df, output), files_df)
    )
    return report_table.read()


def store_lines(
    spark: SparkSession,
    read_raw: Callable[[], DataFrame],
    output: str,
    run_id: str | None = None,
) -> LineTable:
    """Clean what ``raw`` reads into ``<output>/order_lines``, unless ``run_id`` has done so."""
    line_table = LineTable(spark, f"{output}/order_lines")
    if not line_table.table.was_written_by(run_id):
        line_table.load(clean_orders(read_raw()), run_id)
    return line_table


def _quarantine_bad_records(
    records_df: DataFrame, output: str, amounts: DataType = WIDE_MONEY
) -> DataFrame:
    parsed_df = stage(csv_files.parse_records(records_df, amounts))
    Table(records_df.sparkSession, f"{output}/rejected").replace(
        csv_files.get_rejections(parsed_df)
    )
    valid_df = csv_files.readable_records(parsed_df)
    return downcast_money(valid_df) if amounts == WIDE_MONEY else valid_df
