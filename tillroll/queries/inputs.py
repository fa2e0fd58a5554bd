"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.line_table import LineTable
from tillroll.operators.cleaning import clean_narrow, clean_orders
from tillroll.plans.staging import fresh_folder, stage, stage_bucketed
from tillroll.sources.parquet import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines."""
    return read_table(spark, data_dir, "order_lines")


def load_full_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned order lines with all columns."""
    return clean_orders(raw_lines(spark, data_dir))


def lines(spark: SparkSession, data_dir: str, *text_columns: str) -> DataFrame:
    """Load cleaned order lines with their numeric and date columns, plus ``text_columns``."""
    return clean_narrow(raw_lines(spark, data_dir), text_columns)


def load_staged_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stage cleaned order lines for repeated reads, selecting only ``columns`` if given."""
    if columns:
        return stage(lines(spark, data_dir, *columns).select(*columns))
    return stage(load_full_lines(spark, data_dir))


def load_bucketed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cleaned order lines with all columns, bucketed for joins to orders or customers."""
    raw_df = raw_lines(spark, data_dir)
    return stage_bucketed(clean_orders(raw_df), raw_df.count())


def create_line_table(
    spark: SparkSession, data_dir: str, *text_columns: str
) -> LineTable:
    """Load cleaned lines into a new updatable table, with all or only the given text columns."""
    table = LineTable(spark, fresh_folder(spark, "order_lines"))
    table.load(
        lines(spark, data_dir, *text_columns)
        if text_columns
        else load_full_lines(spark, data_dir)
    )
    return table


def read_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order line change feed."""
    return read_table(spark, data_dir, "order_line_changes")


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files, one file per row."""
    return read_table(spark, data_dir, "order_files")
