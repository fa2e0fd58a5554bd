"""Data quality metrics and reports of issues to fix at the source."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, quality, reconciliation, rfm
from tillroll.plans.staging import fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks.tables import Table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile dataset size, date range, totals and distinct customer, order and product counts."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id", "product_id")
    column_count = len(
        cleaning.clean_orders(inputs.raw_lines(spark, data_dir).limit(0)).columns
    )
    return money_as_double(quality.dataset_profile(lines, column_count))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows before and after cleaning, and any remaining duplicate row IDs."""
    return quality.duplicate_row_count(inputs.raw_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column after cleaning."""
    return quality.null_counts(inputs.load_full_lines(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, stddev, min, max and exact quartiles of sales, quantity, discount and profit."""
    return quality.numeric_summary(inputs.lines(spark, data_dir))


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months, overall and per region, state, sub-category and product."""
    lines = inputs.lines(spark, data_dir, *quality.GAP_DIMENSIONS)
    return quality.month_gaps(lines)


def suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flagged raw rows to a review table and return their IDs, dates and quality flags."""
    review_table = Table(spark, fresh_folder(spark, "suspect_lines"))
    review_table.replace(quality.suspect_lines(inputs.raw_lines(spark, data_dir)))
    return review_table.read().select(
        "row_id", "order_id", "order_date", "ship_date", *quality.QUALITY_FLAGS
    )


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer IDs with multiple names or segments and their join fan-out in the extract."""
    lines = inputs.lines(spark, data_dir, "customer_id", "customer_name", "segment")
    return money_as_double(quality.customer_key_conflicts(lines))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report excluded, duplicated and total sales for each published table."""
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS, "category", "region")
    return money_as_double(reconciliation.sales_reconciliation(lines))


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are double-counted because their lines span months, regions or customers."""
    lines = inputs.lines(spark, data_dir, "order_id", "region", "customer_id")
    return money_as_double(reconciliation.split_orders(lines))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and names that are grouped separately because of inconsistent casing."""
    lines = inputs.lines(spark, data_dir, *reconciliation.GROUPING_TEXT_COLUMNS)
    return money_as_double(reconciliation.spelling_variants(lines))
