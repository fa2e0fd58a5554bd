"""Source tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.publish import Analysis, run_stages
from tillroll.operators import cube, extract, rfm, trends
from tillroll.plans.staging import (
    SALT_COLUMN,
    checkpoint,
    fresh_folder,
    preserve_bucketing,
    stage,
)
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks.csv import write_csv


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its margin, discount flag, order totals and monthly trend features."""
    lines = inputs.load_bucketed_lines(spark, data_dir)
    enriched = extract.orders_enriched(lines, trends.monthly_features(lines))
    with preserve_bucketing(spark):
        return money_as_double(stage(enriched.drop(SALT_COLUMN)))


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the denormalized extract of order lines, trends, scores and cohorts."""
    analysis = Analysis(inputs.load_bucketed_lines(spark, data_dir), store_extract=True)
    run_stages(analysis, fresh_folder(spark, "dashboard"), ["extract"])
    return money_as_double(analysis.dashboard())


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a nine-column preview of the extract's first and last three rows."""
    lines = inputs.load_staged_lines(
        spark,
        data_dir,
        *rfm.LINE_COLUMNS,
        "customer_name",
        "segment",
        "row_id",
        "region",
        "category",
        "order_month",
    )
    attributes = extract.customer_attributes(lines, rfm.customer_rfm(lines))
    return money_as_double(extract.extract_preview(lines, attributes))


def customer_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the extract for a 10% sample of customers, for use in desktop tools."""
    dashboard = Analysis(inputs.load_bucketed_lines(spark, data_dir)).dashboard()
    with preserve_bucketing(spark):
        sample = checkpoint(extract.customer_sample(dashboard))
    write_csv(sample, fresh_folder(spark, "customer_sample"))
    return money_as_double(sample)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over year, region, category and customer segment, with exact distinct counts."""
    lines = inputs.load_staged_lines(
        spark, data_dir, *rfm.LINE_COLUMNS, "order_year", "region", "category"
    )
    return money_as_double(
        cube.dashboard_cube(lines, rfm.customer_rfm(lines, rfm.CUSTOMER_ID_KEYS))
    )
