"""Approximate versions of the most expensive exact queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import rfm, sketches
from tillroll.plans.staging import fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks.tables import Table


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per month and region, and estimate all distinct counts from them."""
    sketch_table = Table(spark, fresh_folder(spark, "distinct_sketches"))
    lines = inputs.lines(
        spark, data_dir, "region", "customer_id", "order_id", "product_id"
    )
    sketch_table.replace(sketches.distinct_sketches(lines))
    return sketches.distinct_rollup(sketch_table.read())


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the four measures and the margin, overall and per category."""
    lines = inputs.lines(spark, data_dir, "category")
    return sketches.approx_quartiles(lines)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores and segments per customer id, using approximate quintile edges."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    metrics = rfm.customer_metrics(lines, rfm.CUSTOMER_ID_KEYS)
    return money_as_double(sketches.approx_rfm_scores(metrics))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products and postal codes on about 0.5% of lines or more."""
    lines = inputs.lines(spark, data_dir, *sketches.KEY_COLUMNS)
    return sketches.approx_heavy_keys(lines)
