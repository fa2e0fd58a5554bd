"""Growth decomposition, product ABC classification and daily volume anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import growth
from tillroll.queries import inputs
from tillroll.schema import money_as_double


def sales_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's YoY sales change into new and dropped products, volume and price."""
    lines = inputs.lines(spark, data_dir, "category", "product_id")
    return money_as_double(growth.sales_growth_bridge(lines))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the YoY sales change by lapsed, shrinking, growing, returning and new customers."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return money_as_double(growth.customer_revenue_bridge(lines))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the top 80%, next 15% and remainder of category sales."""
    lines = inputs.lines(spark, data_dir, "category", "product_id")
    return money_as_double(growth.product_abc_classes(lines))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per region and day, flagging outliers against that weekday's baseline."""
    return growth.daily_volume_alerts(inputs.lines(spark, data_dir, "region"))
