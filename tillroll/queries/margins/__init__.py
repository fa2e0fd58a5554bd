"""Order line margin distribution and discount impact."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import profitability
from tillroll.operators import summaries
from tillroll.queries import inputs
from tillroll.schema import money_as_double


def discount_margin_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin and share of unprofitable lines per sub-category and discount level."""
    lines = inputs.lines(spark, data_dir, "sub_category")
    return money_as_double(summaries.discount_margin_impact(lines))


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's linear regression of margin on discount and its break-even discount."""
    lines = inputs.lines(spark, data_dir, "product_id")
    return profitability.discount_margin_regression(lines)
