"""Sales and profit by month, product, geography and order."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, orders, summaries, trends
from tillroll.plans.staging import checkpoint, fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks.csv import write_csv


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and orders by month, with a three-month rolling mean."""
    lines = inputs.lines(spark, data_dir, "order_id")
    return money_as_double(trends.monthly_sales(lines))


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals, rolling means and growth. Fails if a month is missing."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    return money_as_double(trends.monthly_features(lines))


def product_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means, growth and sales rank by product and month."""
    lines = inputs.lines(spark, data_dir, "product_id", "order_id")
    return money_as_double(trends.product_monthly_trends(lines))


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-month seasonal indices relative to trend, by region and sub-category."""
    lines = inputs.lines(spark, data_dir, "region", "sub_category")
    return trends.seasonal_indices(lines)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, orders and both margin metrics by category."""
    lines = inputs.lines(spark, data_dir, "category", "order_id")
    return summaries.category_summary(lines)


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, orders, customers and margin percentage by region."""
    lines = inputs.lines(spark, data_dir, "region", "customer_id", "order_id")
    return summaries.region_summary(lines)


def subcategory_region_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pivot table of profit by sub-category and region; return it in long format."""
    lines = inputs.lines(spark, data_dir, "sub_category", "region")
    profit_totals = checkpoint(summaries.subcategory_region_profit(lines))
    write_csv(
        summaries.profit_matrix(profit_totals), fresh_folder(spark, "profit_matrix")
    )
    return money_as_double(profit_totals)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics from city to country, with shares and ranks within each parent."""
    lines = inputs.lines(spark, data_dir, *summaries.GEOGRAPHY_LEVELS, "customer_id")
    return money_as_double(summaries.geography_rollup(lines))


def largest_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the largest losses in each region and year."""
    lines = inputs.lines(spark, data_dir, "region", "sub_category", "product_id")
    return money_as_double(summaries.largest_losses(lines))


def shipping_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days from order to shipment by month, region and ship mode."""
    lines = inputs.lines(spark, data_dir, "region", "ship_mode")
    return summaries.shipping_delay_profile(lines)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit and line count by order."""
    lines = inputs.lines(spark, data_dir, "order_id")
    return money_as_double(orders.order_totals(lines))


def order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean, median and upper-tail order value and the unprofitable order share."""
    lines = inputs.lines(spark, data_dir, "order_id")
    return orders.order_value_by_month(lines)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent co-purchases for each product, with confidence and lift."""
    return baskets.bought_together(
        inputs.lines(spark, data_dir, "order_id", "product_id")
    )
