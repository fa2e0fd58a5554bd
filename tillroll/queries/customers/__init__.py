"""Customer scores, segments and activity."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, orders, rfm, segment_history
from tillroll.plans.staging import fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks.tables import Table


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM quintile scores and an RFM segment per customer id, name and segment."""
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS, "order_id")
    return money_as_double(rfm.customer_rfm(lines))


def customer_rfm_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM quintile scores and an RFM segment per customer id, regardless of name."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    return money_as_double(rfm.customer_rfm(lines, rfm.CUSTOMER_ID_KEYS))


def customer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact rank by recency, frequency and spend."""
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS, "order_id")
    metrics = rfm.customer_metrics(lines)
    return money_as_double(rfm.customer_ranks(metrics))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue, mean recency and mean frequency per RFM segment."""
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS, "order_id")
    return rfm.rfm_segment_summary(rfm.customer_rfm(lines))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each RFM segment's size and its share of customers and revenue."""
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS, "order_id")
    return rfm.segment_distribution(rfm.customer_rfm(lines))


def rfm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and segment as of each quarter end."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    return money_as_double(segment_history.rfm_history(lines))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter customer transitions between RFM segments."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    history = segment_history.rfm_history(lines)
    return segment_history.rfm_segment_migration(history)


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of total sales by customer, top customers first."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return money_as_double(customers.revenue_pareto(lines))


def winback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked win-back campaign list of high-value customers who are lapsing."""
    lines = inputs.load_staged_lines(
        spark, data_dir, *rfm.LINE_COLUMNS, "customer_name", "region", "sub_category"
    )
    return money_as_double(
        customers.winback_targets(lines, rfm.customer_rfm(lines, rfm.CUSTOMER_ID_KEYS))
    )


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return customers.monthly_customer_flows(lines)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's recency, frequency and spend as of just before each order."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    return money_as_double(orders.customer_order_history(lines))


def trailing_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers for each day over the trailing 1, 30, 90 and 365 days."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return customers.trailing_active_customers(lines)


def time_to_second_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from first to second purchase, by year of first purchase."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return customers.time_to_second_purchase(lines)


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's names and segments with validity periods (SCD Type 2)."""
    lines = inputs.lines(spark, data_dir, *rfm.CUSTOMER_NAME_KEYS)
    table = Table(spark, fresh_folder(spark, "customer_versions"))
    table.replace(customers.customer_dimension_history(lines))
    return money_as_double(table.read())
