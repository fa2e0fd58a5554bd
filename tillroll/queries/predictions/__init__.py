"""Model queries, each returning holdout predictions or fitted values."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    clusters,
    customer_outlook,
    profitability,
    projections,
    retention,
)
from tillroll.operators import cohorts, rfm, segment_history
from tillroll.plans.staging import fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five k-means clusters. Saves the centroids and scaling parameters."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    clustering = clusters.rfm_clusters(
        rfm.customer_metrics(lines, rfm.CUSTOMER_ID_KEYS)
    )
    clustering.save(fresh_folder(spark, "rfm_clusters"))
    return clustering.members


def segment_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the segment distribution of current customers over the next twelve quarters."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    history = segment_history.rfm_history(lines)
    return projections.segment_mix_projection(
        segment_history.rfm_segment_migration(history)
    )


def retention_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a retention decay curve per cohort so cohorts of different ages can be compared."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return retention.retention_curve_fit(cohorts.cohort_counts(lines))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the present value of each customer's expected profit over the next ten years."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    return money_as_double(retention.customer_lifetime_value(lines))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of sales by state and category. Saves the forecast and backtest error."""
    lines = inputs.lines(spark, data_dir, "state", "category")
    forecast = projections.sales_forecast(lines)
    forecast.save(fresh_folder(spark, "sales_forecast"))
    return money_as_double(forecast.months)


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability per customer for the latest 180 days. Saves model and report."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    backtest = customer_outlook.backtest_repeat_purchase(lines)
    backtest.save(fresh_folder(spark, "repeat_purchase"))
    return money_as_double(backtest.scores)


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict spend per customer for the latest year. Saves model and report."""
    lines = inputs.lines(spark, data_dir, "customer_id", "order_id")
    backtest = customer_outlook.backtest_spend(lines)
    backtest.save(fresh_folder(spark, "customer_spend"))
    return money_as_double(backtest.scores)


def loss_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict loss probability per order line for the latest year. Saves model and report."""
    lines = inputs.lines(spark, data_dir, "order_id", "product_id", "sub_category")
    backtest = profitability.backtest_loss_lines(lines)
    backtest.save(fresh_folder(spark, "loss_lines"))
    return money_as_double(backtest.scores)
