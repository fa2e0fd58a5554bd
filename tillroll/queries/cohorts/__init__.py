"""Retention and revenue by month of first purchase."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts
from tillroll.plans.staging import checkpoint, fresh_folder
from tillroll.queries import inputs
from tillroll.schema import money_as_double
from tillroll.sinks.csv import write_csv


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by cohort month and months since first purchase."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return cohorts.cohort_counts(lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retention matrix to CSV and return its data in long format."""
    retention = checkpoint(cohorts.cohort_retention(cohort_counts(spark, data_dir)))
    write_csv(
        cohorts.cohort_matrix(retention, "retention"),
        fresh_folder(spark, "cohort_retention"),
    )
    return retention


def cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the active customer and retention percentage matrices; return them in long format."""
    heatmap = checkpoint(cohorts.cohort_heatmap(cohort_counts(spark, data_dir)))
    for metric in ("active_customers", "retention_pct"):
        write_csv(
            cohorts.cohort_matrix(heatmap, metric, "cohort_label"),
            fresh_folder(spark, metric),
        )
    return heatmap


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cohorts and month offsets, and the month-1 retention rate."""
    return cohorts.retention_summary(cohort_counts(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative sales and profit per acquired customer, by cohort and month offset."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return money_as_double(cohorts.cohort_revenue(lines))


def retention_by_first_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention curves for customers acquired with and without a discount."""
    lines = inputs.lines(spark, data_dir, "customer_id")
    return cohorts.retention_by_first_discount(lines)
