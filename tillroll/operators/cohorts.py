"""Cohort analysis: customers, keyed by id, grouped by the month of their first purchase.

Lines are aggregated to one row per customer and month or day before any window function, so window
partition sizes are bounded by the date range, however many lines a customer has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, first, when

from tillroll.functions.dates import month_index, month_label, month_number, month_start
from tillroll.functions.measures import (
    discount_flag,
    safe_divide,
    round_half_even,
    total,
    totals,
)
from tillroll.plans.joins import join_lookup
from tillroll.plans.matrix import all_cells, to_matrix
from tillroll.plans.ordering import cumulative_sum
from tillroll.plans.series import fill_series_gaps
from tillroll.plans.staging import checkpoint

COHORT_CELL_KEYS = ("cohort_month", "cohort_index")


def filter_valid_purchases(lines: DataFrame) -> DataFrame:
    """Drop lines with a null customer id or order date."""
    return lines.dropna(subset=["customer_id", "order_date"])


def customer_months(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of customer and order month."""
    return lines.select("customer_id", "order_month").dropna().distinct()


def first_purchase_month(lines: DataFrame) -> DataFrame:
    """Return each customer's ``cohort_month``, which is null if they have no dated lines."""
    customer_lines = lines.dropna(subset="customer_id")
    return customer_lines.groupBy("customer_id").agg(
        F.min("order_month").alias("cohort_month")
    )


def attach_cohort(
    lines: DataFrame,
    customer_cohorts: DataFrame,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Left-join a customer table with ``cohort_month`` and add the month offset from it."""
    joined = join_lookup(
        lines, customer_cohorts, ["customer_id"], "left", count_keys_in
    )
    return joined.withColumn("cohort_index", month_index("order_month", "cohort_month"))


def assign_cohort(monthly: DataFrame) -> DataFrame:
    """Add ``COHORT_CELL_KEYS`` at customer-month grain. For order lines, use ``attach_cohort``."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    index = month_index("order_month", "cohort_month")
    return monthly.withColumn("cohort_month", first_month).withColumn(
        "cohort_index", index
    )


def cohort_counts(lines: DataFrame) -> DataFrame:
    """Count active customers per cohort and month offset, omitting empty cells."""
    return _count_active_customers(customer_months(lines)).orderBy(*COHORT_CELL_KEYS)


def cohort_heatmap(counts: DataFrame) -> DataFrame:
    """Return active customers and retention percentage for every cell; empty cells are null."""
    return _all_cohort_cells(counts).select(
        month_label(col("cohort_month")).alias("cohort_label"),
        "cohort_index",
        "cohort_size",
        "active_customers",
        (safe_divide("active_customers", "cohort_size") * 100).alias("retention_pct"),
    )


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Return the retention rate, to 4 decimal places, for every cell; empty cells are null."""
    retention = round_half_even(safe_divide("active_customers", "cohort_size"), 4)
    return _all_cohort_cells(counts).select(
        *COHORT_CELL_KEYS, retention.alias("retention")
    )


def cohort_matrix(
    cells: DataFrame, value_col: str, cohort_col: str = "cohort_month"
) -> DataFrame:
    """Pivot to one row per cohort and one column per observed offset: ``m0``, ``m1``, ..."""
    return to_matrix(
        cells, [cohort_col], "cohort_index", value_col, heading="m{}".format
    )


def retention_summary(counts: DataFrame) -> DataFrame:
    """Return one row with the cohort count, offset count and month-1 retention percentages.

    The unweighted average excludes cohorts with no month-1 customers, so it is biased upwards
    relative to the pooled rate.
    """

    def active_at(index: int) -> Column:
        return when(col("cohort_index") == index, col("active_customers"))

    size = F.max(active_at(0)).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).agg(
        count(active_at(0)).alias("cohorts"),
        count_distinct("cohort_index").alias("offsets"),
        (avg(safe_divide(active_at(1), "cohort_size")) * 100).alias("avg_month1_pct"),
        (safe_divide(total(active_at(1)), total(active_at(0))) * 100).alias(
            "pooled_month1_pct"
        ),
    )


def fill_observed_cells(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Zero-fill each cohort up to the latest month across all cohorts, and add ``cohort_size``."""
    keys = [*group_cols, "cohort_month"]
    start = month_number("cohort_month")
    latest = F.max(start + col("cohort_index")).over(Window.partitionBy())
    dense = fill_series_gaps(
        cells, "cohort_index", keys, zeros=cells.columns, last=latest - start
    )
    size = first("active_customers").over(
        Window.partitionBy(*keys).orderBy("cohort_index")
    )
    return dense.withColumn("cohort_size", size)


def cohort_revenue(lines: DataFrame) -> DataFrame:
    """Sum sales and profit by cohort and offset, with cumulative totals per acquired customer."""
    measures = ("sales", "profit")
    monthly = (
        filter_valid_purchases(lines)
        .groupBy("customer_id", "order_month")
        .agg(*totals(*measures))
    )
    window = Window.partitionBy("cohort_month").orderBy("cohort_index")
    per_customer = [
        safe_divide(cumulative_sum(name, window), "cohort_size").alias(
            f"cumulative_{name}_per_customer"
        )
        for name in measures
    ]
    cells = fill_observed_cells(
        _count_active_customers(monthly, more=totals(*measures))
    )
    return cells.select(*COHORT_CELL_KEYS, "cohort_size", *measures, *per_customer)


def retention_by_first_discount(lines: DataFrame) -> DataFrame:
    """Compare retention of customers acquired with and without a discount.

    Each month offset includes only the cohorts old enough to have reached it.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    monthly = (
        filter_valid_purchases(lines)
        .groupBy("customer_id", "order_date")
        .agg(F.max(discount_flag(col("discount"))).alias("discounted"))
        .select(
            "customer_id",
            month_start("order_date").alias("order_month"),
            first("discounted").over(customer_window).alias("first_discounted"),
        )
        .distinct()
    )
    group_cols = ["first_discounted"]
    return (
        fill_observed_cells(_count_active_customers(monthly, group_cols), group_cols)
        .groupBy(*group_cols, "cohort_index")
        .agg(
            F.sum("cohort_size").alias("eligible_customers"),
            *totals("active_customers"),
        )
        .withColumn("retention", safe_divide("active_customers", "eligible_customers"))
    )


def _count_active_customers(
    monthly: DataFrame, group_cols: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    return (
        assign_cohort(monthly)
        .groupBy(*group_cols, *COHORT_CELL_KEYS)
        .agg(count("*").alias("active_customers"), *more)
    )


def _all_cohort_cells(counts: DataFrame) -> DataFrame:
    counts = checkpoint(counts)
    cohort_sizes = counts.filter(col("cohort_index") == 0).select(
        "cohort_month", col("active_customers").alias("cohort_size")
    )
    return all_cells(cohort_sizes, counts, *COHORT_CELL_KEYS)
