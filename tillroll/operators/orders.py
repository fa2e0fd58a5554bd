"""Order-level aggregations of order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    unix_date,
    when,
)

from tillroll.functions.measures import exact_mean, total
from tillroll.plans.joins import join_lookup, join_on_salt
from tillroll.plans.ordering import (
    RANGE_ID,
    join_on_range_id,
    assign_range_ids,
    exclusive_cumulative_sum,
)
from tillroll.plans.quantiles import Distribution
from tillroll.plans.staging import SALT_COLUMN, checkpoint


def order_totals(
    lines: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales, profit, the non-null ``row_id`` count and any ``extra_aggs`` per order."""
    return (
        lines.dropna(subset="order_id")
        .groupBy(*by, "order_id")
        .agg(
            total("sales").alias("order_total_sales"),
            total("profit").alias("order_total_profit"),
            count("row_id").alias("order_line_items"),
            *extra_aggs,
        )
    )


def attach_order_totals(lines: DataFrame) -> DataFrame:
    """Join order totals onto each line without shuffling a very large order to a single task.

    Salted input is pre-aggregated within its existing partitions, so the window over an order
    processes one row per salt value.
    """
    if SALT_COLUMN not in lines.columns:
        return join_lookup(lines, checkpoint(order_totals(lines)), ["order_id"], "left")
    partials = order_totals(lines, by=[SALT_COLUMN])
    order_window = Window.partitionBy("order_id")
    fields = partials.drop(SALT_COLUMN, "order_id").schema
    merged = partials.withColumns(
        {f.name: F.sum(f.name).over(order_window).cast(f.dataType) for f in fields}
    )
    return join_on_salt(lines, merged, ["order_id"], "left")


def order_value_by_month(lines: DataFrame) -> DataFrame:
    """Compute monthly mean, median and p90 order value, lines per order and loss-making share.

    Each order is assigned to the month of its earliest line.
    """
    orders = checkpoint(
        order_totals(lines, F.min("order_month").alias("order_month"))
        .dropna(subset="order_month")
        .drop("order_id")
    )
    means = orders.groupBy("order_month").agg(
        count("*").alias("orders"),
        exact_mean("order_total_sales").alias("mean_value"),
        exact_mean("order_line_items").alias("mean_line_items"),
        exact_mean((col("order_total_profit") < 0).cast("int")).alias("loss_share"),
    )
    distribution = Distribution(orders, "order_total_sales", ["order_month"])
    return means.join(
        distribution.quantiles({"median_value": 0.5, "p90_value": 0.9}), "order_month"
    ).select(
        "order_month",
        "orders",
        "mean_value",
        "median_value",
        "p90_value",
        "mean_line_items",
        "loss_share",
    )


def customer_order_history(lines: DataFrame) -> DataFrame:
    """Compute point-in-time customer metrics as of just before each order.

    Orders can be heavily skewed towards one customer, even within a day, so they are bucketed by
    customer, date and range id. Customer-level windows process one row per bucket, and order-level
    windows are limited to a single bucket.
    """
    orders = (
        lines.dropna(subset=["customer_id", "order_id", "order_date"])
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"), total("sales").alias("order_sales")
        )
    )
    bucketed = assign_range_ids(orders, ["customer_id", "order_date", "order_id"])
    bucket_keys = ["customer_id", "order_date", RANGE_ID]
    by_customer = Window.partitionBy("customer_id")
    day = unix_date("order_date")
    history_window = by_customer.orderBy(day, RANGE_ID)
    window_365d = by_customer.orderBy(day).rangeBetween(-365, -1)
    bucket_history = (
        bucketed.groupBy(*bucket_keys)
        .agg(count("*").alias("orders"), F.sum("order_sales").alias("sales"))
        .select(
            *bucket_keys,
            exclusive_cumulative_sum("orders", history_window).alias("earlier_orders"),
            exclusive_cumulative_sum("sales", history_window).alias("earlier_sales"),
            datediff("order_date", lag("order_date").over(history_window)).alias(
                "pause"
            ),
            coalesce(F.sum("orders").over(window_365d), lit(0)).alias("orders_365d"),
            coalesce(F.sum("sales").over(window_365d), lit(0)).alias("sales_365d"),
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("order_id")
    row_number = F.row_number().over(bucket_window)
    return join_on_range_id(
        bucketed, bucket_history, ["customer_id", "order_date"]
    ).select(
        *orders.columns,
        (col("earlier_orders") + row_number).alias("order_number"),
        when(row_number == 1, col("pause")).otherwise(0).alias("days_since_previous"),
        (
            col("earlier_sales")
            + exclusive_cumulative_sum("order_sales", bucket_window)
        ).alias("prior_sales"),
        "orders_365d",
        "sales_365d",
    )
