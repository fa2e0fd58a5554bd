"""Quarter-end snapshots of customer segments, and migration between segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, lag

from tillroll.functions.dates import quarter_end, quarter_number
from tillroll.functions.measures import safe_divide
from tillroll.operators.rfm import (
    CUSTOMER_ID_KEYS,
    aggregate_customer_periods,
    score_customers,
)
from tillroll.plans.ordering import cumulative_sum
from tillroll.plans.series import fill_series_gaps
from tillroll.plans.staging import checkpoint, aggregate_as_literal

NO_SEGMENT = "(none)"


def rfm_history(lines: DataFrame) -> DataFrame:
    """Compute each customer id's point-in-time metrics, scores and segment at every quarter end.

    The lines are scanned once. Metrics are cumulative totals over each customer's quarters, and
    all quarters are scored together.
    """
    quarterly = checkpoint(
        aggregate_customer_periods(lines, quarter_number("order_date"), "quarter")
    )
    last_quarter = aggregate_as_literal(quarterly, F.max("quarter"))

    latest_orders = quarterly.groupBy("quarter").agg(
        F.max("last_purchase").alias("latest")
    )
    quarters = fill_series_gaps(latest_orders, "quarter", last=last_quarter).withColumn(
        "latest", F.max("latest").over(Window.orderBy("quarter"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    known_customers = quarterly.dropna(subset="customer_id")
    metrics = (
        fill_series_gaps(
            known_customers,
            "quarter",
            CUSTOMER_ID_KEYS,
            zeros=["new_orders", "sales"],
            last=last_quarter,
        )
        .join(broadcast(quarters), "quarter")
        .select(
            quarter_end(col("quarter")).alias("quarter_end"),
            "customer_id",
            (
                datediff("latest", F.max("last_purchase").over(customer_window)) + 1
            ).alias("recency"),
            cumulative_sum("new_orders", customer_window).alias("frequency"),
            cumulative_sum("sales", customer_window).alias("monetary"),
        )
    )
    scored = score_customers(
        checkpoint(metrics), CUSTOMER_ID_KEYS, periods=["quarter_end"]
    )
    return scored.drop("rfm_score", "rfm_sum")


def rfm_segment_migration(history: DataFrame) -> DataFrame:
    """Count customers per quarter and segment transition; new customers start in ``NO_SEGMENT``."""
    customer_window = Window.partitionBy("customer_id").orderBy("quarter_end")
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("quarter_end", "from_segment")
    )
    return (
        history.withColumn(
            "from_segment", lag("segment_rfm", 1, NO_SEGMENT).over(customer_window)
        )
        .groupBy("quarter_end", "from_segment", col("segment_rfm").alias("to_segment"))
        .agg(count("*").alias("customers"))
        .withColumn("from_share", safe_divide("customers", from_segment_total))
    )
