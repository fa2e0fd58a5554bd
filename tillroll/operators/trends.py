"""Monthly time series: totals, rolling means, growth and seasonality.

Windows here run over one row per series and month, so their size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, first, lag, lit, when

from tillroll.functions.dates import month_index, month_number, month_from_number
from tillroll.functions.measures import safe_divide, totals
from tillroll.operators.quality import missing_month_runs
from tillroll.plans.ordering import global_rank_with_ties
from tillroll.plans.series import fill_series_gaps
from tillroll.plans.staging import checkpoint, collect_as_literals

TREND_COLUMNS = (
    "sales_3m_rollavg",
    "profit_3m_rollavg",
    "sales_yoy_growth",
    "profit_yoy_growth",
    "months_since_start",
)


class MissingMonthsError(ValueError):
    """Raised when a month has no lines, which would misalign year-over-year comparisons."""


def rolling_mean(column: str, by: Sequence[str] = (), window_size: int = 3) -> Column:
    """Return the mean of the current row and up to ``window_size - 1`` preceding rows.

    The frame is row-based, so it extends across missing months.
    """
    window = _series_window(by).rowsBetween(1 - window_size, 0)
    return safe_divide(F.sum(column).over(window), count(column).over(window))


def yoy_growth(column: str, by: Sequence[str] = (), periods: int = 12) -> Column:
    """Return growth over the signed value ``periods`` rows earlier; null if it is 0 or missing."""
    return safe_divide(column, lag(column, periods).over(_series_window(by))) - 1


def months_since_start(by: Sequence[str] = ()) -> Column:
    """Return the number of calendar months since the start of the series, starting at 0."""
    return month_index("order_month", first("order_month").over(_series_window(by)))


def monthly_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales, profit, distinct orders and distinct customers for each month with data."""
    return _aggregate_monthly_orders(
        lines, by, count_distinct("customer_id").alias("customers")
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate monthly sales, profit and orders, with a three-month rolling mean of sales.

    Missing months do not raise an error.
    """
    return add_rolling_sales_mean(_aggregate_monthly_orders(lines, []))


def add_rolling_sales_mean(monthly: DataFrame) -> DataFrame:
    """Add the three-month rolling mean of sales to monthly totals and sort by month."""
    return monthly.withColumn("sales_3m_avg", rolling_mean("sales")).orderBy(
        "order_month"
    )


def check_month_gaps(monthly: DataFrame) -> DataFrame:
    """Return the checkpointed monthly table, or raise ``MissingMonthsError`` listing its gaps."""
    monthly = checkpoint(monthly)
    gaps = missing_month_runs(monthly).collect()
    if gaps:
        gap_ranges = ", ".join(
            f"{gap.gap_start:%Y-%m} to {gap.gap_end:%Y-%m}" for gap in gaps
        )
        raise MissingMonthsError(f"No order lines in the months {gap_ranges}")
    return monthly


def add_trend_features(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``TREND_COLUMNS``. Each series must have no missing months."""
    features = [
        rolling_mean("sales", by),
        rolling_mean("profit", by),
        yoy_growth("sales", by),
        yoy_growth("profit", by),
        months_since_start(by),
    ]
    return monthly.withColumns(dict(zip(TREND_COLUMNS, features, strict=True)))


def monthly_features(lines: DataFrame) -> DataFrame:
    """Compute monthly totals and trend features, sorted by month. Fails if a month is missing."""
    return trend_table(monthly_totals(lines))


def trend_table(monthly: DataFrame) -> DataFrame:
    """Build ``monthly_features`` from precomputed ``monthly_totals``."""
    return add_trend_features(check_month_gaps(monthly)).orderBy("order_month")


def product_monthly_trends(lines: DataFrame) -> DataFrame:
    """Compute trend features and monthly sales rank per product, zero-filling missing months."""
    keys = ["product_id"]
    measures = ["sales", "profit", "orders"]
    monthly = _aggregate_monthly_orders(lines, keys).select(
        *keys, month_number("order_month").alias("month"), *measures
    )
    dense = fill_series_gaps(monthly, "month", keys, zeros=measures).select(
        *keys, month_from_number(col("month")).alias("order_month"), *measures
    )
    trends = add_trend_features(dense, keys)
    return global_rank_with_ties(
        trends, -col("sales"), "sales_rank", identity=keys, by=["order_month"]
    )


def dense_monthly_sales(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return monthly sales per series, zero-filled over the full date range of ``lines``.

    The ``month`` column is a ``month_number``.
    """
    monthly = checkpoint(
        lines.dropna(subset="order_month")
        .groupBy(*by, month_number("order_month").alias("month"))
        .agg(*totals("sales"))
    )
    bounds = collect_as_literals(
        monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    return fill_series_gaps(
        monthly.dropna(subset=list(by)), "month", by, zeros=["sales"], **bounds
    )


def seasonal_indices(
    lines: DataFrame, by: Sequence[str] = ("region", "sub_category")
) -> DataFrame:
    """Compute the seasonal index for each series and calendar month.

    The index is the mean ratio of sales to their centred 12-month moving average.
    """
    window = Window.partitionBy(*by).orderBy("month")
    # Numerator of a 2x12 moving average: two overlapping 12-month sums centred on this month,
    # which give the outermost months half weight.
    centred_sum = sum(
        F.sum("sales").over(window.rowsBetween(n, n + 11)) for n in (-6, -5)
    )
    has_full_window = count("*").over(window.rowsBetween(-6, 6)) == 13
    trend_ratio = when(
        has_full_window & (centred_sum > 0), safe_divide(col("sales") * 24, centred_sum)
    )
    indices = (
        dense_monthly_sales(lines, by)
        .withColumn("to_trend", trend_ratio)
        .groupBy(*by, (col("month") % 12 + 1).alias("calendar_month"))
        .agg(
            count("to_trend").cast("int").alias("years_used"),
            avg("to_trend").alias("seasonal_index"),
        )
    )
    return fill_series_gaps(
        indices, "calendar_month", by, ["years_used"], lit(1), lit(12)
    )


def _aggregate_monthly_orders(
    lines: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return (
        lines.dropna(subset=[*by, "order_month"])
        .groupBy(*by, "order_month")
        .agg(
            *totals("sales", "profit"),
            count_distinct("order_id").alias("orders"),
            *extra_aggs,
        )
    )


def _series_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("order_month")
