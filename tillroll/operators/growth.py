"""Year-over-year growth decomposition, ABC product classification and daily anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)

from tillroll.functions.measures import safe_divide, total, totals
from tillroll.operators.cohorts import filter_valid_purchases
from tillroll.plans.joins import join_lookup
from tillroll.plans.ordering import running_totals
from tillroll.plans.series import fill_series_gaps
from tillroll.plans.staging import checkpoint, collect_as_literals

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def sales_growth_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year change in monthly sales into five components.

    Products sold in only one of the two months are new or dropped. For the rest, the volume effect
    is the change in units at the prior year's price, and the price effect is the remainder,
    including discounts. Credit notes and lines without a product or quantity go to
    ``other_effect``. The five components sum to the total change.
    """
    has_price = (col("quantity") > 0) & isnotnull("sales")
    monthly = checkpoint(
        lines.withColumn("product", when(has_price, col("product_id")))
        .groupBy("category", "product", "order_month")
        .agg(struct(*totals("sales", "quantity")).alias("sold"))
    )
    first_month, last_month = collect_as_literals(
        monthly.agg(F.min("order_month"), F.max("order_month"))
    ).values()
    prev_year = monthly.withColumn("order_month", add_months("order_month", 12))
    year_over_year = (
        monthly.withColumnRenamed("sold", "now")
        .unionByName(
            prev_year.withColumnRenamed("sold", "before"), allowMissingColumns=True
        )
        .filter(col("order_month").between(add_months(first_month, 12), last_month))
        .dropna(subset="category")
        .groupBy("category", "product", "order_month")
        .agg(
            *[
                total(f"{period}.{name}").alias(f"{name}_{period}")
                for name in ("sales", "quantity")
                for period in ("now", "before")
            ]
        )
    )
    units = col("quantity_now")
    prev_units = col("quantity_before")
    change = col("sales_now") - col("sales_before")
    has_product = isnotnull("product")
    is_continuing = has_product & (units > 0) & (prev_units > 0)
    volume_effect = total(
        when(
            is_continuing,
            safe_divide("sales_before", prev_units) * (units - prev_units),
        )
    )
    return year_over_year.groupBy("order_month", "category").agg(
        F.sum("sales_before").alias("sales_year_before"),
        total(when(has_product & (prev_units == 0), change)).alias("new_products"),
        total(when(has_product & (units == 0), change)).alias("dropped_products"),
        volume_effect.alias("volume_effect"),
        (total(when(is_continuing, change)) - volume_effect).alias("price_effect"),
        total(when(~has_product, change)).alias("other_effect"),
        F.sum("sales_now").alias("sales"),
    )


def customer_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose annual sales growth into churn, contraction, expansion, reactivation and new sales.

    ``net_retention`` is this year's spend by last year's customers divided by last year's sales.
    """
    year_window = Window.orderBy("order_year")
    customer_window = year_window.partitionBy("customer_id")
    gap_years = col("pause")
    change = col("change")
    sales = col("sales")
    components = {
        "contraction": when((gap_years == 1) & (change < 0), change),
        "expansion": when((gap_years == 1) & (change > 0), change),
        "reactivated": when(gap_years > 1, sales),
        "new": when(gap_years.isNull(), sales),
    }
    yearly = (
        filter_valid_purchases(lines)
        .groupBy("customer_id", "order_year")
        .agg(*totals("sales"))
        .withColumn(
            "pause", col("order_year") - lag("order_year").over(customer_window)
        )
        .withColumn("change", sales - lag(sales).over(customer_window))
        .groupBy("order_year")
        .agg(
            *[total(amount).alias(name) for name, amount in components.items()],
            *totals("sales"),
        )
    )
    prev_sales = coalesce(lag(sales).over(year_window), lit(0))
    retained = sales - col("new") - col("reactivated")
    return fill_series_gaps(yearly, "order_year", zeros=yearly.columns).select(
        "order_year",
        prev_sales.alias("sales_year_before"),
        (retained - col("contraction") - col("expansion") - prev_sales).alias(
            "lapsed_sales"
        ),
        *[col(name).alias(f"{name}_sales") for name in components],
        sales,
        safe_divide(retained, prev_sales).alias("net_retention"),
    )


def product_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by sales within each category and assign ABC classes by cumulative share.

    Class A is the smallest set that reaches ``a_percent`` of category sales, B extends it to
    ``b_percent``, and C is the rest. Negative net sales, caused by credit notes, count as 0.
    """
    products = checkpoint(
        lines.dropna(subset=["category", "product_id"])
        .groupBy("category", "product_id")
        .agg(*totals("sales", "profit"))
    )
    clipped_sales = greatest("sales", lit(0))
    category_totals = checkpoint(
        products.groupBy("category").agg(F.sum(clipped_sales).alias("all_sales"))
    )
    running_exprs = {"sales_rank": lit(1), "so_far": clipped_sales}
    ranked = running_totals(
        products, [desc("sales"), "product_id"], running_exprs, ["category"]
    )

    def within_cutoff(percent: int) -> Column:
        return (col("so_far") - clipped_sales) * 100 < col("all_sales") * percent

    abc_class = (
        when(within_cutoff(a_percent), "A")
        .when(within_cutoff(b_percent), "B")
        .otherwise("C")
    )
    return join_lookup(
        ranked, category_totals, ["category"], count_keys_in=products
    ).select(
        *products.columns,
        "sales_rank",
        safe_divide("so_far", "all_sales").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def daily_volume_alerts(
    lines: DataFrame, weeks: int = 8, threshold: float = 4.0
) -> DataFrame:
    """Compare each region's daily line count with the same-weekday median of the prior ``weeks``.

    A batch that is missing, or loaded twice with new ids, shows up as a day whose absolute robust
    z-score exceeds ``threshold``. The scale is floored at the Poisson standard deviation, so that
    low-volume or very stable regions do not alert on every change. The first ``weeks`` have no
    baseline and never alert.
    """
    daily = checkpoint(
        lines.dropna(subset=["region", "order_date"])
        .groupBy("region", unix_date("order_date").alias("day"))
        .agg(count("*").alias("line_count"))
    )
    bounds = collect_as_literals(
        daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    weekday_window = Window.partitionBy("region", pmod("day", lit(7))).orderBy("day")

    def median(values: Column) -> Column:
        ordered = sort_array(values)
        return (get(ordered, (weeks - 1) // 2) + get(ordered, weeks // 2)) / 2

    baseline = col("usual_lines")
    scaled_mad = (
        median(transform("past", lambda x: F.abs(x - baseline))) * _MAD_SCALE_FACTOR
    )
    z_score = (col("line_count") - baseline) / greatest(
        scaled_mad, sqrt(baseline), lit(1.0)
    )
    return (
        fill_series_gaps(daily, "day", ["region"], ["line_count"], **bounds)
        .withColumn(
            "past",
            collect_list("line_count").over(weekday_window.rowsBetween(-weeks, -1)),
        )
        .withColumn("usual_lines", when(size("past") == weeks, median(col("past"))))
        .select(
            "region",
            date_from_unix_date("day").alias("order_date"),
            "line_count",
            baseline,
            z_score.alias("deviations"),
        )
        .withColumn("is_alert", (F.abs("deviations") > threshold).eqNullSafe(True))
    )
