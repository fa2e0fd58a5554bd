"""Customer analytics: revenue concentration, activity, retention and win-back targeting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    greatest,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    product,
    struct,
    unix_date,
    when,
    year,
)

from tillroll.functions.dates import month_index, month_number, month_from_number
from tillroll.functions.measures import safe_divide, total, totals
from tillroll.operators.cohorts import customer_months, filter_valid_purchases
from tillroll.plans.ordering import global_rank, running_totals, cumulative_sum
from tillroll.plans.series import fill_series_gaps
from tillroll.plans.staging import checkpoint, aggregate_as_literal, collect_as_literals

LAPSING_SEGMENTS = ("At Risk", "Cant Lose Them")


def revenue_pareto(lines: DataFrame) -> DataFrame:
    """Rank customers by descending spend, with their cumulative share of sales."""
    spend = checkpoint(
        lines.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(total("sales").alias("monetary"))
    )
    customer_count, total_sales = collect_as_literals(
        spend.agg(F.count("*"), F.sum("monetary"))
    ).values()
    running_exprs = {"revenue_rank": lit(1), "cumulative_sales": col("monetary")}
    return (
        running_totals(spend, [desc("monetary"), "customer_id"], running_exprs)
        .withColumn("customer_share", safe_divide("revenue_rank", customer_count))
        .withColumn("revenue_share", safe_divide("cumulative_sales", total_sales))
    )


def winback_targets(
    lines: DataFrame, rfm_by_id: DataFrame, segments: Sequence[str] = LAPSING_SEGMENTS
) -> DataFrame:
    """Rank lapsing customers by spend, with their latest name and region and top sub-category."""

    def argmax(score: Column, name: str) -> Column:
        """Aggregate to a struct holding the top-scoring non-null value, the smallest on ties."""
        candidate = struct((-score).alias("order"), col(name).alias("value"))
        return F.min(when(score.isNotNull() & isnotnull(name), candidate)).alias(name)

    day = unix_date("order_date")
    details = (
        lines.groupBy("customer_id", "sub_category")
        .agg(*totals("sales"), argmax(day, "customer_name"), argmax(day, "region"))
        .groupBy("customer_id")
        .agg(
            F.min("customer_name")["value"].alias("customer_name"),
            F.min("region")["value"].alias("region"),
            argmax(col("sales"), "sub_category"),
        )
    )
    targets = (
        rfm_by_id.filter(col("segment_rfm").isin(*segments))
        .join(details, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "region",
            "segment_rfm",
            "recency",
            "monetary",
            col("sub_category.value").alias("favourite_sub_category"),
        )
    )
    return global_rank(targets, [desc("monetary"), "customer_id"], "target_rank")


def monthly_customer_flows(lines: DataFrame) -> DataFrame:
    """Count each month's new, retained and reactivated customers, and those lapsed since the last."""
    prev_month = lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    gap_months = col("pause")
    flows = (
        customer_months(lines)
        .withColumn("pause", month_index("order_month", prev_month))
        .groupBy(month_number("order_month").alias("month"))
        .agg(
            F.count("*").alias("active_customers"),
            count_if(gap_months.isNull()).alias("new_customers"),
            count_if(gap_months == 1).alias("retained_customers"),
            count_if(gap_months > 1).alias("reactivated_customers"),
        )
    )
    count_cols = flows.columns[1:]
    prev_active = lag("active_customers", 1, 0).over(Window.orderBy("month"))
    return fill_series_gaps(flows, "month", zeros=count_cols).select(
        month_from_number(col("month")).alias("order_month"),
        *count_cols,
        (prev_active - col("retained_customers")).alias("lapsed_customers"),
    )


def trailing_active_customers(
    lines: DataFrame, window_days: Sequence[int] = (1, 30, 90, 365)
) -> DataFrame:
    """Compute the exact daily count of distinct customers in each trailing window.

    Each purchase opens an activity interval that ends when the window expires or at the customer's
    next purchase. A customer's intervals never overlap, so a running sum of start and end events
    gives the distinct count without exploding each purchase into one row per day.
    """
    day = col("day")
    names = [f"active_{days}d" for days in window_days]
    next_purchase_day = lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    intervals = checkpoint(
        filter_valid_purchases(lines)
        .select("customer_id", unix_date("order_date").alias("day"))
        .distinct()
        .withColumn("length", least(next_purchase_day - day, lit(max(window_days))))
        .groupBy("day", "length")
        .count()
    )
    last_day = aggregate_as_literal(intervals, F.max(day))
    count = col("count")
    events = [
        struct(lit(name).alias("window"), event_day.alias("day"), delta.alias("step"))
        for name, days in zip(names, window_days, strict=True)
        for event_day, delta in (
            (day, count),
            (day + least("length", lit(days)), -count),
        )
    ]
    daily_deltas = (
        intervals.select(inline(array(*events)))
        .filter(day <= last_day)
        .groupBy(day)
        .agg(
            *[
                total(when(col("window") == name, col("step"))).alias(name)
                for name in names
            ]
        )
    )
    return fill_series_gaps(daily_deltas, "day", zeros=names).select(
        date_from_unix_date(day).alias("as_of"),
        *[cumulative_sum(name, Window.orderBy(day)).alias(name) for name in names],
    )


def time_to_second_purchase(lines: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to second purchase for each cohort year."""
    date = col("order_date")
    first_date = col("first")
    second_date = col("second")
    purchase_dates = checkpoint(
        filter_valid_purchases(lines)
        .select("customer_id", date)
        .distinct()
        .withColumn("first", F.min(date).over(Window.partitionBy("customer_id")))
        .groupBy("customer_id", first_date)
        .agg(
            F.min(when(date > first_date, date)).alias("second"),
            F.max(date).alias("last"),
        )
        .groupBy(first_date, second_date)
        .agg(F.count("*").alias("customers"), F.max("last").alias("last"))
    )
    end_date = coalesce(
        second_date, aggregate_as_literal(purchase_dates, F.max("last"))
    )
    window = Window.partitionBy("cohort_year")
    survival_rate = 1 - safe_divide("returned", "at_risk")
    return (
        purchase_dates.groupBy(
            year(first_date).alias("cohort_year"),
            datediff(end_date, first_date).alias("wait_days"),
        )
        .agg(
            *totals("customers"),
            total(when(second_date.isNotNull(), col("customers"))).alias("returned"),
        )
        .withColumn(
            "at_risk", cumulative_sum("customers", window.orderBy(desc("wait_days")))
        )
        .filter(col("returned") > 0)
        .select(
            "cohort_year",
            "wait_days",
            "at_risk",
            "returned",
            product(survival_rate)
            .over(window.orderBy("wait_days"))
            .alias("not_yet_returned"),
        )
    )


def customer_dimension_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name and segment, with line count and sales per version.

    Each day uses the customer's most frequent pair of non-null name and segment, the smallest on
    ties. Validity periods cover all of the customer's dated lines without overlap, so joining on id
    and date does not duplicate rows.
    """
    is_complete = isnotnull("customer_name") & isnotnull("segment")
    pair = struct("customer_name", "segment").alias("pair")
    daily = (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date", "customer_name", "segment")
        .agg(F.count("*").alias("line_count"), *totals("sales"))
        .groupBy("customer_id", "order_date")
        .agg(
            F.min(when(is_complete, struct(-col("line_count"), pair)))["pair"].alias(
                "pair"
            ),
            *totals("line_count", "sales"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    prev_pair = last("pair", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        daily.withColumn(
            "starts", isnotnull("pair") & ~col("pair").eqNullSafe(prev_pair)
        )
        .withColumn("version_number", greatest(count_if("starts").over(window), lit(1)))
        .groupBy(
            "customer_id", col("version_number").cast("int").alias("version_number")
        )
        .agg(
            *[F.min(c).alias(c) for c in ("pair", "order_date")],
            *totals("line_count", "sales"),
        )
    )
    return versions.filter(isnotnull("pair")).select(
        "customer_id",
        "version_number",
        "pair.*",
        col("order_date").alias("valid_from"),
        date_sub(lead("order_date").over(window), 1).alias("valid_to"),
        "line_count",
        "sales",
    )
