"""Sales and profit by category, geography, discount and ship mode.

Lines with a null in a grouping column are excluded; empty strings are treated as regular values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    get,
    isnull,
    lit,
    percentile,
    row_number,
    size,
    when,
)

from tillroll.functions.measures import (
    exact_mean,
    profit_margin,
    safe_divide,
    round_measures,
    totals,
)
from tillroll.plans.joins import join_lookup
from tillroll.plans.matrix import all_cells, to_matrix
from tillroll.plans.ordering import global_rank, global_rank_with_ties
from tillroll.plans.staging import checkpoint

GEOGRAPHY_LEVELS = ("country", "region", "state", "city")


def category_summary(lines: DataFrame) -> DataFrame:
    """Aggregate totals, order count, mean line margin and overall margin per category."""
    summary = (
        lines.dropna(subset="category")
        .groupBy("category")
        .agg(
            *totals("sales", "profit"),
            count_distinct("order_id").alias("orders"),
            avg(profit_margin()).alias("avg_margin"),
        )
        .withColumn("margin_pct", profit_margin())
    )
    return round_measures(summary, 4).orderBy("category")


def region_summary(lines: DataFrame) -> DataFrame:
    """Aggregate totals, orders, customers and margin percentage per region, highest sales first."""
    summary = (
        lines.dropna(subset="region")
        .groupBy("region")
        .agg(
            *totals("sales", "profit"),
            count_distinct("order_id").alias("orders"),
            count_distinct("customer_id").alias("customers"),
        )
        .withColumn("margin_pct", profit_margin() * 100)
    )
    return round_measures(summary, 2).orderBy(desc("sales"), "region")


def subcategory_region_profit(lines: DataFrame) -> DataFrame:
    """Compute profit for every sub-category and region pair, filling missing pairs with 0."""
    cells = checkpoint(
        lines.dropna(subset=["sub_category", "region"])
        .groupBy("sub_category", "region")
        .agg(*totals("profit"))
    )
    row_totals = cells.groupBy("sub_category").agg(
        F.sum("profit").alias("sub_category_total")
    )
    ranked = global_rank(
        row_totals, [desc("sub_category_total"), "sub_category"], "row_position"
    )
    return all_cells(ranked, cells, "sub_category", "region").select(
        "sub_category",
        "region",
        coalesce("profit", lit(0)).alias("profit"),
        "sub_category_total",
        col("row_position").cast("int"),
    )


def profit_matrix(cells: DataFrame) -> DataFrame:
    """Pivot ``subcategory_region_profit`` to one column per region, most profitable row first."""
    matrix = to_matrix(cells, ["row_position", "sub_category"], "region", "profit")
    return matrix.drop("row_position")


def geography_rollup(lines: DataFrame) -> DataFrame:
    """Roll up from city to country, with each location's sales share and rank within its parent."""
    path = col("path")
    path_prefixes = array(
        *[array(*GEOGRAPHY_LEVELS[: n + 1]) for n in range(len(GEOGRAPHY_LEVELS))]
    )
    locations = checkpoint(
        lines.groupBy(*GEOGRAPHY_LEVELS, "customer_id")
        .agg(*totals("sales", "profit"))
        .withColumn("path", explode(path_prefixes))
        .filter(~exists(path, isnull))
        .groupBy(path)
        .agg(
            *totals("sales", "profit"), count_distinct("customer_id").alias("customers")
        )
        .withColumn("parent", F.slice(path, 1, size(path) - 1))
    )
    parents = locations.filter(size(path) < len(GEOGRAPHY_LEVELS)).select(
        path.alias("parent"), col("sales").alias("parent_sales")
    )
    ranked = global_rank_with_ties(
        locations, -col("sales"), "sales_rank", identity=["path"], by=["parent"]
    )
    return join_lookup(ranked, parents, ["parent"], "left").select(
        size(path).alias("depth"),
        *[get(path, level).alias(name) for level, name in enumerate(GEOGRAPHY_LEVELS)],
        "sales",
        "profit",
        "customers",
        (profit_margin() * 100).alias("margin_pct"),
        safe_divide("sales", "parent_sales").alias("parent_share"),
        col("sales_rank").cast("int"),
    )


def largest_losses(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top loss-making products per region and year, with their share of its losses.

    Spark limits each task to ``top_n`` rows per group before the window's shuffle.
    """
    group_keys = ["region", "order_year"]
    product_keys = [*group_keys, "sub_category", "product_id"]
    losses = checkpoint(
        lines.dropna(subset=product_keys)
        .groupBy(*product_keys)
        .agg(*totals("sales", "profit"), exact_mean("discount").alias("avg_discount"))
        .filter(col("profit") < 0)
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        "profit", "product_id", "sub_category"
    )
    return (
        losses.withColumn("loss_rank", row_number().over(rank_window))
        .filter(col("loss_rank") <= top_n)
        .join(
            losses.groupBy(*group_keys).agg(F.sum("profit").alias("all_losses")),
            group_keys,
        )
        .select(
            *group_keys,
            "loss_rank",
            "sub_category",
            "product_id",
            "sales",
            "profit",
            safe_divide("profit", "all_losses").alias("loss_share"),
            "avg_discount",
        )
    )


def discount_margin_impact(lines: DataFrame) -> DataFrame:
    """Compute margin and the share of loss-making lines per sub-category and discount.

    Each row includes the sub-category's full-price margin for comparison.
    """
    basis_points = F.round(coalesce("discount", lit(0)) * 10_000).cast("long")
    subcategory_window = Window.partitionBy("sub_category")
    full_price_margin = when(col("discount_bp") == 0, profit_margin())
    return (
        lines.dropna(subset="sub_category")
        .groupBy("sub_category", basis_points.alias("discount_bp"))
        .agg(
            F.count("*").alias("line_count"),
            *totals("sales", "profit"),
            count_if(col("profit") < 0).alias("losses"),
        )
        .select(
            "sub_category",
            "discount_bp",
            "line_count",
            "sales",
            "profit",
            profit_margin().alias("margin"),
            safe_divide("losses", "line_count").alias("loss_share"),
            F.max(full_price_margin)
            .over(subcategory_window)
            .alias("undiscounted_margin"),
        )
    )


def shipping_delay_profile(lines: DataFrame) -> DataFrame:
    """Compute mean, median, p95 and maximum days to shipment by month, region and ship mode.

    Delays are whole days and are pre-aggregated into counts, so the per-group state of
    ``percentile`` is bounded by the date range.
    """
    group_keys = ["order_month", "region", "ship_mode"]
    days, count = col("ship_days"), col("count")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        lines.dropna(subset=group_keys)
        .groupBy(*group_keys, days)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("line_count"),
            count_lines_if(days.isNull()).alias("unknown_lines"),
            count_lines_if(days < 0).alias("negative_lines"),
            safe_divide(F.sum(days * count), count_lines_if(days.isNotNull())).alias(
                "mean_days"
            ),
            percentile(days, 0.5, count).alias("median_days"),
            percentile(days, 0.95, count).alias("p95_days"),
            F.max(days).alias("max_days"),
        )
    )
