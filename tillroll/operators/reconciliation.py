"""Reconciliation of totals across published tables, and the lines that cause discrepancies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from tillroll.functions.measures import total, totals
from tillroll.operators.rfm import CUSTOMER_NAME_KEYS
from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import checkpoint

# Text columns used as a grouping key by at least one published table.
GROUPING_TEXT_COLUMNS = ("customer_id", "segment", "region", "category", "sub_category")


def sales_reconciliation(lines: DataFrame) -> DataFrame:
    """Compute excluded, duplicated and total sales for each published table that reports sales.

    All figures come from a single pass over the lines, without building any of the tables.
    """
    sales = col("sales")
    has_keys = least(*map(isnotnull, CUSTOMER_NAME_KEYS))
    required_columns = {
        "monthly_sales": "order_month",
        "monthly_features": "order_month",
        "category_summary": "category",
        "region_summary": "region",
    }

    def sum_sales_if(condition: Column) -> Column:
        return total(when(condition, sales))

    customer_sales = (
        lines.groupBy(*CUSTOMER_NAME_KEYS)
        .agg(
            *totals("sales"),
            *[
                sum_sales_if(isnull(name)).alias(table)
                for table, name in required_columns.items()
            ],
            F.max("order_date").alias("last_purchase"),
        )
        .groupBy("customer_id")
        .agg(
            *totals("sales", *required_columns),
            sum_sales_if(~has_keys).alias("customer_rfm"),
            sum_sales_if(~has_keys | isnull("last_purchase")).alias(
                "rfm_segment_summary"
            ),
            greatest(count_if(has_keys) - 1, lit(0)).alias("repeats"),
        )
    )
    filtered_tables = [*required_columns, "customer_rfm", "rfm_segment_summary"]
    zero_exclusions = [
        lit(0).alias(table) for table in ("orders_enriched", "dashboard_data")
    ]
    duplicated_sales = when(
        col("table_name") == "dashboard_data", col("repeated")
    ).otherwise(0)
    return (
        customer_sales.withColumn("repeated", sales * col("repeats"))
        .agg(*totals("sales", "repeated", *filtered_tables), *zero_exclusions)
        .unpivot(["sales", "repeated"], None, "table_name", "left_out_sales")
        .select(
            "table_name",
            sales.alias("line_sales"),
            "left_out_sales",
            duplicated_sales.alias("repeated_sales"),
            (sales - col("left_out_sales") + duplicated_sales).alias("table_sales"),
        )
    )


def split_orders(lines: DataFrame) -> DataFrame:
    """Find orders counted more than once because they span several months, regions or customers."""
    flags = {
        "several_months": "order_month",
        "several_regions": "region",
        "several_customers": "customer_id",
    }
    flag_exprs = [
        coalesce(F.min(name) != F.max(name), lit(False)).alias(flag)
        for flag, name in flags.items()
    ]
    return (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), *totals("sales"), *flag_exprs)
        .filter(greatest(*flags))
    )


def spelling_variants(
    lines: DataFrame, columns: Sequence[str] = GROUPING_TEXT_COLUMNS
) -> DataFrame:
    """Find values that are grouped separately but differ only in case from a more frequent one."""
    spellings = checkpoint(
        lines.unpivot("sales", list(columns), "column_name", "spelling")
        .dropna(subset="spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("line_count"), *totals("sales"))
        .withColumn("folded", lower("spelling"))
    )
    most_frequent = min_by("spelling", struct(-col("line_count"), "spelling"))
    canonical_spellings = checkpoint(
        spellings.groupBy("column_name", "folded")
        .agg(most_frequent.alias("usual_spelling"), count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return (
        join_lookup(spellings, canonical_spellings, ["column_name", "folded"])
        .filter(col("spelling") != col("usual_spelling"))
        .select("column_name", "spelling", "usual_spelling", "line_count", "sales")
    )
