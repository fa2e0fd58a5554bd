"""Build denormalised order lines from a warehouse with the TPC-H schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from tillroll.operators.cleaning import add_date_columns
from tillroll.plans.joins import join_lookup, salted_join


def star_schema_order_lines(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    part: DataFrame,
) -> DataFrame:
    """Inner join line items to orders and dimensions, returning order lines for any operator.

    The warehouse has no cost data, so a part's retail price is used as its unit cost. Customers
    are joined to orders before line items to keep the largest table out of that shuffle.
    """
    geography_df = nation.join(region, col("n_regionkey") == col("r_regionkey")).select(
        col("n_nationkey").alias("c_nationkey"),
        col("n_name").alias("country"),
        col("r_name").alias("region"),
    )
    customers_df = join_lookup(customer, geography_df, ["c_nationkey"]).select(
        col("c_custkey").alias("customer_id"),
        col("c_name").alias("customer_name"),
        col("c_mktsegment").alias("segment"),
        "country",
        "region",
    )
    order_headers_df = orders.select(
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("customer_id"),
        col("o_orderdate").cast("date").alias("order_date"),
        col("o_orderpriority").alias("ship_mode"),
    )
    products_df = part.select(
        col("p_partkey").alias("product_id"),
        col("p_name").alias("product_name"),
        col("p_type").alias("category"),
        col("p_brand").alias("sub_category"),
        _cast_to_money("p_retailprice").alias("unit_cost"),
    )
    items_df = lineitem.select(
        col("l_orderkey").alias("order_id"),
        col("l_partkey").alias("product_id"),
        col("l_shipdate").cast("date").alias("ship_date"),
        col("l_quantity").try_cast("int").alias("quantity"),
        "l_linenumber",
        "l_suppkey",
        "l_extendedprice",
        "l_discount",
    )
    customer_orders_df = join_lookup(order_headers_df, customers_df, ["customer_id"])
    order_items_df = salted_join(items_df, customer_orders_df, ["order_id"])
    enriched_df = join_lookup(
        order_items_df, products_df, ["product_id"], count_keys_in=items_df
    )

    row_id = concat_ws(
        "-", "order_id", "l_linenumber", "product_id", "l_suppkey", "quantity"
    )
    discount = _cast_to_money("l_discount")
    sales = _cast_to_money("l_extendedprice") * (1 - discount)
    profit = sales - col("quantity") * col("unit_cost")
    return add_date_columns(
        enriched_df.select(
            row_id.alias("row_id"),
            "order_id",
            "order_date",
            "ship_date",
            "ship_mode",
            "customer_id",
            "customer_name",
            "segment",
            "country",
            "region",
            "category",
            "sub_category",
            "product_id",
            "product_name",
            sales.alias("sales"),
            "quantity",
            discount.alias("discount"),
            profit.alias("profit"),
        )
    )


def _cast_to_money(col_name: str) -> Column:
    return col(col_name).try_cast("decimal(18,2)")
