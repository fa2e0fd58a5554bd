"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
)

from tillroll.plans.joins import join_lookup, salted_join
from tillroll.plans.staging import checkpoint

_MASK_BITS = 63
_PRODUCT = ("product_id", "mask")
_COMPANION = ("companion_id", "companion_mask")


def bought_together(
    lines: DataFrame, top_n: int = 10, large_order_size: int = 100
) -> DataFrame:
    """Return each product's ``top_n`` co-purchased products, with confidence and lift.

    Companions are ranked by the exact number of shared orders, with ties broken by id.

    The self-join is quadratic in order size, so it excludes the largest orders (up to 63 with more
    than ``large_order_size`` products). Each of those is encoded as one bit in a per-product
    bitmask, and a pair's shared large orders are the bits set in both masks.

    Pairs far outnumber lines, so each is counted in one direction only, and only the top-ranked
    pairs are joined to the per-product order counts.
    """
    items = checkpoint(lines.select("order_id", "product_id").dropna().distinct())
    order_sizes = checkpoint(items.groupBy("order_id").count())
    large_orders = order_sizes.filter(col("count") > large_order_size).orderBy(
        desc("count"), "order_id"
    )
    bit = expr("shiftleft(1L, row_number() OVER (ORDER BY order_id) - 1)").alias("bit")
    order_bits = checkpoint(large_orders.limit(_MASK_BITS).select("order_id", bit))
    items_with_bits = items.join(broadcast(order_bits), "order_id", "left")
    products = checkpoint(
        items_with_bits.groupBy("product_id").agg(
            count("*").alias("orders"), coalesce(bit_or("bit"), lit(0)).alias("mask")
        )
    )
    companions = products.toDF("companion_id", "companion_orders", "companion_mask")

    regular = items_with_bits.filter(isnull("bit")).drop("bit")
    masks = products.filter("mask != 0").drop("orders")
    regular = join_lookup(regular, masks, ["product_id"], "left").fillna({"mask": 0})
    regular_pairs = salted_join(
        regular,
        regular.toDF("order_id", *_COMPANION),
        ["order_id"],
        count_keys_in=items,
    )
    bitmask_pairs = _symmetrise_pairs(
        _top_companions_by_bitmask(products, companions, top_n + 1)
    )
    pair_counts = (
        regular_pairs.unionByName(bitmask_pairs, allowMissingColumns=True)
        .filter("product_id < companion_id")
        .groupBy(*_PRODUCT, *_COMPANION)
        .agg(
            expr("count(order_id) + bit_count(mask & companion_mask)").alias(
                "shared_orders"
            )
        )
    )
    symmetric_pairs = _symmetrise_pairs(pair_counts, "shared_orders").drop(
        "mask", "companion_mask"
    )
    top_pairs = checkpoint(_top_companions(symmetric_pairs, "product_id", top_n))
    enriched = join_lookup(top_pairs, products.drop("mask"), ["product_id"])
    enriched = join_lookup(
        enriched,
        companions.drop("companion_mask"),
        ["companion_id"],
        count_keys_in=top_pairs,
    )
    confidence = col("shared_orders") / col("orders")
    return enriched.select(
        "product_id",
        "companion_rank",
        "companion_id",
        "shared_orders",
        confidence.alias("confidence"),
        (confidence * order_sizes.count() / col("companion_orders")).alias("lift"),
    )


def _symmetrise_pairs(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit each pair in both directions by swapping product and companion."""
    names = [*_PRODUCT, *_COMPANION]
    swapped = [*_COMPANION, *_PRODUCT]
    reversed_pair = struct(
        *[col(src).alias(dst) for dst, src in zip(names, swapped, strict=True)]
    )
    return pairs.select(inline(array(struct(*names), reversed_pair)), *passthrough_cols)


def _top_companions_by_bitmask(
    products: DataFrame, companions: DataFrame, top_n: int
) -> DataFrame:
    """Return each product's ``top_n`` companions, counting only bitmask-encoded large orders.

    Any other companion must share a regular order with the product to make the final ranking.
    """
    set_bits = f"explode(filter(sequence(0, {_MASK_BITS - 1}), i -> getbit({{}}, i) = 1)) AS bit"
    candidates = companions.filter("companion_mask != 0").withColumn(
        "shared_orders", lit(0)
    )
    pruned = _top_companions(candidates, "companion_mask", top_n)
    pruned = pruned.selectExpr(
        "companion_id", "companion_mask", set_bits.format("companion_mask")
    )
    masks = (
        products.select("mask").distinct().selectExpr("mask", set_bits.format("mask"))
    )
    is_lowest_shared_bit = "(mask & companion_mask & (shiftleft(1L, bit) - 1)) = 0"
    pair_counts = (
        salted_join(masks, pruned, ["bit"])
        .filter(is_lowest_shared_bit)
        .selectExpr(
            "mask", *_COMPANION, "bit_count(mask & companion_mask) AS shared_orders"
        )
    )
    top_pairs = _top_companions(pair_counts, "mask", top_n).select("mask", *_COMPANION)
    large_order_products = products.filter("mask != 0")
    return salted_join(large_order_products, top_pairs, ["mask"]).select(
        *_PRODUCT, *_COMPANION
    )


def _top_companions(pairs: DataFrame, partition_col: str, top_n: int) -> DataFrame:
    window = Window.partitionBy(partition_col).orderBy(
        desc("shared_orders"), "companion_id"
    )
    ranked = pairs.withColumn("companion_rank", row_number().over(window))
    return ranked.filter(col("companion_rank") <= top_n)
