"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillroll.functions.dates import month_label
from tillroll.functions.measures import profit_margin
from tillroll.operators.rfm import RFM_MEASURES, RFM_SCORES, label_segments
from tillroll.plans.quantiles import QUARTILES
from tillroll.plans.scores import ScoreSpec
from tillroll.plans.staging import collect_as_literals
from tillroll.schema import MEASURES

KEY_COLUMNS = ("customer_id", "product_id", "postal_code")

_DISTINCT_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
}
# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Tracking this many frequent items limits each count's error to 0.05% of the total row count.
_MAX_ITEMS_TRACKED = 6_000


def distinct_sketches(lines: DataFrame) -> DataFrame:
    """Compute line counts and customer, order and product HLL sketches per month and region."""

    def build_sketch(key: str) -> Column:
        # Hash first, because the sketch would ignore empty strings.
        return hll_sketch_agg(when(isnotnull(key), xxhash64(key)), _HLL_BITS)

    return (
        lines.dropna(subset=["order_month", "region"])
        .groupBy("order_month", "region")
        .agg(
            count("*").alias("line_count"),
            *[build_sketch(key).alias(name) for name, key in _DISTINCT_KEYS.items()],
        )
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Merge sketches into monthly, yearly and all-time estimates, per region and overall."""
    month = month_label(col("order_month"))
    periods = explode(array(month, substring(month, 1, 4), lit("all")))
    return (
        _explode_scopes(sketches.withColumn("period_label", periods), "region")
        .groupBy("scope", "region", "period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_KEYS
            ],
        )
    )


def approx_quartiles(lines: DataFrame) -> DataFrame:
    """Estimate quartiles of the four measures and margin, overall and per category, in one pass."""
    measures = [col(name).cast("double") for name in MEASURES]
    unpivoted = (
        lines.select("category", *measures, profit_margin().alias("margin"))
        .unpivot("category", None, "measure", "value")
        .dropna(subset="value")
    )
    quartiles = percentile_approx("value", list(QUARTILES.values()), _RANK_ACCURACY)
    return (
        _explode_scopes(unpivoted, "category")
        .groupBy("scope", "category", "measure")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("value").alias("max_value"),
        )
    )


def approx_rfm_scores(metrics_by_id: DataFrame) -> DataFrame:
    """Assign scores and segments from approximate quintile edges, without shuffling customers."""

    def build_score_input(spec: ScoreSpec) -> Column:
        # Deterministic per-id jitter in [0, 1) breaks ties without reordering unequal counts.
        jitter = pmod(xxhash64("customer_id", lit(spec.name)), lit(2**24)) / 2**24
        return col(spec.measure).cast("double") + (jitter if spec.split_ties else 0)

    probabilities = [0.2, 0.4, 0.6, 0.8]
    edges = collect_as_literals(
        metrics_by_id.agg(
            *[
                percentile_approx(
                    build_score_input(spec), probabilities, _RANK_ACCURACY
                ).alias(spec.name)
                for spec in RFM_SCORES
            ]
        )
    )
    scores = [
        spec.from_edges(
            build_score_input(spec),
            [edges[spec.name][k] for k in range(len(probabilities))],
        )
        for spec in RFM_SCORES
    ]
    return label_segments(metrics_by_id.select("customer_id", *RFM_MEASURES, *scores))


def approx_heavy_keys(
    lines: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.0045
) -> DataFrame:
    """Find heavy hitters and their estimated counts.

    A value qualifies if its estimate is at least ``min_share`` of the column's non-null rows.
    """
    k = lit(int(1 / min_share) * 2)
    top_k = call_function("approx_top_k", col("key"), k, lit(_MAX_ITEMS_TRACKED))
    return (
        lines.unpivot([], list(columns), "key_column", "key")
        .dropna()
        .groupBy("key_column")
        .agg(top_k.alias("frequent"), count("*").alias("total_lines"))
        .select(
            "key_column",
            inline("frequent").alias("key_value", "estimated_lines"),
            "total_lines",
        )
        .filter(col("estimated_lines") >= min_share * col("total_lines"))
    )


def _explode_scopes(df: DataFrame, column: str) -> DataFrame:
    """Emit each row under scope ``all``, and again under its ``column`` value if non-null."""
    scoped = df.withColumn("scope", explode(lit(["all", column])))
    member = when(col("scope") == "all", "all").otherwise(col(column))
    return scoped.withColumn(column, member).dropna(subset=column)
