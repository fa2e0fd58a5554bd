"""Precomputed OLAP cube for the dashboard, with subtotals and exact distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count,
    explode,
    getbit,
    grouping_id,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.functions.measures import profit_margin, totals
from tillroll.plans.joins import join_lookup
from tillroll.plans.parallelism import repartition_for_parallelism
from tillroll.plans.staging import checkpoint

DIMENSIONS = ("order_year", "region", "category", "segment_rfm")

_ADDITIVE_MEASURES = ("line_count", "sales", "profit")
_DISTINCT_KEYS = {"orders": "order_id", "customers": "customer_id"}


def dashboard_cube(lines: DataFrame, rfm_by_id: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts for all 16 grouping sets of ``DIMENSIONS``.

    A plain cube would expand each line into 48 rows. Instead, sums roll up from the finest grain,
    and ids with the same set of base cells are counted together, which avoids shuffling each id
    once per grouping set.
    """
    facts = lines.select(*DIMENSIONS[:-1], *_DISTINCT_KEYS.values(), "sales", "profit")
    segments = rfm_by_id.select("customer_id", "segment_rfm")
    enriched = checkpoint(join_lookup(facts, segments, ["customer_id"], "left"))
    grouped = enriched.groupBy(*DIMENSIONS)
    base_cells = grouped.agg(count("*").alias("line_count"), *totals("sales", "profit"))

    cube = base_cells.cube(*DIMENSIONS).agg(
        _grouping_level(), *totals(*_ADDITIVE_MEASURES)
    )
    for name, key in _DISTINCT_KEYS.items():
        counts = _count_distinct_ids(
            enriched.dropna(subset=key), key
        ).withColumnRenamed("ids", name)
        cube = cube.unionByName(counts, allowMissingColumns=True)
    return (
        cube.groupBy("rolled_up", *DIMENSIONS)
        .agg(*totals(*_ADDITIVE_MEASURES, *_DISTINCT_KEYS))
        .withColumn("margin", profit_margin())
    )


def _count_distinct_ids(lines: DataFrame, key: str) -> DataFrame:
    """Count distinct ``key`` values in every cell of the cube.

    Each id's collected set is bounded by the number of base cells, however many lines it has.
    """
    cells = sort_array(collect_set(struct(*DIMENSIONS))).alias("cells")
    counts_by_cell_set = lines.groupBy(key).agg(cells).groupBy("cells").count()
    grouping_ids = sequence(lit(0), lit(2 ** len(DIMENSIONS) - 1))
    return (
        repartition_for_parallelism(counts_by_cell_set, "cells")
        .withColumn("rolled_up", explode(grouping_ids))
        .select(
            "rolled_up",
            "count",
            inline(array_distinct(transform("cells", _roll_up_cell))),
        )
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(F.sum("count").alias("ids"))
    )


def _roll_up_cell(cell: Column) -> Column:
    """Roll up a base cell by nulling the dimensions whose bits are set in the row's grouping id."""
    bits = zip(DIMENSIONS, reversed(range(len(DIMENSIONS))), strict=True)
    is_grouped = {name: getbit("rolled_up", lit(bit)) == 0 for name, bit in bits}
    return struct(
        *[when(is_grouped[name], cell[name]).alias(name) for name in DIMENSIONS]
    )


def _grouping_level() -> Column:
    return grouping_id().cast("int").alias("rolled_up")
