"""Exact equal-frequency scores, such as quintiles, without sorting a group in one task."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from tillroll.plans.ordering import global_rank
from tillroll.plans.staging import checkpoint, collect_as_literals


@dataclass(frozen=True)
class ScoreSpec:
    """Scoring options for one measure. Equal values share a score unless ``split_ties`` is set."""

    name: str
    measure: str
    reverse: bool = False
    split_ties: bool = False

    def sort_key(self, id_columns: Sequence[str]) -> Column:
        """Return the sort key: the measure, with ``id_columns`` as tiebreakers if ties are split."""
        return (
            struct(self.measure, *id_columns) if self.split_ties else col(self.measure)
        )

    def from_edges(self, value: Column, edges: Sequence[Column]) -> Column:
        """Return 1 plus the number of bin edges below ``value``, or at or above it if reversed."""
        num_edges_below = sum((value > edge).cast("int") for edge in edges)
        score = (
            len(edges) + 1 - num_edges_below if self.reverse else 1 + num_edges_below
        )
        return when(isnotnull(self.measure), score).alias(self.name)


def quantile_scores(
    df: DataFrame,
    specs: Sequence[ScoreSpec],
    id_columns: Sequence[str],
    period_columns: Sequence[str] = (),
    num_buckets: int = 5,
) -> DataFrame:
    """Add scores from 1 to ``num_buckets`` within each calendar period; null measures score null.

    Among n values, the one at rank r scores ``max(1, ceil(num_buckets * (r - 1) / (n - 1)))``. This
    exceeds k exactly when the value exceeds the one at rank ``k * (n - 1) // num_buckets + 1``. A
    single sort of all measures therefore yields a few bin edges, and ``df`` is read a second time
    and scored against them without a shuffle. ``id_columns`` must uniquely identify its rows.
    """
    edges = _compute_quantile_edges(df, specs, id_columns, period_columns, num_buckets)
    if period_columns:
        with_edges = df.join(broadcast(checkpoint(edges)), list(period_columns), "left")
    else:
        with_edges = df.withColumns(collect_as_literals(edges))

    def build_score_column(spec: ScoreSpec) -> Column:
        edge_columns = [col(f"_{spec.name}_{k}") for k in range(1, num_buckets)]
        return spec.from_edges(spec.sort_key(id_columns), edge_columns)

    return with_edges.select(*df.columns, *map(build_score_column, specs))


def _compute_quantile_edges(
    df: DataFrame,
    specs: Sequence[ScoreSpec],
    id_columns: Sequence[str],
    period_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Return one row per period, with each score's sort key at edge k as ``_<score>_<k>``."""
    measures = list(dict.fromkeys(spec.measure for spec in specs))
    # Emit each row once per measure and null out the other measures, so each keeps its data type.
    masked_measures = {
        name: when(col("_measure") == i, col(name)) for i, name in enumerate(measures)
    }
    stacked = (
        df.select(*period_columns, *id_columns, *measures)
        .withColumn("_measure", explode(sequence(lit(0), lit(len(measures) - 1))))
        .withColumns(masked_measures)
        .dropna("all", subset=measures)
    )
    ranked = global_rank(
        stacked, [*measures, *id_columns], "_rank", [*period_columns, "_measure"], "_n"
    )
    edge_conditions = {
        k: expr(f"_rank = {k} * (_n - 1) div {num_buckets} + 1")
        for k in range(1, num_buckets)
    }
    sort_keys = {
        spec.name: when(isnotnull(spec.measure), spec.sort_key(id_columns))
        for spec in specs
    }
    edge_columns = [
        F.min(when(is_edge, key)).alias(f"_{name}_{k}")
        for name, key in sort_keys.items()
        for k, is_edge in edge_conditions.items()
    ]
    return (
        ranked.filter(reduce(operator.or_, edge_conditions.values()))
        .groupBy(*period_columns)
        .agg(*edge_columns)
    )
