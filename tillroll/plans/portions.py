"""Sorts and aggregations that scale partition count with row count to bound per-task memory.

A session's shuffle partition count is fixed, and for sorts and aggregations AQE can only reduce it.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

# Sorting this many full-width order lines uses about 300 MB.
ROWS_PER_TASK = 2**19

_BUCKETS_PER_TASK = 16


def sort_in_bounded_partitions(
    df: DataFrame, order_by: Sequence[Column], about_rows: int | None = None
) -> DataFrame:
    """Sort like ``orderBy``, with at most about ``ROWS_PER_TASK`` rows per partition.

    ``df`` is counted first unless ``about_rows`` is given, which affects only the partition count.
    """
    num_partitions = _estimate_num_partitions(df, about_rows)
    return (
        df.repartitionByRange(num_partitions, *order_by) if num_partitions else df
    ).orderBy(*order_by)


class BoundedPartitioner:
    """Partitions a table by ``keys``, with at most about ``ROWS_PER_TASK`` rows per partition.

    The table's rows are counted, as are its keys if it is large, so materialize it if it is
    expensive to compute. The counts affect only partition balance, never the result.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._tasks = _estimate_num_partitions(df)
        self._crowded = lit(False)
        self.has_crowded_keys = False
        if self._tasks:
            bucket = pmod(xxhash64(*keys), lit(self._tasks * _BUCKETS_PER_TASK))
            skewed_buckets = (
                df.groupBy(bucket)
                .count()
                .filter(col("count") > ROWS_PER_TASK // 2)
                .collect()
            )
            if skewed_buckets:
                self.has_crowded_keys = True
                self._crowded = bucket.isin(
                    sorted(bucket_id for bucket_id, _ in skewed_buckets)
                )

    def group(
        self,
        rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``aggregate`` to ``rows`` from the table. The grouping must include the keys.

        Rows are repartitioned before any are held in memory. Skewed keys, including null, would
        overload a single task, so their rows are partially aggregated map-side before the shuffle.

        ``spread_by`` lists additional grouping columns to partition by. They distribute each key's
        rows across partitions, so that several large keys cannot overload the same one.
        """
        if not self._tasks:
            return aggregate(rows)
        non_skewed_rows = rows.filter(~self._crowded).repartition(
            self._tasks, *self._keys, *spread_by
        )
        return aggregate(non_skewed_rows).union(aggregate(rows.filter(self._crowded)))


def _estimate_num_partitions(
    df: DataFrame, about_rows: int | None = None
) -> int | None:
    """Return a partition count sized for the data and cluster, or None if one task is enough."""
    min_partitions = math.ceil(
        (df.count() if about_rows is None else about_rows) / ROWS_PER_TASK
    )
    return (
        max(min_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )
