"""Incrementally refresh derived tables after changes to a ``LineTable``.

Each table is labelled with the source version it was built from. A refresh starts from that label,
so it is idempotent and safe to restart after an interruption. The first refresh builds the table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from tillroll.functions.measures import totals
from tillroll.jobs.line_table import LineTable
from tillroll.jobs.publish import Analysis
from tillroll.operators import orders, rfm, trends
from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import (
    checkpoint,
    enable_shuffle_cleanup,
    preserve_bucketing,
    stage_bucketed,
)
from tillroll.sinks.tables import Table

_LABEL_PREFIX = "lines-"
_MONTHLY_TOTALS = ("sales", "profit", "orders", "customers")


class _IncrementalRefresh:
    """State for refreshing one table from its last processed source version to the current one."""

    def __init__(self, source: LineTable, table: Table):
        self.source = source
        self.version = source.version
        self.label = f"{_LABEL_PREFIX}{self.version}"
        self.lines = source.read(self.version)
        self.table = table
        self.previous = self.table.latest()

    @property
    def due(self) -> bool:
        return self.previous is None or self.previous.label != self.label

    def movements(self) -> DataFrame | None:
        """Return the lines changed since the last refresh, or None if a full rebuild is required."""
        if self.previous is None:
            return None
        last_processed_version = int(self.previous.label.removeprefix(_LABEL_PREFIX))
        return self.source.movements(last_processed_version, self.version)

    def sync(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` if the table is stale, and return each key's ``before`` and ``after`` rows."""
        if self.due:
            self.table.sync(build(), self.label)
        after_df = self.table.read()
        before_df = (
            self.table.read(self.previous.number)
            if self.previous
            else after_df.limit(0)
        )
        keyed_before_df, keyed_after_df = (
            df.select(*self.table.keys, struct("*").alias(name))
            for name, df in (("before", before_df), ("after", after_df))
        )
        return keyed_before_df.join(keyed_after_df, self.table.keys, "full")


def refresh_monthly_features(source: LineTable, path: str) -> DataFrame:
    """Update the monthly trend table, and return it with each month's ``refresh_status``.

    Only the old and new months of changed lines are re-aggregated. A missing month fails the
    refresh before anything is written.
    """
    refresh = _IncrementalRefresh(source, Table(source.spark, path, ["order_month"]))

    def build() -> DataFrame:
        changes_df = refresh.movements()
        if changes_df is None:
            return trends.monthly_features(refresh.lines)
        affected_months = [
            row[0]
            for row in changes_df.select("order_month").dropna().distinct().collect()
        ]
        is_affected = col("order_month").isin(affected_months)
        unchanged_df = (
            refresh.table.read()
            .filter(~is_affected)
            .select("order_month", *_MONTHLY_TOTALS)
        )
        monthly_df = unchanged_df.unionByName(
            trends.monthly_totals(refresh.lines.filter(is_affected))
        )
        return trends.add_trend_features(trends.check_month_gaps(monthly_df))

    old_totals, new_totals = (
        struct(*[f"{side}.{name}" for name in _MONTHLY_TOTALS])
        for side in ("before", "after")
    )
    status = (
        when(isnull("before"), "new")
        .when(old_totals != new_totals, "restated")
        .otherwise("same")
    )
    comparison_df = refresh.sync(build).dropna(subset="after")
    return comparison_df.select("after.*", status.alias("refresh_status")).orderBy(
        "order_month"
    )


def refresh_customer_rfm(source: LineTable, path: str) -> DataFrame:
    """Update RFM scores by customer id, and return them with each customer's ``refresh_status``.

    Only customers whose lines changed are re-aggregated. All customers are rescored, because the
    latest order date and the quintile boundaries can shift.
    """
    refresh = _IncrementalRefresh(
        source, Table(source.spark, path, rfm.CUSTOMER_ID_KEYS)
    )

    def build() -> DataFrame:
        changes_df = refresh.movements()
        if changes_df is None:
            return rfm.customer_rfm(refresh.lines, rfm.CUSTOMER_ID_KEYS)
        affected_df = checkpoint(
            changes_df.select("customer_id", lit(True).alias("touched")).distinct()
        )
        lines = join_lookup(
            refresh.lines.select(*rfm.LINE_COLUMNS),
            affected_df,
            rfm.CUSTOMER_ID_KEYS,
            "left",
        )
        # Lines with a null customer id are not in the stored totals, but may have the latest order date.
        recomputed_df = rfm.customer_totals(
            lines.filter("touched OR customer_id IS NULL"), rfm.CUSTOMER_ID_KEYS
        )
        unchanged_df = refresh.table.read().join(
            affected_df, "customer_id", "left_anti"
        )
        totals_df = checkpoint(
            unchanged_df.select(*recomputed_df.columns).unionByName(recomputed_df)
        )
        return rfm.score_customers(
            rfm.add_recency(totals_df, rfm.CUSTOMER_ID_KEYS), rfm.CUSTOMER_ID_KEYS
        )

    status = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("before.segment_rfm").eqNullSafe(col("after.segment_rfm")), "stayed")
        .otherwise("moved")
    )
    comparison_df = refresh.sync(build).withColumn(
        "after", col("after").dropFields("customer_id")
    )
    return comparison_df.select(
        "customer_id",
        "after.*",
        col("before.segment_rfm").alias("previous_segment_rfm"),
        status.alias("refresh_status"),
    )


def refresh_order_totals(source: LineTable, path: str) -> DataFrame:
    """Apply the deltas from changed lines to the order totals, and return the updated totals."""
    refresh = _IncrementalRefresh(source, Table(source.spark, path, ["order_id"]))
    if refresh.due:
        changes_df = refresh.movements()
        if changes_df is None:
            totals_df = orders.order_totals(
                refresh.lines, count("*").alias("line_count")
            )
            refresh.table.replace(totals_df, refresh.label)
        else:
            updated_df = _apply_order_total_deltas(refresh.table, changes_df)
            has_lines = col("line_count") > 0
            refresh.table.upsert(
                updated_df.filter(has_lines),
                updated_df.filter(~has_lines),
                refresh.label,
            )
    return refresh.table.read().drop("line_count")


def refresh_dashboard_table(source: LineTable, path: str) -> DataFrame:
    """Rebuild the dashboard extract as a new version, swap it in atomically, and return it.

    A new latest order changes every row's recency, so an incremental update would save nothing.
    """
    refresh = _IncrementalRefresh(
        source, Table(source.spark, path, partition_by=["order_year"])
    )
    if refresh.due:
        with enable_shuffle_cleanup(source.spark):
            # The extract reads the lines several times, so stage them to merge their changes only once.
            extract_df = Analysis(stage_bucketed(refresh.lines)).dashboard()
            with preserve_bucketing(source.spark):
                refresh.table.replace(extract_df, refresh.label)
    return refresh.table.read()


def _apply_order_total_deltas(totals_table: Table, changes_df: DataFrame) -> DataFrame:
    sign = col("sign")

    def apply_sign(column_name: str) -> Column:
        # Multiplying by the sign would reduce the scale of a high-precision decimal.
        return when(sign < 0, -col(column_name)).otherwise(col(column_name))

    deltas_df = checkpoint(
        changes_df.dropna(subset="order_id").select(
            "order_id",
            apply_sign("sales").alias("order_total_sales"),
            apply_sign("profit").alias("order_total_profit"),
            sign.alias("order_line_items"),
            sign.alias("line_count"),
        )
    )
    return checkpoint(
        totals_table.lookup(deltas_df)
        .unionByName(deltas_df)
        .groupBy("order_id")
        .agg(*totals(*deltas_df.columns[1:]))
    )
