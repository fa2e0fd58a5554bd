"""Scoring and labelling customers by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.functions.measures import (
    exact_mean,
    safe_divide,
    round_measures,
    total,
    totals,
)
from tillroll.functions.segments import rfm_segment
from tillroll.plans.ordering import global_rank_with_ties
from tillroll.plans.portions import BoundedPartitioner
from tillroll.plans.scores import ScoreSpec, quantile_scores
from tillroll.plans.staging import checkpoint, aggregate_as_literal

# Customer grouping keys. With the name keys, an id whose name or segment changed counts as
# multiple customers.
CUSTOMER_NAME_KEYS = ("customer_id", "customer_name", "segment")
CUSTOMER_ID_KEYS = ("customer_id",)
# Input columns required for scoring by customer id.
LINE_COLUMNS = ("customer_id", "order_id", "order_date", "sales", "profit")

# Lower recency is better. Most customers share a few frequencies, so those ties have to be split.
RFM_SCORES = (
    ScoreSpec("r_score", "recency", reverse=True),
    ScoreSpec("f_score", "frequency", split_ties=True),
    ScoreSpec("m_score", "monetary"),
)
RFM_MEASURES = tuple(spec.measure for spec in RFM_SCORES)
SCORE_COLUMNS = tuple(spec.name for spec in RFM_SCORES)
TOTAL_COLUMNS = (
    "frequency",
    "monetary",
    "first_purchase",
    "last_purchase",
    "total_profit",
)


def snapshot_date(lines: DataFrame) -> DataFrame:
    """Return one row with the reference date for recency: the day after the latest order."""
    return lines.agg(date_add(F.max("order_date"), 1).alias("snapshot_date"))


def customer_totals(
    lines: DataFrame, keys: Sequence[str] = CUSTOMER_NAME_KEYS
) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` per customer.

    Rows with null keys are kept because they may contain the latest order date.
    """
    return lines.groupBy(*keys).agg(
        count_distinct("order_id").alias("frequency"),
        total("sales").alias("monetary"),
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
        total("profit").alias("total_profit"),
    )


def aggregate_customer_periods(
    lines: DataFrame, period: Column, period_name: str
) -> DataFrame:
    """Aggregate lines by customer id (including null) and day, month or quarter.

    An order is counted only in the first period it appears in, so cumulative sums count distinct
    orders.
    """
    first_period = F.min(period_name).over(
        Window.partitionBy("customer_id", "order_id")
    )
    return (
        lines.dropna(subset="order_date")
        .groupBy("customer_id", "order_id", period.alias(period_name))
        .agg(*totals("sales", "profit"), F.max("order_date").alias("last_purchase"))
        .withColumn(
            "is_new", isnotnull("order_id") & (col(period_name) == first_period)
        )
        .groupBy("customer_id", period_name)
        .agg(
            count_if("is_new").alias("new_orders"),
            *totals("sales", "profit"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def add_recency(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add recency in days as of ``snapshot_date`` to ``customer_totals``, dropping null keys."""
    latest_date = aggregate_as_literal(totals_df, F.max("last_purchase"))
    recency = (datediff(latest_date, "last_purchase") + 1).alias("recency")
    return totals_df.dropna(subset=list(keys)).select(*keys, recency, *TOTAL_COLUMNS)


def customer_metrics(
    lines: DataFrame, keys: Sequence[str] = CUSTOMER_NAME_KEYS, stored: bool = False
) -> DataFrame:
    """Compute recency, order count, spend, first and last purchase and profit per customer.

    The totals are checkpointed to avoid recomputation. Materialised (``stored``) lines are cheap
    to count up front, so they are aggregated with ``BoundedPartitioner``.
    """
    aggregate = partial(customer_totals, keys=keys)
    totals_df = (
        BoundedPartitioner(lines, keys).group(lines, aggregate)
        if stored
        else aggregate(lines)
    )
    return add_recency(checkpoint(totals_df), keys)


def add_rfm_code(scored: DataFrame) -> DataFrame:
    """Add the three scores as a string code, such as ``545``, and their sum."""
    r, f, m = map(col, SCORE_COLUMNS)
    rfm_code = (r * 100 + f * 10 + m).cast("string")
    return scored.withColumns({"rfm_score": rfm_code, "rfm_sum": r + f + m})


def label_segments(scored: DataFrame) -> DataFrame:
    """Add ``segment_rfm`` from the three scores."""
    return scored.withColumn("segment_rfm", rfm_segment(*map(col, SCORE_COLUMNS)))


def score_customers(
    metrics: DataFrame, keys: Sequence[str], periods: Sequence[str] = ()
) -> DataFrame:
    """Add exact quintile scores, their code and the segment label, within each calendar period."""
    return label_segments(
        add_rfm_code(quantile_scores(metrics, RFM_SCORES, keys, periods))
    )


def customer_rfm(
    lines: DataFrame, keys: Sequence[str] = CUSTOMER_NAME_KEYS, stored: bool = False
) -> DataFrame:
    """Compute each customer's RFM metrics, scores and segment.

    Customers with no order date get only F and M scores.
    """
    return score_customers(customer_metrics(lines, keys, stored), keys)


def customer_ranks(
    metrics: DataFrame, keys: Sequence[str] = CUSTOMER_NAME_KEYS
) -> DataFrame:
    """Compute each customer's exact rank on all three measures with a single distributed sort."""

    def build_sort_key(spec: ScoreSpec) -> Column:
        tiebreakers = [when(lit(spec.split_ties), col(key)).alias(key) for key in keys]
        amount = col(spec.measure)
        return when(amount.isNotNull(), struct(amount.alias("amount"), *tiebreakers))

    customer_columns = [*keys, *RFM_MEASURES]
    sort_keys = [
        build_sort_key(spec).alias(f"{spec.measure}_rank") for spec in RFM_SCORES
    ]
    unpivoted = metrics.select(*customer_columns, *sort_keys).unpivot(
        customer_columns, None, "ranking", "key"
    )
    ranked = global_rank_with_ties(
        unpivoted.dropna(subset="key"), col("key"), "rank", keys, by=["ranking"]
    )
    rank_exprs = [
        F.min(when(col("ranking") == name, col("rank"))).alias(name)
        for name in (f"{measure}_rank" for measure in RFM_MEASURES)
    ]
    return ranked.groupBy(*customer_columns).agg(*rank_exprs)


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Aggregate distinct customer ids, revenue, mean recency and mean frequency per segment.

    Results are sorted by revenue, descending.
    """
    summary = rfm.groupBy("segment_rfm").agg(
        count_distinct("customer_id").alias("customers"),
        F.sum("monetary").alias("revenue"),
        exact_mean("recency").alias("avg_recency"),
        exact_mean("frequency").alias("avg_frequency"),
    )
    labelled = round_measures(summary.dropna(subset="segment_rfm"), 2)
    return labelled.orderBy(desc("revenue"), "segment_rfm")


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Count customer rows per segment, with its share of rows and revenue, largest first."""

    def share_of_total(name: str) -> Column:
        return safe_divide(name, F.sum(name).over(Window.partitionBy()))

    return (
        rfm.dropna(subset="segment_rfm")
        .groupBy("segment_rfm")
        .agg(count("*").alias("customer_rows"), F.sum("monetary").alias("revenue"))
        .select(
            "segment_rfm",
            "customer_rows",
            share_of_total("customer_rows").alias("row_share"),
            share_of_total("revenue").alias("revenue_share"),
        )
        .orderBy(desc("customer_rows"), "segment_rfm")
    )
