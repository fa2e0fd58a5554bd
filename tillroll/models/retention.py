"""Cohort retention curves and the customer lifetime value derived from them.

Both curves are fitted by Poisson maximum likelihood. For a given decay, the optimal scale has a
closed form. The optimal decay makes the curve's mean age match that of returning customers; this
mean decreases with decay, so bisection finds it. The arrays involved have one element per month.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    least,
    lit,
    log,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from tillroll.functions.dates import month_index
from tillroll.functions.measures import (
    array_sum,
    clip,
    safe_divide,
    snap_to_zero,
    total,
)
from tillroll.operators.cohorts import (
    cohort_counts,
    fill_observed_cells,
    filter_valid_purchases,
)
from tillroll.operators.rfm import aggregate_customer_periods
from tillroll.plans.staging import checkpoint, collect_as_literals

# Bisection starts from 0 with a step of 2^23, and halves it until it is below double precision.
_STEP_POWERS = (23, -52)
_MONTHLY_CHURN_RANGE = (1e-4, 1.0)

# Prior strengths (in active months) for shrinkage towards the mean, and the activity half-life.
_ACTIVITY_PRIOR = 0.5
_PROFIT_PRIOR = 3.0
_MEMORY_HALF_LIFE_MONTHS = 9.0


def retention_curve_fit(counts: DataFrame) -> DataFrame:
    """Fit ``retention = first_month_rate * index ** -decay`` for each cohort.

    The fit is null unless customers returned in at least two different months.
    """
    index = col("cohort_index")
    decay = col("decay")
    retained = when(index > 0, col("active_customers"))
    cohort_stats = (
        fill_observed_cells(counts)
        .groupBy("cohort_month", "cohort_size")
        .agg(
            F.max(index).alias("months_observed"),
            (count_if(retained > 0) >= 2).alias("can_be_fitted"),
            F.sum(retained).alias("returners"),
            safe_divide(F.sum(retained * log(index)), F.sum(retained)).alias(
                "mean_log_index"
            ),
        )
    )
    indexes = sequence(lit(1), "months_observed")

    def evaluate_curve(month: Column, decay: Column) -> Column:
        """Evaluate the curve, normalised by its peak over the observed months to avoid overflow."""
        return F.pow(
            safe_divide(month, when(decay < 0, col("months_observed")).otherwise(1)),
            -decay,
        )

    def compute_age_residual(decay: Column) -> Column:
        mean = col("mean_log_index")
        return array_sum(indexes, lambda k: evaluate_curve(k, decay) * (log(k) - mean))

    exposure = col("cohort_size") * array_sum(
        indexes, lambda k: evaluate_curve(k, decay)
    )
    return (
        cohort_stats.withColumn(
            "decay", when(col("can_be_fitted"), _find_root(compute_age_residual))
        )
        .withColumn("peak", safe_divide("returners", exposure))
        .select(
            "cohort_month",
            "cohort_size",
            "months_observed",
            (col("peak") * evaluate_curve(lit(1), decay)).alias("first_month_rate"),
            snap_to_zero(decay).alias("decay"),
            (col("peak") * evaluate_curve(lit(12), decay)).alias("retention_at_12"),
        )
    )


def customer_lifetime_value(
    lines: DataFrame, horizon_months: int = 120, yearly_discount_rate: float = 0.1
) -> DataFrame:
    """Estimate the present value of each customer's expected future profit.

    Cohort retention gives the baseline purchase rate by customer age, and its decay. This is scaled
    by engagement: the recency-weighted ratio of actual to expected repeat months. Each expected
    active month is valued at the customer's historical profit per active month. Both per-customer
    estimates are shrunk towards the population mean when history is sparse.
    """
    customer_months = checkpoint(
        aggregate_customer_periods(
            filter_valid_purchases(lines), col("order_month"), "order_month"
        )
    )
    global_stats = customer_months.agg(
        F.max("last_purchase"), safe_divide(F.sum("profit"), count("*"))
    )
    latest_date, mean_profit = collect_as_literals(global_stats).values()
    rate, churn = _fit_churn_curve(cohort_counts(customer_months), latest_date)
    recency_decay = math.log(2) / _MEMORY_HALF_LIFE_MONTHS
    customers = customer_months.groupBy("customer_id").agg(
        F.min("order_month").alias("cohort_month"),
        (datediff(latest_date, F.max("last_purchase")) + 1).alias("recency"),
        F.sum("new_orders").alias("frequency"),
        F.sum("sales").alias("monetary"),
        safe_divide(
            F.sum("profit") + _PROFIT_PRIOR * mean_profit, count("*") + _PROFIT_PRIOR
        ).alias("profit_per_active_month"),
        F.sum(exp(-recency_decay * month_index(latest_date, "order_month"))).alias(
            "remembered"
        ),
    )

    age = month_index(latest_date, "cohort_month")
    repeats = col("remembered") - exp(-recency_decay * age)
    expected_repeats = (
        rate
        * (exp(-recency_decay * age) - exp(-churn * age))
        / expm1(churn - recency_decay)
    )
    engagement = (repeats + _ACTIVITY_PRIOR) / (expected_repeats + _ACTIVITY_PRIOR)
    active_prob = least(engagement * rate * exp(-churn * age), lit(1.0))
    horizon = lit(horizon_months)
    monthly_discount_rate = math.log1p(yearly_discount_rate) / 12
    discounted_months = active_prob * _decaying_sum(
        churn + monthly_discount_rate, horizon
    )
    return customers.withColumns(
        {
            "expected_active_months": active_prob * _decaying_sum(churn, horizon),
            "lifetime_value": discounted_months * col("profit_per_active_month"),
        }
    ).drop("remembered")


def _fit_churn_curve(counts: DataFrame, latest_date: Column) -> tuple[Column, Column]:
    """Fit ``retention = rate * exp(-churn * index)`` and return ``(rate, churn)``.

    Churn is estimated within each cohort. Pooling cohorts first would underestimate it, because
    only the oldest cohorts, which contain the long-standing customers, reach the high indexes.
    """
    index = col("cohort_index")
    active = col("active_customers")
    cohorts = (
        counts.groupBy(month_index(latest_date, "cohort_month").alias("age"))
        .agg(
            F.max(active).alias("size"),
            total(when(index > 0, active)).alias("returners"),
            F.sum(active * index).alias("summed_index"),
        )
        .filter(col("age") > 0)
        .agg(sort_array(collect_list(struct("*"))).alias("cohorts"))
    )

    def compute_age_residual(churn: Column) -> Column:
        churn = clip(churn, *_MONTHLY_CHURN_RANGE)

        def compute_cohort_residual(cohort: Column) -> Column:
            mean_index = -1 / expm1(-churn) - cohort.age / expm1(churn * cohort.age)
            return cohort.returners * mean_index - cohort.summed_index

        return array_sum("cohorts", compute_cohort_residual)

    churn = col("churn")
    exposure = array_sum(
        "cohorts", lambda cohort: cohort.size * _decaying_sum(churn, cohort.age)
    )
    rate = safe_divide(array_sum("cohorts", lambda cohort: cohort.returners), exposure)
    fitted = cohorts.withColumn(
        "churn", clip(_find_root(compute_age_residual), *_MONTHLY_CHURN_RANGE)
    )
    params = collect_as_literals(
        fitted.select(coalesce(rate, lit(0.0)).alias("rate"), churn)
    )
    return params["rate"], params["churn"]


def _decaying_sum(decay: Column, months: Column) -> Column:
    """Return the sum of ``exp(-decay * k)`` for k from 1 to ``months``."""
    return -expm1(-decay * months) / expm1(decay)


def _find_root(func: Callable[[Column], Column]) -> Column:
    """Find the root of ``func`` by bisection. It must change sign from positive to negative."""
    return aggregate(
        sequence(*map(lit, _STEP_POWERS)),
        lit(0.0),
        lambda estimate, power: estimate + signum(func(estimate)) * F.pow(2.0, power),
    )
