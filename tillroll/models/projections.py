"""Aggregate forecasts of monthly sales and the customer segment mix."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    median,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from tillroll.functions.dates import month_from_number
from tillroll.functions.measures import array_sum, clip, safe_divide, total
from tillroll.functions.segments import SEGMENTS
from tillroll.operators.segment_history import NO_SEGMENT
from tillroll.operators.trends import dense_monthly_sales
from tillroll.plans.staging import checkpoint, aggregate_as_literal
from tillroll.sinks.csv import write_csv
from tillroll.sinks.tables import Table

_SHARE_HALF_LIFE_MONTHS = 18
_GROWTH_RANGE = (0.5, 2.0)


@dataclass(frozen=True)
class Forecast:
    """Monthly backtest and future forecasts for each series, with a backtest error report."""

    months: DataFrame
    report: DataFrame

    def save(self, output: str) -> None:
        """Write the future months as the table ``output/forecast`` and the report as CSV."""
        future = self.months.filter(col("phase") == "future").drop(
            "phase", "actual_sales"
        )
        Table(future.sparkSession, f"{output}/forecast").replace(future)
        write_csv(self.report, f"{output}/report")


def sales_forecast(
    lines: DataFrame, by: Sequence[str] = ("state", "category"), months: int = 6
) -> Forecast:
    """Forecast each series ``months`` ahead and backtest the model on the latest observed months.

    Individual series are too noisy to estimate seasonality, so the forecast is top-down: series are
    pooled by the last column of ``by``, and each pool's forecast is split by share of recent sales.
    """
    if not 1 <= months <= 12:
        raise ValueError("A forecast reaches 1 to 12 months ahead")
    pool_key = by[-1]
    sales = checkpoint(dense_monthly_sales(lines, by))
    last_month = aggregate_as_literal(sales, F.max("month"))
    origins = explode(array(last_month - months, last_month))
    steps = explode(sequence(lit(1), lit(months)))

    history = (
        sales.withColumn("origin", origins)
        .withColumn("age", col("origin") - col("month"))
        .filter(col("age") >= 0)
        .withColumn("sales", greatest(col("sales").cast("double"), lit(0.0)))
        .withColumn(
            "recent", col("sales") * F.pow(0.5, col("age") / _SHARE_HALF_LIFE_MONTHS)
        )
    )
    year_window = Window.partitionBy(pool_key, "origin", floor(col("age") / 12))
    pool_factors = (
        history.groupBy(pool_key, "origin", "age")
        .agg(F.sum("sales").alias("sales"), F.sum("recent").alias("recent"))
        .withColumn("level", _trimmed_monthly_mean(year_window))
        .withColumn("step", steps)
        .groupBy(pool_key, "origin", "step")
        .agg(safe_divide(_pool_forecast(), F.sum("recent")).alias("factor"))
    )
    recent_sales = history.groupBy(*by, "origin").agg(F.sum("recent").alias("recent"))
    seasonal_naive = sales.select(
        *by, (col("month") + 12).alias("month"), col("sales").alias("naive")
    )
    is_observed = col("month") <= last_month
    forecasts = checkpoint(
        sales.filter(col("month") == last_month)
        .select(*by, origins.alias("origin"))
        .withColumn("step", steps)
        .withColumn("month", col("origin") + col("step"))
        .join(pool_factors, [pool_key, "origin", "step"], "left")
        .join(recent_sales, [*by, "origin"], "left")
        .join(sales, [*by, "month"], "left")
        .join(seasonal_naive, [*by, "month"], "left")
        .select(
            *by,
            month_from_number(col("month")).alias("order_month"),
            when(is_observed, "backtest").otherwise("future").alias("phase"),
            when(is_observed, coalesce("sales", lit(0))).alias("actual_sales"),
            coalesce(col("recent") * col("factor"), lit(0.0)).alias("forecast_sales"),
            coalesce("naive", lit(0)).alias("naive"),
        )
    )
    report = forecasts.agg(
        total(F.abs(col("forecast_sales") - col("actual_sales"))).alias(
            "absolute_error"
        ),
        total(F.abs(col("naive") - col("actual_sales"))).alias(
            "last_year_absolute_error"
        ),
    )
    return Forecast(forecasts.drop("naive"), report)


def segment_mix_projection(migration: DataFrame, quarters: int = 12) -> DataFrame:
    """Project quarterly segment counts for current customers from historical transition rates.

    The transitions from ``rfm_segment_migration`` define a Markov chain over the nine segments.
    """
    is_latest = col("quarter_end") == F.max("quarter_end").over(Window.partitionBy())
    source_total = F.sum("moved").over(Window.partitionBy("from_segment"))
    transitions = (
        migration.withColumn("today", when(is_latest, col("customers")))
        .groupBy("from_segment", "to_segment")
        .agg(F.sum("customers").alias("moved"), total("today").alias("today"))
        .withColumn("chance", safe_divide("moved", source_total))
        .agg(sort_array(collect_list(struct("*"))).alias("moves"))
    )

    def get_transitions_to(segment: Column) -> Column:
        return F.filter("moves", lambda t: t.to_segment == segment)

    def project_next_quarter(mix: Column) -> Column:
        def project_count(segment: Column, current_count: Column) -> Column:
            incoming = F.filter(
                get_transitions_to(segment), lambda t: t.from_segment != NO_SEGMENT
            )
            inflow = array_sum(incoming, lambda t: mix[t.from_segment] * t.chance)
            has_no_outgoing = ~array_contains("moves.from_segment", segment)
            return inflow + when(has_no_outgoing, current_count).otherwise(0.0)

        return transform_values(mix, project_count)

    segments = lit(list(SEGMENTS))
    initial_counts = transform(
        segments,
        lambda segment: array_sum(get_transitions_to(segment), lambda t: t.today),
    )
    mixes = aggregate(
        array_repeat(lit(0), quarters),
        array(map_from_arrays(segments, initial_counts)),
        lambda acc, _: array_append(acc, project_next_quarter(element_at(acc, -1))),
    )
    return transitions.select(posexplode(mixes).alias("quarters_ahead", "mix")).select(
        "quarters_ahead", explode("mix").alias("segment_rfm", "expected_customers")
    )


def _trimmed_monthly_mean(year_window: WindowSpec) -> Column:
    """Average a full year's monthly sales, dropping the min and max to resist one-off spikes."""
    trimmed_sum = (
        F.sum("sales").over(year_window)
        - F.max("sales").over(year_window)
        - F.min("sales").over(year_window)
    )
    return when(count("*").over(year_window) == 12, trimmed_sum / 10)


def _pool_forecast() -> Column:
    """Build the aggregate that forecasts a pool's sales ``step`` months after the origin.

    Multiplies last year's level by year-over-year growth and a seasonal index (the calendar month's
    median ratio to its year's level). Short or sparse histories fall back to the 12-month mean.
    """
    age = col("age")
    sales = col("sales")
    level = col("level")
    latest_level, previous_level = (
        F.max(when(age == months, level)) for months in (0, 12)
    )
    growth = coalesce(
        clip(safe_divide(latest_level, previous_level), *_GROWTH_RANGE), lit(1.0)
    )
    seasonal_index = median(
        when((age + col("step")) % 12 == 0, safe_divide(sales, level))
    )
    return coalesce(latest_level * growth * seasonal_index, avg(when(age < 12, sales)))
