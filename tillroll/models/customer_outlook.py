"""Customer-level models for repeat-purchase propensity and future spend.

Both models train on point-in-time customer snapshots, labelled with subsequent purchases. The
latest period is held out, so no order line after the cutoff leaks into training features or labels.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    var_pop,
    when,
)

from tillroll.functions.measures import log_scale, total
from tillroll.models.training import (
    Backtest,
    classifier_report,
    fit,
    fit_status,
    predict,
)
from tillroll.operators.cohorts import filter_valid_purchases
from tillroll.operators.rfm import aggregate_customer_periods
from tillroll.plans.staging import checkpoint

YEAR, HALF_YEAR = 365, 180

_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "tenure",
    "past_year_orders",
    "past_year_sales",
    "past_quarter_orders",
)


def build_customer_snapshots(
    lines: DataFrame, days_back: int = 0, horizon: int = YEAR
) -> DataFrame:
    """Snapshot customers ``days_back`` days before the last order, with ``horizon``-day labels."""
    return _PurchaseHistory(lines).snapshots([(days_back, horizon)])


def backtest_repeat_purchase(lines: DataFrame, horizon: int = HALF_YEAR) -> Backtest:
    """Model purchase probability within ``horizon`` days and evaluate on the latest such period."""
    train_df, test_df, assembler = _PurchaseHistory(lines).split(horizon, "log_horizon")
    labelled = _with_features(train_df).withColumn(
        "label", col("bought_again").cast("double")
    )
    estimator = LogisticRegression(regParam=1e-3, family="binomial")
    model = fit([assembler, estimator], labelled, "frequency / (frequency + 1)")
    scores = score_repeat_purchase(model, test_df).select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "bought_again",
        "buy_probability",
    )
    report = classifier_report(
        scores, "bought_again", "buy_probability", -col("recency")
    )
    return Backtest(model, scores, report.select("*", fit_status(model)))


def score_repeat_purchase(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Add ``buy_probability`` to the output of ``build_customer_snapshots``."""
    scored = predict(model, _with_features(snapshots), "buy_probability")
    return scored.select(*snapshots.columns, "buy_probability")


def backtest_spend(lines: DataFrame) -> Backtest:
    """Model next year's spend on a log scale and evaluate on the latest year."""
    train_df, test_df, assembler = _PurchaseHistory(lines).split(YEAR, "shortness")
    labelled = _with_features(train_df).withColumn("label", log_scale("sales_ahead"))
    model = fit(
        [assembler, LinearRegression(regParam=0.01)], labelled, "log_past_year_sales"
    )
    scores = score_spend(model, test_df).select(
        "customer_id",
        "past_year_sales",
        col("sales_ahead").alias("next_year_sales"),
        "predicted_sales",
    )
    actual = log_scale("next_year_sales")
    report = scores.agg(
        avg((log_scale("predicted_sales") - actual) ** 2).alias("squared_log_error"),
        avg((log_scale("past_year_sales") - actual) ** 2).alias(
            "past_year_squared_log_error"
        ),
        var_pop(actual).alias("constant_squared_log_error"),
    )
    return Backtest(model, scores, report.select("*", fit_status(model)))


def score_spend(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Add next year's ``predicted_sales`` to the output of ``build_customer_snapshots``."""
    scored = predict(model, _with_features(snapshots), "log_sales")
    sales = expm1(greatest("log_sales", lit(0.0)))
    return scored.select(*snapshots.columns, sales.alias("predicted_sales"))


class _PurchaseHistory:
    """Daily purchase aggregates for each customer."""

    def __init__(self, lines: DataFrame):
        self._days = checkpoint(
            aggregate_customer_periods(
                filter_valid_purchases(lines), col("order_date"), "day"
            )
        )
        day = unix_date("day")
        first_day, self._last = (
            n or 0 for n in self._days.agg(F.min(day), F.max(day)).first()
        )
        self._span = self._last - first_day

    def split(
        self, horizon: int, horizon_col: str
    ) -> tuple[DataFrame, DataFrame, VectorAssembler]:
        """Return training snapshots, test snapshots at the cutoff, and a feature assembler.

        Training label windows end by the cutoff. ``log_days_on_record`` and ``horizon_col`` are
        used as features only if they vary across those windows.
        """
        windows = _label_windows(self._span - horizon, horizon)
        snapshots = self.snapshots(
            [(horizon + offset, days) for offset, days in [(0, horizon), *windows]]
        )
        is_train = col("days_back") > horizon
        window_features = zip(("log_days_on_record", horizon_col), zip(*windows))
        feature_cols = [f"log_{name}" for name in _FEATURES]
        feature_cols += [
            name for name, values in window_features if len(set(values)) > 1
        ]
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        return snapshots.filter(is_train), snapshots.filter(~is_train), assembler

    def snapshots(self, windows: Sequence[tuple[int, int]]) -> DataFrame:
        """Return one row per ``(days_back, horizon)`` window and customer seen by that date."""
        age = self._last - unix_date("day") - col("days_back")
        is_past = age >= 0
        in_horizon = age.between(-col("horizon"), -1)

        def sum_if(name: str, condition: Column) -> Column:
            return total(when(condition, col(name)))

        pairs = inline(array(*[struct(*map(lit, window)) for window in windows]))
        return checkpoint(
            self._days.select("*", pairs.alias("days_back", "horizon"))
            .groupBy("customer_id", "days_back", "horizon")
            .agg(
                (F.min(when(is_past, age)) + 1).alias("recency"),
                (F.max(age) + 1).alias("tenure"),
                sum_if("new_orders", is_past).alias("frequency"),
                sum_if("sales", is_past).alias("monetary"),
                sum_if("new_orders", is_past & (age < YEAR)).alias("past_year_orders"),
                sum_if("sales", is_past & (age < YEAR)).alias("past_year_sales"),
                sum_if("new_orders", is_past & (age < YEAR // 4)).alias(
                    "past_quarter_orders"
                ),
                F.max(in_horizon).alias("bought_again"),
                sum_if("sales", in_horizon).alias("sales_ahead"),
            )
            .dropna(subset="recency")
            .withColumn("days_on_record", self._span + 1 - col("days_back"))
        )


def _label_windows(history_days: int, horizon: int) -> list[tuple[int, int]]:
    """Return (days before the cutoff, label window length) for each training snapshot.

    A long history uses the same season a year earlier. If the history is too short for that, use
    several snapshot dates and window lengths so the model can learn the effect of window length.
    """
    full_offset = max(horizon, YEAR)
    if history_days >= 2 * full_offset:
        return [(full_offset, horizon)]
    max_offset = min(full_offset, history_days * 3 // 4)
    offsets = {offset for i in range(1, 5) if (offset := max_offset * i // 4) > 0}
    return sorted(
        {
            (offset, min(days, horizon))
            for offset in offsets
            for days in offsets
            if days <= offset
        }
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    log_features = {
        f"log_{name}": log_scale(name)
        for name in (*_FEATURES, "horizon", "days_on_record")
    }
    # Log spend plateaus as the horizon grows, because customers churn.
    return snapshots.withColumns(log_features | {"shortness": col("horizon") ** -0.2})
