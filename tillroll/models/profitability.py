"""Model the effect of discounts on profit, per product and per order line at order time."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    regr_intercept,
    regr_slope,
    signum,
    when,
)

from tillroll.functions.measures import clip, profit_margin, safe_divide, snap_to_zero
from tillroll.models.item_logit import ItemLogit
from tillroll.models.training import (
    Backtest,
    classifier_report,
    fit,
    fit_status,
    predict,
)
from tillroll.plans.staging import checkpoint, aggregate_as_literal

_LINE_COLUMNS = ("row_id", "order_id", "order_date", "product_id", "discount")
# Fallback without training data: predict a loss for free lines and for deep discounts, with the
# discount rule reversed for credit notes.
_HEURISTIC_SQL = """CASE kind WHEN 'free' THEN 1
    ELSE 1 / (1 + exp(IF(kind = 'credit', -3, 3) - depth)) END"""


def discount_margin_regression(lines: DataFrame) -> DataFrame:
    """Regress clipped margin on discount per product (OLS) and derive the break-even discount."""
    discount_varies = F.min("discount") < F.max("discount")
    intercept = col("intercept")
    slope = col("slope")
    return (
        lines.select("product_id", "discount", clip(profit_margin()).alias("margin"))
        .dropna()
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            when(
                discount_varies, snap_to_zero(regr_intercept("margin", "discount"))
            ).alias("intercept"),
            when(discount_varies, snap_to_zero(regr_slope("margin", "discount"))).alias(
                "slope"
            ),
        )
        .withColumn(
            "break_even_discount",
            when((intercept > 0) & (slope < 0), safe_divide(-intercept, slope)),
        )
    )


def backtest_loss_lines(
    lines: DataFrame, held_out_days: int = 365, iterations: int = 200
) -> Backtest:
    """Train a classifier for loss-making order lines and score the latest ``held_out_days``.

    Each product gets its own weight. The report states whether the fit converged within
    ``iterations``.
    """
    dated_lines = checkpoint(
        lines.dropna(subset="order_date").select(
            *_LINE_COLUMNS,
            "sub_category",
            "sales",
            (col("profit") < 0).alias("is_loss")
        )
    )
    is_test = (
        datediff(aggregate_as_literal(dated_lines, F.max("order_date")), "order_date")
        < held_out_days
    )
    train_df = _with_features(dated_lines.filter(~is_test).dropna(subset="is_loss"))
    estimator = ItemLogit(
        "depth",
        ["kind", "sold_range"],
        "sold_product",
        penalty=1e-5,
        iterations=iterations,
    )
    labelled = train_df.withColumn("label", col("is_loss").cast("double"))
    model = fit([estimator], labelled, _HEURISTIC_SQL)
    scores = checkpoint(
        score_loss_lines(model, dated_lines.filter(is_test)).select(
            *_LINE_COLUMNS, "is_loss", "loss_probability"
        )
    )
    baseline = coalesce("discount", lit(0))
    report = classifier_report(scores, "is_loss", "loss_probability", baseline)
    return Backtest(model, scores, report.select("*", fit_status(model)))


def score_loss_lines(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add ``loss_probability``, using only features available at order time."""
    scored = predict(model, _with_features(lines), "loss_probability")
    return scored.select(*lines.columns, "loss_probability")


def _with_features(lines: DataFrame) -> DataFrame:
    """Add the loss model's features.

    A sale makes a loss once its discount exceeds the product's markup; credit notes are the reverse.
    """
    sales = col("sales")
    line_type = when(sales < 0, "credit").when(sales == 0, "free").otherwise("sale")
    sales_sign = coalesce(signum(sales), lit(1.0))
    return lines.withColumns(
        {
            "kind": line_type,
            "depth": sales_sign * coalesce("discount", lit(0)).cast("double") * 10,
            "sold_range": when(line_type == "sale", col("sub_category")),
            "sold_product": when(line_type == "sale", col("product_id").cast("string")),
        }
    )
