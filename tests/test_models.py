"""Tests for the models, based on holdout accuracy or optimality conditions."""

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, when
from pytest import approx

from tests.made_up import cleaned, line, make_sample_lines
from tests.support import assert_same_rows, run_reference_sql, collect_column, rows
from tillroll.models import (
    clusters,
    customer_outlook,
    profitability,
    projections,
    retention,
)
from tillroll.models.training import FALLBACK_STATUS, SETTLED, UNSETTLED, load_model
from tillroll.operators import rfm
from tillroll.queries import inputs, predictions
from tillroll.schema import money_as_double
from tillroll.sinks.csv import read_csv
from tillroll.sinks.tables import Table

FEATURE_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]


@pytest.fixture(scope="module")
def lines(spark, medium_data):
    return inputs.load_staged_lines(spark, medium_data)


@pytest.fixture(scope="module")
def dated(medium_data):
    return (
        run_reference_sql("clean_orders", medium_data)
        .to_pandas()
        .dropna(subset="order_date")
    )


def local(df):
    return money_as_double(df).toPandas()


def split(pdf, holdout_days):
    cutoff = pdf.order_date.max() - timedelta(holdout_days)
    return cutoff, pdf[pdf.order_date <= cutoff], pdf[pdf.order_date > cutoff]


def auc(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def log_scale(amounts):
    return np.log1p(amounts.clip(lower=0))


def test_repeat_purchase_beats_baselines(spark, lines, dated, output):
    backtest = customer_outlook.backtest_repeat_purchase(lines)
    scores = local(backtest.scores).set_index("customer_id").sort_index()
    cutoff, train, holdout = split(dated.dropna(subset="customer_id"), 180)
    customers = train.groupby("customer_id")
    assert scores.frequency.to_dict() == customers.order_id.nunique().to_dict()
    assert list(scores.recency) == [
        (cutoff - day).days + 1 for day in customers.order_date.max()
    ]
    assert list(scores.monetary) == approx(list(customers.sales.sum()))
    labels = scores.bought_again
    probabilities = scores.buy_probability
    assert list(labels) == list(scores.index.isin(holdout.customer_id))

    model_auc = auc(probabilities, labels)
    baseline_auc = auc(-scores.recency, labels)
    model_mse = ((probabilities - labels) ** 2).mean()
    constant_mse = labels.var(ddof=0)
    assert model_auc > baseline_auc and model_mse < constant_mse
    backtest.save(output)
    report = rows(read_csv(spark, f"{output}/report"))
    assert report == [
        approx((model_auc, baseline_auc, model_mse, constant_mse, SETTLED))
    ]
    snapshots = customer_outlook.build_customer_snapshots(lines, 180, 180)
    rescored = customer_outlook.score_repeat_purchase(
        load_model(spark, output), snapshots
    )
    assert collect_column(rescored.orderBy("customer_id"), "buy_probability") == approx(
        list(probabilities)
    )


def test_spend_forecast_beats_baselines(lines, dated):
    backtest = customer_outlook.backtest_spend(lines)
    scores = local(backtest.scores).set_index("customer_id").sort_index()
    cutoff, train, holdout = split(dated.dropna(subset="customer_id"), 365)
    assert set(scores.index) == set(train.customer_id)
    past_year = train[train.order_date > cutoff - timedelta(365)]
    for actual, period in (
        (scores.past_year_sales, past_year),
        (scores.next_year_sales, holdout),
    ):
        expected = (
            period.groupby("customer_id")
            .sales.sum()
            .reindex(scores.index, fill_value=0)
        )
        assert list(actual) == approx(list(expected))
    target = log_scale(scores.next_year_sales)
    forecasts = (
        log_scale(scores.predicted_sales),
        log_scale(scores.past_year_sales),
        target.mean(),
    )
    errors = [((forecast - target) ** 2).mean() for forecast in forecasts]
    assert errors[0] < min(errors[1:])
    assert rows(backtest.report) == [approx((*errors, SETTLED))]


def test_loss_scores_beat_baselines(lines, dated):
    backtest = profitability.backtest_loss_lines(lines)
    scores = local(backtest.scores)
    assert len(scores) == len(split(dated, 365)[2])
    assert (
        scores.loss_probability.between(0, 1).all()
        and backtest.report.first().fit == SETTLED
    )
    labelled = scores.dropna(subset="is_loss")
    labels = labelled.is_loss.astype(bool)
    probabilities = labelled.loss_probability
    assert auc(probabilities, labels) > auc(labelled.discount.fillna(0), labels)
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize(
    ("backtest", "days", "estimate"),
    [
        (customer_outlook.backtest_repeat_purchase, 180, "buy_probability"),
        (customer_outlook.backtest_spend, 365, "predicted_sales"),
        (profitability.backtest_loss_lines, 365, "loss_probability"),
    ],
)
def test_no_data_leakage_from_holdout_period(lines, dated, backtest, days, estimate):
    is_holdout = col("order_date") > split(dated, days)[0]
    perturbed_df = lines.withColumns(
        {
            "customer_id": when(is_holdout, "newcomer").otherwise(col("customer_id")),
            "profit": when(is_holdout, -col("profit")).otherwise(col("profit")),
        }
    )
    original, perturbed = (
        sorted(collect_column(backtest(df).scores, estimate))
        for df in (lines, perturbed_df)
    )
    assert original == approx(perturbed, abs=1e-4)


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (predictions.repeat_purchase_scores, "buy_probability"),
        (predictions.customer_spend_forecast, "predicted_sales"),
        (predictions.loss_line_scores, "loss_probability"),
        (predictions.sales_forecast, "forecast_sales"),
        (predictions.customer_lifetime_value, "expected_active_months"),
        (predictions.rfm_clusters, "centre_distance"),
    ],
)
def test_estimates_are_finite_and_non_negative_on_edge_cases(
    spark, awkward_data, query, estimate
):
    values = np.array(collect_column(query(spark, awkward_data), estimate), dtype=float)
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()


@pytest.fixture(scope="module")
def many_lines(spark):
    return inputs.load_staged_lines(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )


def filter_recent_months(lines, months):
    start_month = add_months(lines.agg(F.max("order_month")).scalar(), 1 - months)
    return lines.where(col("order_date") >= start_month)


@pytest.mark.parametrize("months", [8, 11, 12, 24])
def test_repeat_purchase_beats_baselines_on_short_histories(many_lines, months):
    history = filter_recent_months(many_lines, months)
    scores = local(customer_outlook.backtest_repeat_purchase(history).scores)
    labels = scores.bought_again
    probabilities = scores.buy_probability
    assert len(scores) >= 1000 and auc(probabilities, labels) > auc(
        -scores.recency, labels
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize("months", [15, 18, 23, 24, 37])
def test_spend_forecast_beats_baselines_on_short_histories(many_lines, months):
    scores = local(
        customer_outlook.backtest_spend(filter_recent_months(many_lines, months)).scores
    )
    target = log_scale(scores.next_year_sales)
    forecasts = (
        log_scale(scores.predicted_sales),
        log_scale(scores.past_year_sales),
        target.mean(),
    )
    errors = [((forecast - target) ** 2).mean() for forecast in forecasts]
    assert len(scores) >= 1000 and errors[0] < min(errors[1:])


def test_fallback_rule_is_reported_and_beats_baselines_without_training_data(
    many_lines,
):
    report = profitability.backtest_loss_lines(
        filter_recent_months(many_lines, 11)
    ).report.first()
    assert report.fit == FALLBACK_STATUS
    assert (
        report.auc > report.baseline_auc
        and report.squared_error < report.constant_squared_error
    )


def test_non_convergence_is_reported_at_iteration_limit(spark, lines, output):
    assert (
        profitability.backtest_loss_lines(lines, iterations=2).report.first().fit
        == UNSETTLED
    )
    clusters.rfm_clusters(
        rfm.customer_metrics(lines, rfm.CUSTOMER_ID_KEYS), iterations=1
    ).save(output)
    assert set(collect_column(read_csv(spark, f"{output}/centres"), "fit")) == {
        UNSETTLED
    }


def test_sales_forecast_beats_seasonal_naive_baseline(spark, lines, dated, output):
    forecast = projections.sales_forecast(lines)
    months = local(forecast.months)
    keys = ["state", "category"]
    series = dated.groupby(keys).size().index
    assert months.groupby(keys).size().to_dict() == dict.fromkeys(series, 12)
    sales = dated.groupby([*keys, "order_month"]).sales.sum().to_dict()
    holdout = months[months.phase == "backtest"]
    actual, last_year = (
        np.array(
            [
                sales.get((s, c, m.replace(m.year - lag)), 0)
                for s, c, m, *_ in holdout.values
            ]
        )
        for lag in (0, 1)
    )
    assert holdout.actual_sales.to_numpy() == approx(actual)
    errors = abs(holdout.forecast_sales - actual).sum(), abs(last_year - actual).sum()
    assert errors[0] < errors[1]
    forecast.save(output)
    assert rows(read_csv(spark, f"{output}/report")) == [approx(errors)]
    assert Table(spark, f"{output}/forecast").read().count() == len(holdout)

    is_holdout = col("order_month") >= holdout.order_month.min()
    masked = projections.sales_forecast(
        lines.withColumn("sales", when(~is_holdout, col("sales")))
    )
    original, masked = (
        f.months.where("phase = 'backtest'").drop("actual_sales")
        for f in (forecast, masked)
    )
    assert_same_rows(rows(original), rows(masked))


def test_sales_outlier_is_not_treated_as_trend_or_seasonality(spark):
    history = [
        line(order_date=f"{month}/1/{year}", sales=100 * month)
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
    ]
    lines = cleaned(spark, [*history, line(order_date="3/9/2022", sales=50_000)])
    future = projections.sales_forecast(lines).months.where("phase = 'future'")
    forecast = collect_column(future.orderBy("order_month"), "forecast_sales")
    assert forecast == approx([100, 200, 300, 400, 500, 600], rel=0.35)


def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark):
    amounts = [0, -5, 10, 10, 900]
    lines = cleaned(
        spark,
        [line(customer_id=str(n), sales=sales) for n, sales in enumerate(amounts)],
    )
    members = clusters.rfm_clusters(
        rfm.customer_metrics(lines, rfm.CUSTOMER_ID_KEYS)
    ).members
    assert rows(members.orderBy("customer_id"), "z_recency", "cluster_id") == [
        (0, 0),
        (0, 0),
        (0, 1),
        (0, 1),
        (0, 2),
    ]


def test_lifetime_value_predicts_holdout_year(lines, dated):
    cutoff, train, holdout = split(dated.dropna(subset="customer_id"), 366)
    train_df = lines.where(col("order_date") <= cutoff)
    clv = local(retention.customer_lifetime_value(train_df, 12, 0.0)).set_index(
        "customer_id"
    )

    def agg_by_customer(pdf):
        metrics = pdf.groupby("customer_id").agg(
            {"order_month": "nunique", "profit": "sum"}
        )
        return metrics.reindex(clv.index, fill_value=0)

    actual = agg_by_customer(holdout)
    last_year = agg_by_customer(split(train, 365)[2])
    assert clv.expected_active_months.sum() == approx(actual.order_month.sum(), rel=0.2)
    forecasts = (
        clv.expected_active_months,
        last_year.order_month,
        actual.order_month.mean(),
    )
    errors = [((forecast - actual.order_month) ** 2).mean() for forecast in forecasts]
    assert errors[0] < min(errors[1:])
    ranks = actual.profit.rank()
    assert clv.lifetime_value.rank().corr(ranks) > agg_by_customer(
        train
    ).profit.rank().corr(ranks)


def test_discounting_lowers_lifetime_value(spark):
    lines = cleaned(spark, make_sample_lines())
    undiscounted, discounted = (
        retention.customer_lifetime_value(lines, 24, rate)
        .where("customer_id = 'B'")
        .first()
        for rate in (0.0, 0.2)
    )
    assert 0 < discounted.lifetime_value < undiscounted.lifetime_value
