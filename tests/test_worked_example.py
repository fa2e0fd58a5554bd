"""Tests against hand-calculated results for a small set of order lines."""

from datetime import date

import pytest
from pytest import approx

from tests.made_up import cleaned, create_table_df, line, make_sample_lines
from tests.support import collect_column, rows
from tillroll.jobs.publish import Analysis
from tillroll.operators import cohorts, extract, quality, rfm, summaries, trends
from tillroll.operators.cleaning import clean_orders


@pytest.fixture(scope="module")
def lines(spark):
    return cleaned(spark, make_sample_lines())


def create_lines_with_margins(spark, margins):
    return cleaned(
        spark, [line(row_id=n, sales=1, profit=v) for n, v in enumerate(margins)]
    )


def test_monthly_features(lines):
    monthly_df = trends.monthly_features(lines)
    assert rows(
        monthly_df, "sales", "profit", "orders", "customers", "months_since_start"
    ) == [
        (350, -5, 2, 2, 0),
        (300, 25, 2, 2, 1),
        (80, 8, 1, 1, 2),
        (220, 28, 3, 3, 3),
    ]
    assert collect_column(monthly_df, "sales_3m_rollavg") == approx(
        [350, 325, 730 / 3, 200]
    )


def test_missing_month_is_skipped_in_rolling_average_but_raises_in_features(lines):
    without_march_df = lines.filter("row_id != 6")
    assert collect_column(trends.monthly_sales(without_march_df), "sales_3m_avg") == [
        350,
        325,
        290,
    ]
    with pytest.raises(trends.MissingMonthsError, match="2020-03 to 2020-03"):
        trends.monthly_features(without_march_df)


def test_yoy_growth_uses_signed_base_and_is_null_for_zero_base(spark):
    profits = [-10, 0, *[1] * 10, 5, 5]
    records = [
        line(order_date=f"{n % 12 + 1}/1/{2020 + n // 12}", profit=p)
        for n, p in enumerate(profits)
    ]
    growth = collect_column(
        trends.monthly_features(cleaned(spark, records)), "profit_yoy_growth"
    )
    assert growth == [*[None] * 12, -1.5, None]


def test_category_and_region_summaries(lines):
    assert rows(summaries.category_summary(lines)) == [
        ("Home", 170, -62, 4, -0.3833, -0.3647),
        ("Tech", 780, 118, 5, 0.15, 0.1513),
    ]
    assert rows(summaries.region_summary(lines)) == [
        ("West", 630, -1, 5, 3, -0.16),
        ("East", 320, 57, 3, 2, 17.81),
    ]


def test_profit_matrix_has_column_per_region_spelling(spark):
    records = [
        ("Lamps", "West", 1),
        ("Rugs", "WEST", 5),
        ("Rugs", "", 2),
        ("Lamps", "a.b", 3),
    ]
    lines = cleaned(
        spark, [line(sub_category=s, region=r, profit=p) for s, r, p in records]
    )
    matrix = summaries.profit_matrix(summaries.subcategory_region_profit(lines))
    assert matrix.columns == ["sub_category", "(blank)", "WEST", "West (2)", "a.b"]
    assert matrix.collect() == [("Rugs", 2, 5, 0, 0), ("Lamps", 0, 0, 1, 3)]


def test_customer_rfm_scores(lines):
    rfm_df = rfm.customer_rfm(lines).orderBy("customer_id")
    assert rows(
        rfm_df, "recency", "frequency", "monetary", "rfm_score", "segment_rfm"
    ) == [
        (1, 3, 510, "555", "Champions"),
        (102, 1, 200, "114", "Needs Attention"),
        (29, 2, 120, "343", "Loyal Customers"),
        (61, 1, 80, "222", "Lost"),
        (11, 1, 40, "431", "Needs Attention"),
    ]


def test_cohorts(lines):
    counts = cohorts.cohort_counts(lines)
    assert rows(cohorts.cohort_matrix(counts, "active_customers")) == [
        (date(2020, 1, 1), 2, 1, None, 1),
        (date(2020, 2, 1), 1, None, 1, None),
        (date(2020, 3, 1), 1, None, None, None),
        (date(2020, 4, 1), 1, None, None, None),
    ]
    assert rows(cohorts.retention_summary(counts)) == [(4, 4, 50, 20)]


def test_cohort_matrix_omits_month_index_without_activity(lines):
    counts = cohorts.cohort_counts(lines.filter("row_id != 4"))
    assert cohorts.cohort_matrix(counts, "active_customers").columns[1:] == [
        "m0",
        "m2",
        "m3",
    ]
    assert rows(cohorts.retention_summary(counts)) == [(4, 3, None, 0)]


@pytest.mark.parametrize(
    ("keys", "size"), [(rfm.CUSTOMER_NAME_KEYS, 13), (rfm.CUSTOMER_ID_KEYS, 9)]
)
def test_renamed_customer_duplicates_lines_unless_keyed_by_id(spark, keys, size):
    records = make_sample_lines()
    records[-1]["customer_name"] = "Anne"
    analysis = Analysis(
        clean_orders(create_table_df(spark, records).drop("city")), customer_keys=keys
    )
    assert analysis.dashboard().count() == size
    assert rows(extract.extract_row_count(analysis.lines, analysis.customers())) == [
        (size,)
    ]
    assert analysis.dashboard().columns == [
        c for c in extract.EXTRACT_COLUMNS if c != "city"
    ]


def test_numeric_summary_interpolates_quartiles(spark):
    summary = quality.numeric_summary(
        create_lines_with_margins(spark, [1, 2, 3, 10, None]), ["profit"]
    )
    assert rows(summary) == [("profit", 4, 4, 4.08, 1, 1.75, 2.5, 4.75, 10)]
