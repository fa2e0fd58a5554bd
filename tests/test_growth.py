"""Test growth bridges, ABC classes, alerts and reconciliation against hand-computed results."""

from datetime import date, timedelta

from tests.made_up import cleaned, line
from tests.support import collect_column, rows
from tillroll.operators import growth, reconciliation


def create_numbered_lines(spark, lines):
    return cleaned(spark, [values | {"row_id": n} for n, values in enumerate(lines)])


def test_decomposes_growth_into_product_volume_price_and_residual_effects(spark):
    product_sales = [
        (2020, "kept", 10, 100),
        (2020, "dropped", 1, 30),
        (2021, "kept", 12, 108),
        (2021, "new", 1, 50),
        (2021, "kept", -1, -9),
    ]
    lines = [
        line(order_date=f"3/1/{y}", product_id=p, quantity=n, sales=s)
        for y, p, n, s in product_sales
    ]
    assert rows(growth.sales_growth_bridge(create_numbered_lines(spark, lines))) == [
        (date(2021, 3, 1), "Tech", 130, 50, -30, 20, -12, -9, 149)
    ]


def test_all_customers_churn_in_year_without_orders_and_can_reactivate(spark):
    customer_sales = [
        (2020, "A", 100),
        (2020, "B", 50),
        (2020, "C", 50),
        (2021, "A", 130),
        (2021, "B", 20),
        (2021, "D", 5),
        (2023, "C", 7),
    ]
    lines = [
        line(order_date=f"3/1/{year}", customer_id=customer_id, sales=s)
        for year, customer_id, s in customer_sales
    ]
    assert rows(
        growth.customer_revenue_bridge(create_numbered_lines(spark, lines)).orderBy(
            "order_year"
        )
    ) == [
        (2020, 0, 0, 0, 0, 0, 200, 200, None),
        (2021, 200, -50, -30, 30, 0, 5, 155, 0.75),
        (2022, 155, -155, 0, 0, 0, 0, 0, 0),
        (2023, 0, 0, 0, 0, 7, 0, 7, None),
    ]


def test_abc_class_includes_product_that_reaches_share_threshold(spark):
    amounts = [60, 20, 16, 4, -30]
    lines = [line(product_id=f"P{n}", sales=sales) for n, sales in enumerate(amounts)]
    classes_df = growth.product_abc_classes(
        create_numbered_lines(spark, lines)
    ).orderBy("sales_rank")
    assert collect_column(classes_df, "abc_class") == ["A", "A", "B", "C", "C"]
    assert collect_column(classes_df, "cumulative_share") == [0.6, 0.8, 0.96, 1, 1]


def test_alerts_on_missing_day_but_not_on_regular_closure(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(75)]
    missing_day = days[65]
    trading_days = [day for day in days if day.weekday() != 6 and day != missing_day]
    lines = [
        line(order_date=f"{day:%m/%d/%Y}") for day in trading_days for _ in range(25)
    ]
    daily_df = growth.daily_volume_alerts(create_numbered_lines(spark, lines)).orderBy(
        "order_date"
    )
    assert rows(daily_df, "order_date") == [(day,) for day in days]
    assert rows(daily_df, "usual_lines", "deviations", "is_alert")[55:57] == [
        (None, None, False),
        (25, 0, False),
    ]
    alerts_df = daily_df.filter("is_alert")
    assert rows(alerts_df, "order_date", "usual_lines", "deviations") == [
        (missing_day, 25, -5)
    ]


def test_reconciliation_reflects_excluded_and_duplicated_sales_per_table(spark):
    lines = [
        line(sales=1),
        line(sales=10, customer_name="Anne", region=None),
        line(sales=100, customer_id="B", order_date=None),
        line(sales=1000, customer_id=None),
    ]
    report_df = reconciliation.sales_reconciliation(create_numbered_lines(spark, lines))
    assert dict(rows(report_df, "table_name", "table_sales")) == {
        "monthly_sales": 1011,
        "monthly_features": 1011,
        "category_summary": 1111,
        "region_summary": 1101,
        "customer_rfm": 111,
        "rfm_segment_summary": 11,
        "orders_enriched": 1111,
        "dashboard_data": 1122,
    }
