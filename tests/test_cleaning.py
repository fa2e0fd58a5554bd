"""Tests for order cleaning and column functions. All invalid values are synthetic."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from tests.made_up import cleaned, create_table_df, line
from tests.support import collect_column, rows
from tillroll.functions import dates, measures, segments, text
from tillroll.operators.cleaning import clean_narrow, clean_orders, sort_by_order_date
from tillroll.schema import MissingColumnsError


def apply(spark, column_fn, values, data_type="string"):
    df = spark.range(1).select(
        explode(lit(values).cast(f"array<{data_type}>")).alias("value")
    )
    return collect_column(df.select(column_fn(col("value")).alias("result")), "result")


def test_parses_month_day_year_dates(spark):
    date_strings = ["1/3/2014", "01/03/2014", "2/29/2024", "10/10/1582", "12/31/9999"]
    expected = [
        (2014, 1, 3),
        (2014, 1, 3),
        (2024, 2, 29),
        (1582, 10, 10),
        (9999, 12, 31),
    ]
    assert apply(spark, dates.parse_date, date_strings) == [
        date(*parts) for parts in expected
    ]


def test_invalid_dates_parse_to_null(spark):
    date_strings = [
        "2/30/2014",
        "2/29/2023",
        "13/1/2014",
        "0/1/2014",
        "1/1/0000",
        "1/3/14",
        "001/3/2014",
        "2014-01-03",
        " 1/3/2014",
        "1/3/2014 ",
        "1/3/2014\n",
        "1/3/2014 0:00",
        "١/٣/٢٠١٤",
        "",
        None,
    ]
    assert apply(spark, dates.parse_date, date_strings) == [None] * len(date_strings)


def test_strip_whitespace_matches_python_strip(spark):
    pad_chars = [*text.WHITESPACE, "à", "​", "\x00", "᠎", ""]
    texts = [
        variant
        for pad in pad_chars
        for variant in (f"{pad}a b{pad}", f"{pad}é", f"é {pad}", pad * 2)
    ]
    trimmed = apply(spark, lambda _: text.strip_whitespace("value"), texts)
    assert trimmed == [value.strip() for value in texts]


def test_rounding_scales_in_floating_point_and_rounds_half_to_even(spark):
    values = [0.125, 0.375, 1.015, 0.575, None]
    rounded = apply(
        spark, lambda value: measures.round_half_even(value, 2), values, "double"
    )
    assert rounded == [0.12, 0.38, 1.01, 0.57, None]


def test_clip_preserves_null_and_discount_flag_maps_null_to_false(spark):
    assert apply(spark, measures.clip, [-3.0, 0.5, 2.0, None], "double") == [
        -1,
        0.5,
        1,
        None,
    ]
    assert apply(spark, measures.discount_flag, [0.0, 0.1, None], "double") == [
        False,
        True,
        False,
    ]


def test_rfm_segment_uses_first_matching_rule(spark):
    scores_df = spark.createDataFrame(
        [*product(range(1, 6), repeat=3), (None, 5, 5)], "r int, f int, m int"
    )
    labelled_df = scores_df.select(
        segments.rfm_segment(scores_df.r, scores_df.f, scores_df.m).alias("label")
    )
    assert dict(rows(labelled_df.groupBy("label").count())) == {
        "Champions": 8,
        "Loyal Customers": 22,
        "New Customers": 20,
        "Potential Loyalists": 9,
        "At Risk": 20,
        "Cant Lose Them": 12,
        "Lost": 8,
        "Promising": 4,
        "Needs Attention": 22,
        None: 1,
    }


def test_deduplicates_lines_that_differ_only_in_formatting(spark):
    duplicate_lines = [
        line(city=None),
        line(city=None, category="\tTech\xa0", order_date="01/05/2020"),
    ]
    distinct_lines = [
        line(city=""),
        line(city=None, category="TECH"),
        line(city=None, sales=1),
    ]
    assert cleaned(spark, duplicate_lines * 2 + distinct_lines).count() == 4


def test_fingerprint_distinguishes_text_shifted_between_columns(spark):
    locations = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("ÿ", "a"),
    ]
    lines = [line(state=state, city=city) for state, city in locations]
    raw_df = create_table_df(spark, [*lines, *lines, line(state="\ta", city=" ")])
    assert (
        clean_narrow(raw_df).count() == clean_orders(raw_df).count() == len(locations)
    )


def test_typed_and_raw_inputs_are_cleaned_identically(spark):
    raw_df = create_table_df(spark, [line(postal_code="21040", profit=None)])
    typed_df = raw_df.withColumns(
        {
            "order_date": expr("DATE '2020-01-05'"),
            "ship_date": expr("TIMESTAMP_NTZ '2020-01-09 23:30:00'"),
            "postal_code": lit(21040),
            "sales": lit(100.0),
            "profit": lit(float("nan")),
        }
    )
    for clean_fn in (clean_orders, clean_narrow):
        assert clean_fn(typed_df).collect() == clean_fn(raw_df).collect()


def test_reports_missing_required_columns_and_skips_optional_ones(spark):
    raw_df = create_table_df(spark, [line()]).withColumn("clerk", lit("x"))
    with pytest.raises(MissingColumnsError, match="region, profit"):
        clean_orders(raw_df.drop("profit", "region", "city"))
    assert len(clean_orders(raw_df.drop("city")).columns) == 24


def test_sorts_by_order_date_then_row_id_with_nulls_last(spark):
    lines = [
        line(row_id=1, order_date=None),
        line(row_id=3),
        line(row_id=2),
        line(row_id=None),
    ]
    assert collect_column(sort_by_order_date(cleaned(spark, lines)), "row_id") == [
        2,
        3,
        None,
        1,
    ]
