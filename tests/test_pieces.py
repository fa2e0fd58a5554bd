"""Tests for joins on bucketed tables."""

import pytest

from tests.support import assert_same_rows, rows
from tillroll.operators.orders import attach_order_totals
from tillroll.plans import staging
from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import SALT_COLUMN, preserve_bucketing, stage_bucketed


@pytest.fixture
def pieces(spark, cluster_like, monkeypatch):
    """Stage lines with several salts per task and bucket. Order IDs, including null, span salts."""
    monkeypatch.setattr(staging, "_PIECE_BITS", 4)
    lines = spark.range(0, 300, 1, 3).selectExpr(
        "nullif(id % 50, 0) AS row_id",
        "string(nullif(id % 7, 0)) AS order_id",
        "CAST(nullif(id % 3, 0) AS decimal(18, 4)) AS sales",
        "CAST(NULL AS decimal(18, 4)) AS profit",
    )
    return stage_bucketed(lines, about_rows=0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bucketed_join_matches_standard_join(spark, pieces, how):
    lookup = spark.range(8).selectExpr("string(nullif(id % 5, 0)) AS order_id", "id")
    with preserve_bucketing(spark):
        joined = join_lookup(pieces, lookup, ["order_id"], how)
        actual = rows(joined)
    assert_same_rows(
        actual, rows(pieces.join(lookup, "order_id", how), *joined.columns)
    )


def test_order_totals_are_aggregated_across_salts(spark, pieces):
    with preserve_bucketing(spark):
        actual_df = attach_order_totals(pieces).drop(SALT_COLUMN)
        actual_rows = rows(actual_df)
    expected_df = attach_order_totals(pieces.drop(SALT_COLUMN))
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_rows, rows(expected_df))
    assert not spark.catalog.listTables(pattern="tillroll_staged_*")
