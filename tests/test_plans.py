"""Tests comparing the distributed primitives with pandas on data with many partitions."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when
from pytest import approx

from tests.support import assert_same_rows, collect_column, plan, rows, settings
from tillroll.plans import joins, ordering, series, staging
from tillroll.plans.scores import ScoreSpec, quantile_scores

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture(scope="module")
def values():
    """Return skewed data: most rows are in one group, and half of all rows share one value."""
    rng, size = np.random.default_rng(3), 3000
    amounts = np.where(rng.random(size) < 0.5, 0, rng.integers(-200, 500, size))
    groups = rng.choice(["a", "b", "c"], size, p=[0.8, 0.198, 0.002])
    return pd.DataFrame({"id": range(size), "team": groups, "x": amounts})


def to_spark_df(spark, table):
    return spark.createDataFrame(pa.table(table))


def max_partition_share(df) -> float:
    sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_running_totals(spark, values):
    amounts = {"sum": col("x"), "place": lit(1)}
    result = ordering.running_totals(
        to_spark_df(spark, values), [desc("x"), "id"], amounts, ["team"]
    )
    teams = values.sort_values(["x", "id"], ascending=[False, True]).groupby("team")
    expected = zip(teams.x.cumsum().sort_index(), teams.cumcount().sort_index() + 1)
    assert rows(result.orderBy("id"), "sum", "place") == list(expected)
    assert max_partition_share(result) < 0.2


def test_global_rank_numbers_rows_across_range_partitions(spark, values):
    result = ordering.global_rank(
        to_spark_df(spark, values), ["x", "id"], "rank", ["team"], "size"
    )
    teams = values.groupby("team").x
    expected = zip(teams.rank(method="first"), teams.transform("size"))
    assert rows(result.orderBy("id"), "rank", "size") == list(expected)
    assert max_partition_share(result) < 0.2


def test_ties_share_a_rank_across_range_partitions(spark, values):
    result = ordering.global_rank_with_ties(
        to_spark_df(spark, values), col("x"), "rank", ["id"], ["team"]
    )
    assert collect_column(result.orderBy("id"), "rank") == list(
        values.groupby("team").x.rank(method="min")
    )


def test_range_partitions_are_balanced_on_skewed_data(spark, values):
    partitioned = ordering.assign_range_ids(
        to_spark_df(spark, values), ["team", "x", "id"]
    )
    assert max_partition_share(partitioned) < 0.2


@pytest.mark.parametrize(
    ("amounts", "scores"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([1, 2, 3, 3, 5, 6, 7, 8, 9, 10, 11], [1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5]),
        ([1, 1, 1, 1, 2, 3], [1, 1, 1, 1, 4, 5]),
        ([None, 9], [None, 1]),
    ],
)
def test_equal_values_share_a_score(spark, amounts, scores):
    df = to_spark_df(spark, {"id": range(len(amounts)), "x": amounts})
    assert (
        collect_column(
            quantile_scores(df, [ScoreSpec("s", "x")], ["id"]).orderBy("id"), "s"
        )
        == scores
    )


def test_scores_match_pandas_qcut_for_every_group_size(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"size": np.repeat(range(2, 60), range(2, 60))})
    pdf = pdf.assign(id=pdf.index, x=rng.random(len(pdf)), n=rng.poisson(1, len(pdf)))
    specs = [
        ScoreSpec("by_x", "x", reverse=True),
        ScoreSpec("by_n", "n", split_ties=True),
    ]
    result = quantile_scores(to_spark_df(spark, pdf), specs, ["id"], ["size"]).orderBy(
        "id"
    )
    groups = pdf.groupby("size")
    by_x = 5 - groups.x.transform(lambda x: pd.qcut(x, 5, labels=False))
    by_n = 1 + groups.n.transform(
        lambda n: pd.qcut(n.rank(method="first"), 5, labels=False)
    )
    assert rows(result, "by_x", "by_n") == list(zip(by_x, by_n))


@pytest.fixture
def crowded(spark):
    """Return skewed facts (a third on one join key, a third with a null key) and a lookup table."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    facts = spark.range(30_000).select("id", key.alias("key"))
    lookup = spark.range(1200).select(
        (col("id") % 800).cast("int").alias("key"), col("id").alias("tag")
    )
    return facts, lookup


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(crowded, how):
    facts, lookup = crowded
    salted = joins.salted_join(facts, lookup, ["key"], how)
    assert_same_rows(
        rows(salted), rows(facts.join(lookup, "key", how), *salted.columns)
    )


def test_salted_join_reduces_partition_skew(crowded):
    facts, lookup = crowded
    assert max_partition_share(facts.join(lookup, "key", "left")) > 0.45
    assert max_partition_share(joins.salted_join(facts, lookup, ["key"], "left")) < 0.25


def test_lookup_above_broadcast_threshold_uses_salted_join(spark, crowded):
    def join_with_threshold(threshold):
        with settings(spark, {joins.BROADCAST_SETTING: threshold}):
            return joins.join_lookup(*crowded, ["key"])

    broadcast_df = join_with_threshold("1MB")
    salted_df = join_with_threshold("9k")
    assert_same_rows(rows(broadcast_df), rows(salted_df))
    assert "_salt" not in plan(broadcast_df) and "_salt" in plan(salted_df)
    assert max_partition_share(salted_df) < 0.3


def test_fill_series_gaps(spark):
    df = to_spark_df(
        spark, {"k": ["a", "a"], "step": [2, 4], "n": [5, 6], "note": ["x", "y"]}
    )
    filled = series.fill_series_gaps(
        df, "step", ["k"], ["n"], first=lit(1), last=lit(5)
    )
    assert rows(filled.orderBy("step"), "n", "note") == [
        (0, None),
        (5, "x"),
        (0, None),
        (6, "y"),
        (0, None),
    ]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
