"""Tests for ItemLogit, which keeps item weights on the executors. All data is synthetic."""

import random

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pytest import approx

from tests.made_up import cleaned, line
from tests.support import assert_same_rows, rows
from tillroll.models import profitability
from tillroll.models.item_logit import ItemLogit
from tillroll.models.training import fit, load_model, predict
from tillroll.plans.staging import checkpoint


def test_item_logit_matches_standard_logistic_regression(spark, cluster_like):
    rng, examples = random.Random(3), []
    for n in range(600):
        depth = float(rng.randrange(4))
        item = rng.choice([None, *"abcdefg"])
        label = float(depth + 2 * (item in ("a", "b")) + rng.gauss(0, 1) > 2)
        examples.append((n, depth, rng.choice([None, "x", "y"]), item, label))
    schema = "id long, depth double, kind string, item string, label double"
    df = checkpoint(spark.createDataFrame(examples, schema).coalesce(1))
    hasher = FeatureHasher(
        inputCols=df.columns[1:4], outputCol="features", numFeatures=2**15
    )
    reference = LogisticRegression(regParam=1e-3, standardization=False, tol=1e-12)
    actual, expected = (
        np.array(
            sorted(rows(predict(fit(stages, df, "0"), df, "chance"), "id", "chance"))
        )
        for stages in (
            [ItemLogit("depth", ["kind"], "item", 1e-3, 30)],
            [hasher, reference],
        )
    )
    assert actual == approx(expected, abs=1e-3)


def test_product_weights_are_saved_and_not_collected_to_driver(spark, output):
    lines = [
        line(
            row_id=n,
            product_id=f"P{n % 40}",
            profit=n % 7 - 3,
            order_date=f"1/5/202{n % 3}",
        )
        for n in range(300)
    ]
    df = checkpoint(cleaned(spark, lines))
    context = spark.sparkContext._jsc.sc()
    first_job = context.dagScheduler().numTotalJobs()
    tracker = spark.sparkContext.statusTracker()
    backtest = profitability.backtest_loss_lines(df)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job, context.dagScheduler().numTotalJobs())
    )
    stage_ids = filter(
        tracker.getStageInfo, {n for job in jobs if job for n in job.stageIds}
    )
    assert (
        max(context.statusStore().lastStageAttempt(n).resultSize() for n in stage_ids)
        < 200_000
    )

    backtest.save(output)
    holdout_df = df.filter("order_year = 2022")
    rescored = profitability.score_loss_lines(load_model(spark, output), holdout_df)
    assert_same_rows(
        *(rows(s, "row_id", "loss_probability") for s in (rescored, backtest.scores))
    )
