"""Train, persist, score and evaluate Spark ML models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.functions.measures import safe_divide
from tillroll.plans.ordering import running_totals
from tillroll.plans.parallelism import run_concurrently
from tillroll.sinks.csv import write_csv
from tillroll.sinks.versions import current_folder, new_version

SETTLED = "settled"
UNSETTLED = "stopped before settling"
FALLBACK_STATUS = "fixed rule: no history to learn from"


@dataclass(frozen=True)
class Backtest:
    """A fitted model with its holdout-period scores and evaluation report."""

    model: PipelineModel
    scores: DataFrame
    report: DataFrame

    def save(self, output_path: str) -> None:
        """Save the model for ``load_model`` and the report as CSV in ``output_path/report``."""
        spark = self.scores.sparkSession

        def save_model() -> None:
            with new_version(spark, f"{output_path}/model") as version:
                self.model.save(version.folder.path)

        run_concurrently(
            spark, [save_model, lambda: write_csv(self.report, f"{output_path}/report")]
        )


def load_model(spark: SparkSession, output_path: str) -> PipelineModel:
    """Load the latest model version saved under ``output_path``."""
    return PipelineModel.load(current_folder(spark, f"{output_path}/model").path)


def fit(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame, fallback_sql: str
) -> PipelineModel:
    """Fit a pipeline, or return a model that predicts ``fallback_sql`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        statement = f"SELECT *, DOUBLE({fallback_sql}) AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    return Pipeline(stages=list(stages)).fit(train_df)


def fit_status(model: PipelineModel) -> Column:
    """Return a report column stating whether the model converged or is the SQL fallback."""
    last_stage = model.stages[-1]
    if isinstance(last_stage, SQLTransformer):
        return lit(FALLBACK_STATUS).alias("fit")
    converged = getattr(last_stage, "settled", None)
    if converged is None:
        converged = last_stage.summary.totalIterations < last_stage.getMaxIter()
    return lit(SETTLED if converged else UNSETTLED).alias("fit")


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the regression prediction or positive-class probability as ``output_col``."""
    scored = model.transform(df)
    is_classifier = "probability" in scored.columns
    prediction = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return scored.select(*df.columns, prediction.alias(output_col))


def classifier_report(
    scores: DataFrame, label_col: str, prob_col: str, baseline: Column
) -> DataFrame:
    """Return one row comparing ROC AUC with ``baseline`` and Brier score with a constant model."""
    labelled = scores.dropna(subset=label_col).select(
        col(label_col).cast("int").alias("outcome"),
        col(prob_col).alias("model"),
        baseline.cast("double").alias("baseline"),
    )
    counts_by_score = (
        labelled.unpivot("outcome", None, "ranking", "score")
        .groupBy("ranking", "score")
        .agg(F.sum("outcome").alias("yes"), F.sum(1 - col("outcome")).alias("no"))
    )
    pos = col("yes")
    neg = col("no")
    score = col("score")
    positive_rate = F.sum(pos) / F.sum(pos + neg)
    concordant_pairs = F.sum(pos * (col("no_so_far") - neg / 2))
    metrics = (
        running_totals(counts_by_score, ["score"], {"no_so_far": neg}, by=["ranking"])
        .groupBy("ranking")
        .agg(
            safe_divide(safe_divide(concordant_pairs, F.sum(pos)), F.sum(neg)).alias(
                "auc"
            ),
            (F.sum(pos * (1 - score) ** 2 + neg * score**2) / F.sum(pos + neg)).alias(
                "error"
            ),
            (positive_rate * (1 - positive_rate)).alias("constant_error"),
        )
    )

    def get_metric(ranking: str, name: str) -> Column:
        return F.max(when(col("ranking") == ranking, col(name)))

    return metrics.agg(
        get_metric("model", "auc").alias("auc"),
        get_metric("baseline", "auc").alias("baseline_auc"),
        get_metric("model", "error").alias("squared_error"),
        get_metric("model", "constant_error").alias("constant_squared_error"),
    )
