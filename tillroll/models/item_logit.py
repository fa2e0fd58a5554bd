"""Logistic regression with one weight per item of a high-cardinality feature, such as product.

Spark ML's estimator sends the full gradient to the driver on every iteration. Given the few shared
weights, however, each item's optimal weight depends only on that item's rows. Executors therefore
solve for the item weights, while the driver takes Newton steps on the shared weights.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import checkpoint

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Categories are hashed into slots, which share weights only if over _CATEGORY_WEIGHTS are in use.
_SLOTS, _CATEGORY_WEIGHTS = 2**18, 2**10
_ITEM_STEPS, _TOLERANCE = 200, 1e-9


class ItemLogit(Estimator):
    """Fits a binary ``label`` on a ``number``, low-cardinality ``categories`` and an ``item``.

    Minimises the mean log loss plus ``penalty`` / 2 times the squared weights (excluding the
    intercept) in at most ``iterations`` passes. Null categories and items get no weight.
    """

    def __init__(
        self,
        number: str,
        categories: Sequence[str],
        item: str,
        penalty: float,
        iterations: int,
    ):
        super().__init__()
        self.number = number
        self.categories = list(categories)
        self.item = item
        self.penalty = penalty
        self.iterations = iterations

    def _fit(self, dataset: DataFrame) -> "ItemLogitModel":
        items = checkpoint(self._cells_by_item(dataset))
        cells = items.select(inline("cells"))
        used_slots = (
            cells.select(explode("slots").alias("slot")).filter("slot >= 0").distinct()
        )
        slots = np.array(sorted(slot for (slot,) in used_slots.collect()), dtype=int)
        num_rows = cells.agg(F.sum("rows")).first()[0]
        initial_weights = np.zeros(2 + min(len(slots), _CATEGORY_WEIGHTS))
        best, converged = self._descend(
            _Trial(initial_weights, slots, self.penalty * num_rows), items, num_rows
        )
        slot_weights = best.shared[best.places(slots)]
        terms = {
            "number": self.number,
            "categories": self.categories,
            "item": self.item,
            "intercept": float(best.shared[0]),
            "slope": float(best.shared[1]),
            "slots": dict(zip(map(str, slots), slot_weights.tolist(), strict=True)),
            "settled": converged,
        }
        weights = items.dropna(subset="item").mapInArrow(
            best.weights, "item string, weight double"
        )
        return ItemLogitModel(terms, checkpoint(weights))

    def _cells_by_item(self, train_df: DataFrame) -> DataFrame:
        """Aggregate identical feature rows into cells per item. Null-item cells stay separate."""
        cells = train_df.groupBy(
            col(self.item).cast("string").alias("item"),
            col(self.number).cast("double").alias("number"),
            array(*map(_hash_bucket, self.categories)).alias("slots"),
        ).agg(count("*").alias("rows"), F.sum("label").alias("yes"))
        null_item_key = when(isnull("item"), struct("number", "slots"))
        cell_list = collect_list(struct("number", "slots", "rows", "yes")).alias(
            "cells"
        )
        return (
            cells.groupBy("item", null_item_key).agg(cell_list).select("item", "cells")
        )

    def _descend(
        self, best: "_Trial", items: DataFrame, num_rows: int
    ) -> tuple["_Trial", bool]:
        """Run Newton's method with step halving; return the best trial and whether it converged."""
        size = len(best.shared)
        best_loss = np.inf
        step = np.zeros(size)
        ridge = best.ridge * (np.arange(size) > 0)
        for _ in range(self.iterations):
            trial = replace(best, shared=best.shared - step)
            sums = np.zeros(1 + size + size**2)
            partial_sums = items.mapInArrow(
                trial.derivatives, "place long, value double"
            )
            for index, value in partial_sums.groupBy("place").sum("value").collect():
                sums[index] = value
            loss = sums[0] + ridge @ trial.shared**2 / 2
            if loss > best_loss:
                step /= 2
                continue
            best, best_loss = trial, loss
            gradient = sums[1 : 1 + size] + ridge * trial.shared
            hessian = sums[1 + size :].reshape(size, size) + np.diag(ridge)
            step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            if gradient @ step <= _TOLERANCE * num_rows:
                return best, True
        return best, False


class ItemLogitModel(Model, MLWritable):
    """Adds the positive-class probability as ``prediction``. Item ``weights`` are a DataFrame."""

    def __init__(self, terms: dict, weights: DataFrame):
        super().__init__()
        self.terms, self.weights = terms, weights

    @property
    def settled(self) -> bool:
        """Whether the fit converged within the iteration limit."""
        return self.terms["settled"]

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def load(cls, path: str) -> "ItemLogitModel":
        """Load a saved model from ``path``."""
        spark = SparkSession.active()
        terms = DefaultParamsReader.loadMetadata(path, spark)["terms"]
        return cls(terms, spark.read.parquet(f"{path}/weights"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = self.terms
        keyed = dataset.withColumn("_item", col(terms["item"]).cast("string"))
        weighted = join_lookup(
            keyed, self.weights.toDF("_item", "_weight"), ["_item"], "left"
        )
        slot_weights = from_json(lit(json.dumps(terms["slots"])), "map<string,double>")
        category_weights = [
            try_element_at(slot_weights, _hash_bucket(c).cast("string"))
            for c in terms["categories"]
        ]
        offset = sum(
            coalesce(weight, lit(0.0)) for weight in [col("_weight"), *category_weights]
        )
        log_odds = terms["intercept"] + terms["slope"] * col(terms["number"]) + offset
        return weighted.select(
            *dataset.columns, (1 / (1 + exp(-log_odds))).alias("prediction")
        )


class _Writer(MLWriter):
    def __init__(self, model: ItemLogitModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        spark = self.model.weights.sparkSession
        DefaultParamsWriter.saveMetadata(model, path, spark, {"terms": model.terms})
        model.weights.write.parquet(f"{path}/weights")


@dataclass(frozen=True)
class _Trial:
    """Executor-side evaluation of candidate ``shared`` weights: intercept, slope and categories."""

    shared: np.ndarray
    slots: np.ndarray
    ridge: float

    def places(self, slots: np.ndarray) -> np.ndarray:
        return np.where(
            slots < 0, 0, 2 + np.searchsorted(self.slots, slots) % _CATEGORY_WEIGHTS
        )

    def weights(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"item": batch["item"], "weight": _Cells(batch, self).weights}
            )

    def derivatives(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _Cells(batch, self).derivatives()
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"place": nonzero_indices, "value": sums[nonzero_indices]}
            )


class _Cells:
    """Aggregated cells for a batch of items, with the optimal item ``weights`` for a trial."""

    def __init__(self, batch: pa.RecordBatch, trial: _Trial):
        number, slots, counts, positives = batch["cells"].flatten().flatten()
        slots = slots.flatten().to_numpy().reshape(len(counts), -1)
        ones = np.ones(len(counts), int)
        self.size = len(trial.shared)
        self.ridge = trial.ridge
        self.rows = counts.to_numpy()
        self.yes = positives.to_numpy()
        self.owner = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
        )
        self.named = batch["item"].is_valid().to_numpy(zero_copy_only=False)
        self.places = np.column_stack([0 * ones, ones, trial.places(slots)])
        self.values = np.column_stack([ones, number.to_numpy(), slots >= 0])
        self.base = (trial.shared[self.places] * self.values).sum(axis=1)
        self.weights = np.zeros(len(batch))
        for _ in range(_ITEM_STEPS):
            residual, variance = (
                np.bincount(self.owner, per_cell) for per_cell in self._misfit()
            )
            step = (
                self.named
                * (residual + self.ridge * self.weights)
                / (variance + self.ridge)
            )
            # Logarithmic damping keeps a Newton step on the logistic loss from overshooting.
            self.weights -= np.sign(step) * np.log1p(np.abs(step))
            if np.abs(step).max() <= _TOLERANCE:
                break

    def derivatives(self) -> np.ndarray:
        """Return loss, gradient and Hessian for the shared weights, profiling out item weights."""
        size, (residual, variance), log_odds = (
            self.size,
            self._misfit(),
            self._log_odds(),
        )

        def sum_features(
            group_ids: np.ndarray, scale: np.ndarray, num_groups: int
        ) -> np.ndarray:
            indices = group_ids[:, None] * size + self.places
            values = scale[:, None] * self.values
            return np.bincount(
                indices.ravel(), values.ravel(), num_groups * size
            ).reshape(num_groups, size)

        loss = np.sum(self.rows * np.logaddexp(0, log_odds) - self.yes * log_odds)
        loss += self.ridge / 2 * np.sum(self.weights**2)
        gradient = sum_features(0 * self.owner, residual, 1)
        features = zip(self.places.T, self.values.T, strict=True)
        hessian = sum(
            sum_features(index, value * variance, size) for index, value in features
        )
        cross_hessian = sum_features(self.owner, variance, len(self.weights))
        inv_item_hessian = self.named / (np.bincount(self.owner, variance) + self.ridge)
        hessian -= cross_hessian.T @ (cross_hessian * inv_item_hessian[:, None])
        return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])

    def _log_odds(self) -> np.ndarray:
        return self.base + self.weights[self.owner]

    def _misfit(self) -> tuple[np.ndarray, np.ndarray]:
        prob = (1 + np.tanh(self._log_odds() / 2)) / 2
        return self.rows * prob - self.yes, self.rows * prob * (1 - prob)


def _hash_bucket(category: str) -> Column:
    hashed = pmod(xxhash64(lit(category), col(category).cast("string")), lit(_SLOTS))
    return when(isnotnull(category), hashed).otherwise(-1)
