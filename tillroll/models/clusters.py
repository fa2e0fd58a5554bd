"""K-means customer clustering, as an alternative to rule-based segmentation."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    when,
)

from tillroll.functions.measures import log_scale, safe_divide
from tillroll.models.training import SETTLED, UNSETTLED
from tillroll.operators.rfm import RFM_MEASURES
from tillroll.plans.staging import checkpoint, collect_as_literals
from tillroll.sinks.csv import write_csv

_FEATURE_COLUMNS = tuple(f"z_{name}" for name in RFM_MEASURES)
_POINTS_PER_TASK = 500_000
_MIN_TASKS = 8
_SEEDS = range(10)


@dataclass(frozen=True)
class Clustering:
    """Customer cluster assignments, cluster centres and feature scaling statistics.

    ``settled`` is true if the fit converged with no empty clusters.
    """

    members: DataFrame
    centres: DataFrame
    scaling: DataFrame
    settled: bool

    def save(self, output: str) -> None:
        """Write the centres and scaling statistics needed to assign new customers to clusters."""
        centres = self.centres.withColumn(
            "fit", lit(SETTLED if self.settled else UNSETTLED)
        )
        write_csv(centres, f"{output}/centres", order_by=["cluster_id"])
        write_csv(self.scaling, f"{output}/scaling")


def rfm_clusters(
    metrics_by_id: DataFrame, num_clusters: int = 5, iterations: int = 300
) -> Clustering:
    """Run k-means on standardised log recency, frequency and spend; number clusters by spend."""
    customers = metrics_by_id.dropna(subset="recency")
    moments = []
    for name in RFM_MEASURES:
        value = log_scale(name)
        stddev = when(F.min(value) < F.max(value), stddev_samp(value))
        moments += [avg(value).alias(f"{name}_mean"), stddev.alias(f"{name}_deviation")]
    scaling = customers.agg(*moments)
    stats = collect_as_literals(scaling)

    def add_features(df: DataFrame) -> DataFrame:
        for feature_col, name in zip(_FEATURE_COLUMNS, RFM_MEASURES, strict=True):
            z = safe_divide(
                log_scale(name) - stats[f"{name}_mean"], stats[f"{name}_deviation"]
            )
            df = df.withColumn(feature_col, coalesce(z, lit(0.0)))
        return df.withColumn("features", array_to_vector(array(*_FEATURE_COLUMNS)))

    points = _distinct_points(customers)
    num_points = points.count()
    if num_points < 2:
        assigned = add_features(customers).withColumn("prediction", lit(0))
        converged = True
    else:
        model, converged = _fit_kmeans(
            add_features(_repartition_deterministically(points, num_points)),
            min(num_clusters, num_points),
            iterations,
        )
        assigned = model.transform(add_features(customers))

    centres = checkpoint(
        assigned.groupBy("prediction")
        .agg(
            count("*").alias("customers"),
            *[avg(z).alias(f"mean_{z}") for z in _FEATURE_COLUMNS],
        )
        .withColumn(
            "cluster_id",
            row_number().over(
                Window.orderBy(*[f"mean_{z}" for z in reversed(_FEATURE_COLUMNS)])
            )
            - 1,
        )
    )
    distance = sqrt(sum((col(z) - col(f"mean_{z}")) ** 2 for z in _FEATURE_COLUMNS))
    members = assigned.join(broadcast(centres), "prediction").select(
        "customer_id",
        *_FEATURE_COLUMNS,
        "cluster_id",
        distance.alias("centre_distance"),
    )
    return Clustering(members, centres.drop("prediction"), scaling, converged)


def _distinct_points(customers: DataFrame) -> DataFrame:
    clipped_cols = [greatest(name, lit(0)).alias(name) for name in RFM_MEASURES]
    return checkpoint(customers.groupBy(*clipped_cols).agg(count("*").alias("weight")))


def _repartition_deterministically(points: DataFrame, num_points: int) -> DataFrame:
    """Partition and sort by value, since seeded sampling depends on partitioning and row order."""
    num_partitions = max(num_points // _POINTS_PER_TASK, _MIN_TASKS)
    return points.repartition(num_partitions, *RFM_MEASURES).sortWithinPartitions(
        *RFM_MEASURES
    )


def _fit_kmeans(
    points: DataFrame, num_clusters: int, iterations: int
) -> tuple[KMeansModel, bool]:
    """Try seeds until a fit converges with no empty clusters; return (last model, success)."""
    for seed in _SEEDS:
        estimator = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=iterations, tol=1e-3
        )
        model = estimator.fit(points)
        all_nonempty = (
            sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        )
        if all_nonempty and model.summary.numIter < iterations:
            return model, True
    return model, False
