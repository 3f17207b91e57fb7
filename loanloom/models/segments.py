"""Customer segmentation by number of loans, balance and arrears.

Customers with identical metrics are clustered as a single point weighted by their count.

With a small k, k-means often converges to a poor local optimum. It is therefore run with several
times as many clusters as there are segments, and these are then merged by Ward's criterion.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.runtime.workspace import materialize

METRIC_COLUMNS = ("loans", "balance_total", "due_total")
_LOG_FEATURE_COLUMNS = [f"log_{name}" for name in METRIC_COLUMNS]

_CLUSTERS_PER_SEGMENT = 8


class _Cluster(NamedTuple):
    centre: np.ndarray
    customers: int


def _with_log_features(customers: DataFrame) -> DataFrame:
    logs = (
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in METRIC_COLUMNS
    )
    return customers.withColumns(dict(zip(_LOG_FEATURE_COLUMNS, logs, strict=True)))


def _count_distinct_points(scaled: DataFrame) -> DataFrame:
    """Return the distinct feature vectors, each with its ``count`` of customers."""
    points = scaled.groupBy(vector_to_array(F.col("_scaled")).alias("point")).count()
    materialized = materialize(points, "segment-points")
    return materialized.select(
        array_to_vector(F.col("point")).alias("_scaled"), "count"
    )


def _fit_micro_clusters(points: DataFrame, max_clusters: int) -> list[_Cluster]:
    # Only the row solver handles having fewer distinct points than centres.
    model = KMeans(
        k=max_clusters,
        featuresCol="_scaled",
        weightCol="count",
        tol=0.01,
        seed=0,
        solver="row",
    ).fit(points)
    centres = model.clusterCenters()
    sizes = model.transform(points).groupBy("prediction").sum("count").collect()
    return [_Cluster(centres[cluster_id], size) for cluster_id, size in sorted(sizes)]


def _ward_merge_cost(left: _Cluster, right: _Cluster) -> float:
    """Return the increase in within-cluster sum of squares from merging two clusters."""
    weight = left.customers * right.customers / (left.customers + right.customers)
    return weight * np.square(left.centre - right.centre).sum()


def _merge_closest(clusters: list[_Cluster]) -> list[_Cluster]:
    left, right = min(
        combinations(clusters, 2), key=lambda pair: _ward_merge_cost(*pair)
    )
    centres, sizes = zip(left, right, strict=True)
    merged = _Cluster(np.average(centres, axis=0, weights=sizes), sum(sizes))
    return [
        merged,
        *(other for other in clusters if other is not left and other is not right),
    ]


def _fit_centres(scaled: DataFrame, num_segments: int) -> KMeansModel:
    clusters = _fit_micro_clusters(
        _count_distinct_points(scaled), _CLUSTERS_PER_SEGMENT * num_segments
    )
    while len(clusters) > num_segments:
        clusters = _merge_closest(clusters)
    # Fitting k-means to exactly k points gives a persistable model with those points as centres.
    centres = F.array(*(F.lit(cluster.centre.tolist()) for cluster in clusters))
    points = (
        scaled.sparkSession.range(1, numPartitions=1)
        .select(F.explode(centres).alias("centre"))
        .select(array_to_vector(F.col("centre")).alias("_scaled"))
    )
    return KMeans(
        k=len(clusters),
        featuresCol="_scaled",
        predictionCol="segment",
        initMode="random",
        seed=0,
    ).fit(points)


def fit_segments(customers: DataFrame, num_segments: int = 5) -> PipelineModel | None:
    """Fit a scaler and k-means to the log metrics; return None if they are empty or constant."""
    if customers.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=_LOG_FEATURE_COLUMNS, outputCol="_point")
    points = assembler.transform(_with_log_features(customers))
    scaler = StandardScaler(inputCol="_point", outputCol="_scaled", withMean=True).fit(
        points
    )
    if not scaler.std.numNonzeros():
        return None
    return PipelineModel(
        [assembler, scaler, _fit_centres(scaler.transform(points), num_segments)]
    )


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Assign each customer to the ``segment`` with the nearest centre."""
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "segment"
    )


def segment_customers(customers: DataFrame, model_path: str) -> DataFrame:
    """Fit a segmentation model to ``customers``, save it to ``model_path`` and assign segments.

    If all customers have identical features, they are assigned segment 0 and no model is saved.
    """
    customers = materialize(customers, "customers")
    model = fit_segments(customers)
    if model is None:
        return customers.withColumn("segment", F.lit(0))
    model.write().save(model_path)
    return assign_segments(model, customers)
