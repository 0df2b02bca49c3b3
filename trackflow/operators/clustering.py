"""2D k-means for all groups in parallel, as ``pyspark.ml`` fits only one model per job."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.operators.joins import prepare_lookup
from trackflow.session import materialize

_GRID_SIZE = 96
_RESTARTS = 24


def cluster_points(points: DataFrame, k: int, num_passes: int = 2) -> DataFrame:
    """Add a zero-based ``cluster`` column to rows with a ``group`` and coordinates ``x`` and ``y``.

    Spark aggregates each group into a bounded number of weighted grid cells, and only those cells
    are clustered in a task. Later passes build a separate grid for each cluster found so far, so
    that one extreme outlier cannot collapse all other points into a single cell.
    """

    def label_cells(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell")
        labels = _fit_kmeans(
            cells[["x", "y"]].to_numpy(), cells["weight"].to_numpy(), k
        )
        return cells[["group", "cell"]].assign(cluster=labels)

    labelled = materialize(points).withColumn("cluster", F.lit(0))
    for _ in range(num_passes):
        binned = _with_cell(labelled)
        cells = binned.groupBy("group", "cell").agg(
            F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight")
        )
        labels = cells.groupBy("group").applyInPandas(
            label_cells, "group string, cell long, cluster int"
        )
        labelled = (
            binned.drop("cluster")
            .join(prepare_lookup(labels), ["group", "cell"])
            .drop("cell")
        )
    return labelled


def _with_cell(points: DataFrame) -> DataFrame:
    bounding_boxes = points.groupBy("group", "cluster").agg(
        *[F.array(F.min(axis), F.max(axis)).alias(f"{axis}_ends") for axis in "xy"]
    )
    cell_id = F.col("cluster").cast("long")
    for axis in "xy":
        bounds = F.col(f"{axis}_ends")
        bucket = F.zeroifnull(F.width_bucket(axis, bounds[0], bounds[1], _GRID_SIZE))
        cell_id = cell_id * (_GRID_SIZE + 2) + bucket
    return points.join(prepare_lookup(bounding_boxes), ["group", "cluster"]).select(
        *points.columns, cell_id.alias("cell")
    )


def _fit_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return labels from the best of several seeded k-means++ runs, numbered by first appearance."""
    if len(points) <= k:
        return np.arange(len(points))
    rng = np.random.default_rng(0)
    runs = [_run_lloyd(points, weights, k, rng) for _ in range(_RESTARTS)]
    return pd.factorize(min(runs, key=lambda run: run[0])[1])[0]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return np.stack(
            [np.square(points - centroid).sum(axis=1) for centroid in centroids]
        )

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=0)

    labels, cost = squared_distances(centroids).argmin(axis=0), np.inf
    while True:
        centroids = [
            np.average(points, 0, weights * (labels == c))
            for c in range(len(centroids))
        ]
        distances = squared_distances(centroids)
        prev_cost = cost
        cost = weights @ np.choose(labels, distances)
        new_labels = distances.argmin(axis=0)
        if not cost < prev_cost or len(np.unique(new_labels)) < len(centroids):
            return cost, labels
        labels = new_labels
