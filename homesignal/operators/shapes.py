"""Recurring shapes among equally long curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTEMPTS = 5


def _squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def shape_centres(curves: DataFrame, k: int, attempts: int = ATTEMPTS) -> list[Sequence[float]]:
    """At most ``k`` curves that the others lie close to: the best of several k-means runs.

    With no more than ``k`` different curves, these are the centres.
    """
    different = curves.select("curve").distinct().limit(k + 1).collect()
    if len(different) <= k:
        return [row["curve"] for row in different]
    points = curves.select(array_to_vector("curve").alias("features"))
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-5).fit(points) for seed in range(attempts)]
    return [centre.tolist() for centre in min(models, key=lambda m: m.summary.trainingCost).clusterCenters()]


def match_shapes(curves: DataFrame, k: int, length: int) -> tuple[DataFrame, DataFrame]:
    """The shapes (``shape`` from 1, ``values``), and the curves with their ``shape`` and ``distance`` to it.

    A shape is the mean of the curves that lie nearest to its centre.
    """
    centres = [F.array(*[F.lit(float(x)) for x in centre]) for centre in shape_centres(curves, k)]
    if not centres:
        centres = [F.array(*[F.lit(0.0)] * length)]
    nearest = F.array_min(F.array(*[F.struct(_squared_distance(F.col("curve"), c), F.lit(i)) for i, c in enumerate(centres, 1)]))
    matched = curves.withColumn("shape", nearest["col2"])
    values = F.array(*[F.avg(F.get("curve", F.lit(i))) for i in range(length)])
    shapes = matched.groupBy("shape").agg(values.alias("values"))
    distance = F.sqrt(_squared_distance(F.col("curve"), F.col("values")))
    # There are k shapes at most.
    return shapes, matched.join(F.broadcast(shapes), "shape").withColumn("distance", distance)
