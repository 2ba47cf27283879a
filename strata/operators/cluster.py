"""K-means clustering of points given as two coordinate columns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kmeans_fixed_point(
    points: DataFrame,
    id_col: str,
    x: str,
    y: str,
    k: int,
    seed: int = 7,
    max_iter: int = 500,
) -> DataFrame:
    """Assign each point to one of at most ``k`` clusters at a k-means fixed
    point: every point is nearest to its own center, and every center is the
    mean of its points.

    Spark ML's Lloyd iterations run distributed (centers are broadcast each
    round) with zero tolerance, so they stop only when no center moves. The
    reported centers are recomputed as the means of the final assignment,
    and cluster ids are renumbered 0.. over the non-empty clusters.
    Returns (id_col, cluster, center_<x>, center_<y>).
    """
    n = points.count()
    k_eff = max(1, min(k, n))
    features = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(points)
    model = KMeans(
        k=k_eff, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features", predictionCol="_c"
    ).fit(features)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means still moved its centers after {max_iter} iterations")
    assigned = model.transform(features).select(id_col, x, y, "_c")
    centers = assigned.groupBy("_c").agg(F.avg(x).alias(f"center_{x}"), F.avg(y).alias(f"center_{y}"))
    # At most k rows: renumbering them with one small window is bounded.
    centers = centers.withColumn("cluster", (F.row_number().over(Window.orderBy("_c")) - 1).cast("int"))
    out = assigned.join(F.broadcast(centers), "_c")
    return out.select(id_col, "cluster", f"center_{x}", f"center_{y}")
