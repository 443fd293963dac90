"""K-means fitting and nearest-centre profiling with built-in column expressions.

Centres are model-sized (k x d numbers); assigning rows to them, costs and cluster sizes are
plain aggregations over the data, so they scale with the cluster, not the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_kmeans(train: DataFrame, k: int = 3, seed: int = 1234, max_iter: int = 20,
               features: str = "features"):
    """K-means with Euclidean distance and the parallel k-means++ start."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features,
                  distanceMeasure="euclidean").fit(train)


def squared_distances(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> list[Column]:
    """Squared Euclidean distance from each row (feature columns) to each centre."""
    out = []
    for centre in centres:
        terms = [(F.col(c).cast("double") - F.lit(float(v))) * (F.col(c).cast("double")
                                                                 - F.lit(float(v)))
                 for c, v in zip(cols, centre)]
        out.append(sum(terms[1:], terms[0]))
    return out


def assign_nearest(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]],
                   cluster: str = "cluster", sqdist: str = "sqdist") -> DataFrame:
    """Add the nearest centre's number (ties to the lower number) and its squared distance."""
    d = squared_distances(cols, centres)
    tmp = [f"_d{i}" for i in range(len(d))]
    df = df.withColumns({name: expr for name, expr in zip(tmp, d)})
    best = F.least(*[F.col(t) for t in tmp]) if len(tmp) > 1 else F.col(tmp[0])
    df = df.withColumn(sqdist, best)
    choice = None
    for i, t in enumerate(tmp):
        cond = F.col(t) == F.col(sqdist)
        choice = F.when(cond, F.lit(i)) if choice is None else choice.when(cond, F.lit(i))
    return df.withColumn(cluster, choice).drop(*tmp)


def cluster_cost(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]]
                 ) -> DataFrame:
    """Within-set sum of squared distances to the nearest centre, as one row ``cost``."""
    assigned = assign_nearest(df, cols, centres)
    return assigned.agg(F.coalesce(F.sum("sqdist"), F.lit(0.0)).alias("cost"))


def cluster_profile(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]]
                    ) -> DataFrame:
    """(cluster, feature, center, size) for every centre and feature; size 0 if empty.

    Sizes come from one aggregation of conditional counts, so every cluster gets a row
    without joining against a list of clusters.
    """
    assigned = assign_nearest(df, cols, centres)
    sizes = assigned.agg(*[F.count_if(F.col("cluster") == i).alias(f"n{i}")
                           for i in range(len(centres))])
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("cluster"), F.lit(c).alias("feature"),
                 F.lit(float(v)).alias("center"), F.col(f"n{i}").alias("size"))
        for i, centre in enumerate(centres) for c, v in zip(cols, centre)]))
    return sizes.select(cells.alias("p")).select("p.*")


def flag_center_anomalies(profile: DataFrame, bound: float = 5.0) -> DataFrame:
    """Centre coordinates strictly above ``bound`` or below ``-bound`` (not rows)."""
    return profile.where((F.col("center") > F.lit(bound)) | (F.col("center") < F.lit(-bound)))
