"""K-means on the training rows' 11 unscaled features, and profiles against fixed centres.

The fixed centres are data-defined (mean feature vector of label-0 rows, of label-1 rows and of
all rows), which makes cost, sizes and flags exactly checkable; the k-means report fits its
own centres (k = 3, seed 1234, at most 20 rounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators.cluster import (
    assign_nearest,
    cluster_cost,
    cluster_profile,
    fit_kmeans,
    flag_center_anomalies,
)
from roadsift.operators.persist import fixed_layout
from roadsift.operators.prepare import assemble_features
from roadsift.plans import study as S

K = 3
KMEANS_SEED = 1234
MAX_ROUNDS = 20
ANOMALY_BOUND = 5.0


def points_of(table: DataFrame) -> DataFrame:
    """Training rows of a cleaned table with all 11 features present."""
    return table.where(F.col("is_train")).dropna(subset=S.FEATURES)


def training_points(spark: SparkSession, base_path: str) -> DataFrame:
    """Training rows of the cleaned table with all 11 features present."""
    return points_of(S.feature_table(spark, base_path))


def fixed_centres(points: DataFrame) -> list[list[float]]:
    """Mean feature vectors of label 0, label 1 and all rows (one rollup pass)."""
    means = points.rollup(S.LABEL).agg(*[F.avg(F.col(c).cast("double")).alias(c)
                                         for c in S.FEATURES])
    rows = {(-1 if r[S.LABEL] is None else r[S.LABEL]): r for r in means.collect()}
    wanted = [0, 1, -1]  # label 0, label 1, then the grand total row of the rollup
    return [[float(rows[w][c]) if w in rows and rows[w][c] is not None else 0.0
             for c in S.FEATURES] for w in wanted]


def cluster_cost_fixed_centres(spark: SparkSession, base_path: str) -> DataFrame:
    """Sum of squared distances of training rows to the nearest fixed centre."""
    points = training_points(spark, base_path)
    return cluster_cost(points, S.FEATURES, fixed_centres(points))


def cluster_profile_fixed_centres(spark: SparkSession, base_path: str) -> DataFrame:
    """(cluster, feature, center, size) for the three fixed centres."""
    points = training_points(spark, base_path)
    return cluster_profile(points, S.FEATURES, fixed_centres(points))


def centre_anomaly_flags(spark: SparkSession, base_path: str) -> DataFrame:
    """Fixed-centre coordinates beyond plus or minus 5."""
    points = training_points(spark, base_path)
    profile = cluster_profile(points, S.FEATURES, fixed_centres(points))
    return flag_center_anomalies(profile, ANOMALY_BOUND).select("cluster", "feature", "center")


def fitted_centres(points: DataFrame) -> list[list[float]]:
    laid_out = fixed_layout(points.select(*S.ROW_KEYS, *S.FEATURES), [*S.ROW_KEYS, *S.FEATURES])
    model = fit_kmeans(assemble_features(laid_out, S.FEATURES), K, KMEANS_SEED, MAX_ROUNDS)
    return [list(map(float, c)) for c in model.clusterCenters()]


def fatality_kmeans_report(spark: SparkSession, base_path: str) -> DataFrame:
    """K-means centres with sizes, total squared error and the +-5 coordinate flags."""
    return kmeans_report(training_points(spark, base_path))


def kmeans_report(points: DataFrame) -> DataFrame:
    """(cluster, feature, center, size, cost, flagged) of a k-means fit on ``points``."""
    centres = fitted_centres(points)
    profile = cluster_profile(points, S.FEATURES, centres)
    cost = cluster_cost(points, S.FEATURES, centres).select("cost").scalar()
    bound = F.lit(ANOMALY_BOUND)
    return profile.select("cluster", "feature", "center", "size", cost.alias("cost"),
                          ((F.col("center") > bound) | (F.col("center") < -bound))
                          .alias("flagged"))


def kmeans_cluster_assignments(spark: SparkSession, base_path: str) -> DataFrame:
    """Each training row's k-means cluster and Euclidean distance to its centre."""
    points = training_points(spark, base_path)
    assigned = assign_nearest(points, S.FEATURES, fitted_centres(points))
    return assigned.select(*S.ROW_KEYS, "cluster", F.sqrt("sqdist").alias("distance"))
