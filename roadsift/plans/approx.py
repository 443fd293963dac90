"""Approximate aggregates with stated error: distinct counts (HyperLogLog++) and quantiles.

Both sketches merge map-side, so they cost one shuffle of small sketch states, not of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.functions.columns import normalise_code_text
from roadsift.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch; the estimate stays well inside a
# 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accidents_by_authority(spark: SparkSession, base_path: str) -> DataFrame:
    """Estimated distinct accident keys per normalised highway authority."""
    acc = read_table(spark, base_path, "accidents")
    return acc.groupBy(normalise_code_text("Local_Authority_Highway").alias("authority")).agg(
        F.approx_count_distinct("Accident_Index", rsd=DISTINCT_RSD).alias("approx_accidents"))


def approx_casualty_age_quantiles(spark: SparkSession, base_path: str) -> DataFrame:
    """Median, 90th and 99th percentile casualty age per casualty severity (-1 ages left out)."""
    cas = read_table(spark, base_path, "casualties")
    ages = cas.where(F.col("Age_of_Casualty").isNotNull() & (F.col("Age_of_Casualty") != -1))
    q = F.percentile_approx("Age_of_Casualty", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = ages.groupBy("Casualty_Severity").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("Casualty_Severity", "rows", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))
