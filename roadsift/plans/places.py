"""Where and under which conditions accidents happen and kill: black spots and condition patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators.patterns import frequent_patterns
from roadsift.operators.persist import materialize
from roadsift.operators.proximity import chained_groups
from roadsift.plans.reports import current_accidents

KEY = "Accident_Index"
CONDITIONS = ["First_Road_Class", "Junction_Detail", "Light_Conditions", "Road_Surface_Conditions",
              "Road_Type", "Speed_limit", "Urban_or_Rural_Area", "Weather_Conditions"]


def accident_blackspots(spark: SparkSession, base_path: str, radius: float = 50.0) -> DataFrame:
    """The black spot of every located accident, with the spot's accidents and fatal accidents.

    A spot holds all accidents that chains of neighbours link, at most ``radius`` metres apart each. It is
    named after its smallest accident key.
    """
    return blackspots(current_accidents(spark, base_path), radius)


def blackspots(accidents: DataFrame, radius: float) -> DataFrame:
    """(Accident_Index, spot, spot_accidents, spot_fatal) for accidents with both coordinates."""
    located = materialize(accidents.select(KEY, "Longitude", "Latitude", "Accident_Severity"))
    grouped = materialize(chained_groups(located, radius).select(KEY, "Accident_Severity", "group"))
    spots = grouped.groupBy("group").agg(
        F.min(KEY).alias("spot"), F.count("*").alias("spot_accidents"),
        F.count_if(F.col("Accident_Severity") == 1).alias("spot_fatal"))
    return grouped.join(spots, "group").select(KEY, "spot", "spot_accidents", "spot_fatal")


def fatal_condition_patterns(spark: SparkSession, base_path: str, min_share: float = 0.005) -> DataFrame:
    """Combinations of up to three conditions, with their fatal share and its ratio to the overall one."""
    rated = current_accidents(spark, base_path).where("Accident_Severity IS NOT NULL").select(
        *CONDITIONS, (F.col("Accident_Severity") == 1).alias("fatal"))
    overall = rated.agg(F.avg(F.col("fatal").cast("int")).alias("share")).first().share
    share = F.col("flagged") / F.col("rows")
    return frequent_patterns(rated, CONDITIONS, "fatal", min_share).select(
        F.array_join("items", ";").alias("pattern"), F.size("items").alias("items"),
        F.col("rows").alias("accidents"), F.col("flagged").alias("fatal"), share.alias("fatal_share"),
        F.try_divide(share, F.lit(overall).cast("double")).alias("lift"))
