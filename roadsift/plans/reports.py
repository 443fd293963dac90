"""Descriptive reports over the current accident records and their vehicles and casualties.

"Current accidents" are the latest delivery per accident key (revisions replace earlier
deliveries; exact re-deliveries count once). Joins of vehicles to accidents pre-aggregate the
vehicle side per (accident key, group) first, so a pile-up collapses map-side before any
shuffle, and the join to the current accidents is one row per key on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.functions.columns import (
    accident_date,
    fatal_flag,
    hour_of_day,
    normalise_code_text,
    safe_ratio,
)
from roadsift.functions.text import normalise_make
from roadsift.operators.history import latest_per_key
from roadsift.sources.tables import read_table

KEY = "Accident_Index"


def current_accidents(spark: SparkSession, base_path: str) -> DataFrame:
    """Latest delivery per accident key with its count of distinct deliveries."""
    return latest_per_key(read_table(spark, base_path, "accidents"))


def _fatality_rates(current: DataFrame, group: Sequence) -> DataFrame:
    out = current.groupBy(*group).agg(F.count(F.lit(1)).alias("accidents"),
                                      F.sum(fatal_flag()).cast("bigint").alias("fatal"))
    return out.withColumn("fatal_share", safe_ratio("fatal", "accidents"))


def fatality_rate_by_speed_limit(spark: SparkSession, base_path: str) -> DataFrame:
    """Current accidents and fatal share per posted speed limit (null its own group)."""
    return _fatality_rates(current_accidents(spark, base_path), ["Speed_limit"])


def fatality_rate_by_light_and_area(spark: SparkSession, base_path: str) -> DataFrame:
    """Current accidents and fatal share per (light condition, urban or rural area)."""
    return _fatality_rates(current_accidents(spark, base_path),
                           ["Light_Conditions", "Urban_or_Rural_Area"])


def fatality_rate_by_highway_authority(spark: SparkSession, base_path: str) -> DataFrame:
    """Current accidents and fatal share per highway authority, codes trimmed and upper-cased."""
    current = current_accidents(spark, base_path).withColumn(
        "authority", normalise_code_text("Local_Authority_Highway"))
    return _fatality_rates(current, ["authority"])


def monthly_severity_trend(spark: SparkSession, base_path: str) -> DataFrame:
    """Current accidents per calendar month (both date layouts) and severity."""
    current = current_accidents(spark, base_path).withColumn("_d", accident_date("Date"))
    return current.where(F.col("_d").isNotNull()).groupBy(
        F.date_format("_d", "yyyy-MM").alias("month"), "Accident_Severity").agg(
        F.count(F.lit(1)).alias("accidents"))


def hourly_accident_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Current accidents and fatal share per hour of day (null when the time is unusable)."""
    current = current_accidents(spark, base_path).withColumn("hour", hour_of_day("Time"))
    return _fatality_rates(current, ["hour"])


def _vehicle_fatality(spark: SparkSession, base_path: str, group: Sequence[str]) -> DataFrame:
    vehicles = read_table(spark, base_path, "vehicles").distinct()
    per_key = vehicles.groupBy(KEY, *group).agg(F.count(F.lit(1)).alias("n"))
    fatal = current_accidents(spark, base_path).select(KEY, fatal_flag().alias("fatal"))
    joined = per_key.join(fatal, KEY)
    out = joined.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("vehicles"),
        F.sum(F.col("n") * F.col("fatal")).cast("bigint").alias("fatal_vehicles"))
    return out.withColumn("fatal_share", safe_ratio("fatal_vehicles", "vehicles"))


def driver_age_band_fatality(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct vehicles in current accidents per driver age band, and their fatal share."""
    return _vehicle_fatality(spark, base_path, ["Age_Band_of_Driver"])


def vehicle_type_fatality(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct vehicles in current accidents per (vehicle type, skidding code), fatal share."""
    return _vehicle_fatality(spark, base_path, ["Vehicle_Type", "Skidding_and_Overturning"])


def vehicle_make_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Vehicles per normalised make (NFC, trimmed, spaces collapsed, upper-cased).

    Raw spellings are counted first, so the Python normaliser only sees distinct spellings.
    """
    raw = read_table(spark, base_path, "vehicles").groupBy("make").agg(
        F.count(F.lit(1)).alias("n"))
    keyed = raw.withColumn("make_key", normalise_make(F.col("make")))
    return keyed.groupBy("make_key").agg(F.sum("n").cast("bigint").alias("vehicles"),
                                         F.count("make").alias("spellings"))


# Coded accident columns described by value, in reading order.
CODED_FIELDS = (
    "Light_Conditions", "Urban_or_Rural_Area", "Did_Police_Officer_Attend_Scene_of_Accident",
    "First_Road_Class", "Junction_Detail", "Road_Type", "Weather_Conditions",
    "Road_Surface_Conditions",
)


def coded_class_distribution(spark: SparkSession, base_path: str) -> DataFrame:
    """Per coded field and code of current accidents: label text, accidents, fatal share."""
    current = current_accidents(spark, base_path).select(
        *CODED_FIELDS, fatal_flag().alias("fatal"))
    long = current.unpivot(["fatal"], list(CODED_FIELDS), "field_name", "code")
    counts = long.groupBy("field_name", "code").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("fatal").cast("bigint").alias("fatal"))
    labels = read_table(spark, base_path, "code_labels").dropDuplicates(["field_name", "code"])
    out = counts.join(labels, ["field_name", "code"], "left")
    return out.select("field_name", F.col("code").cast("int").alias("code"), "label",
                      "accidents", "fatal", safe_ratio("fatal", "accidents").alias("fatal_share"))


def casualty_severity_by_class(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct casualties per casualty class by severity, with the fatal share."""
    cas = read_table(spark, base_path, "casualties").distinct()
    sev = F.col("Casualty_Severity")
    out = cas.groupBy("Casualty_Class").agg(
        F.count(F.lit(1)).alias("casualties"), F.count_if(sev == 1).alias("fatal"),
        F.count_if(sev == 2).alias("serious"), F.count_if(sev == 3).alias("slight"))
    return out.withColumn("fatal_share", safe_ratio("fatal", "casualties"))
