"""Data-quality checks on the three exports: orphans, repeats, key layout, count mismatches.

Spark's skew-join handling splits the rows of a hot accident key (a pile-up); checks that count
per key combine map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsift.functions.columns import (
    accident_date,
    accident_timestamp,
    is_well_formed_key,
    safe_ratio,
)
from roadsift.plans.reports import current_accidents
from roadsift.sources.tables import read_table

KEY, VEHICLE, CASUALTY = "Accident_Index", "Vehicle_Reference", "Casualty_Reference"
EXPORTS = ("accidents", "vehicles", "casualties")


def orphan_vehicle_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """Vehicle (key, number) pairs whose accident key is absent from accidents, with row counts."""
    vehicles = read_table(spark, base_path, "vehicles")
    pairs = vehicles.groupBy(KEY, VEHICLE).agg(F.count(F.lit(1)).alias("rows"))
    known = read_table(spark, base_path, "accidents").select(KEY).distinct()
    return pairs.join(known, KEY, "left_anti")


def orphan_casualty_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """Casualty rows the study's joins drop, each with the first reason that applies."""
    cas = read_table(spark, base_path, "casualties").select(KEY, VEHICLE, CASUALTY)
    acc = read_table(spark, base_path, "accidents").select(KEY).distinct() \
        .withColumn("_acc", F.lit(True))
    veh = read_table(spark, base_path, "vehicles").select(KEY, VEHICLE).distinct() \
        .withColumn("_veh", F.lit(True))
    # Rows without a key match nothing, so they need no join, which would gather them in one task.
    keyless = cas.where(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key"))
    flagged = cas.where(F.col(KEY).isNotNull()).join(acc, KEY, "left").join(
        veh, [KEY, VEHICLE], "left")
    reason = (F.when(F.col("_acc").isNull(), F.lit("no_accident"))
              .when(F.col("_veh").isNull(), F.lit("no_vehicle")))
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select(KEY, VEHICLE, CASUALTY, "reason").unionByName(keyless)


def repeated_row_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Per export: rows, distinct rows, extra copies and rows occurring more than once."""
    parts = []
    for name in EXPORTS:
        df = read_table(spark, base_path, name)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_copies"),
            F.count_if(F.col("n") > 1).alias("repeated_groups")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def declared_count_mismatch(spark: SparkSession, base_path: str) -> DataFrame:
    """Current accidents whose declared vehicle or casualty count differs from what arrived."""
    current = current_accidents(spark, base_path).select(
        KEY, F.col("Number_of_Vehicles").alias("declared_vehicles"),
        F.col("Number_of_Casualties").alias("declared_casualties"))
    vrefs = read_table(spark, base_path, "vehicles").select(KEY, VEHICLE).distinct() \
        .groupBy(KEY).agg(F.count(VEHICLE).alias("vehicle_refs"))
    crefs = read_table(spark, base_path, "casualties").select(KEY, CASUALTY).distinct() \
        .groupBy(KEY).agg(F.count(CASUALTY).alias("casualty_refs"))
    out = current.join(vrefs, KEY, "left").join(crefs, KEY, "left").select(
        KEY, "declared_vehicles",
        F.coalesce(F.col("vehicle_refs"), F.lit(0)).alias("vehicle_refs"),
        "declared_casualties",
        F.coalesce(F.col("casualty_refs"), F.lit(0)).alias("casualty_refs"))
    differs = (~F.col("declared_vehicles").eqNullSafe(F.col("vehicle_refs"))) | \
        (~F.col("declared_casualties").eqNullSafe(F.col("casualty_refs")))
    return out.where(differs)


def severity_casualty_mismatch(spark: SparkSession, base_path: str) -> DataFrame:
    """Current accidents whose severity differs from the gravest severity of their casualties."""
    current = current_accidents(spark, base_path).where(
        F.col("Accident_Severity").isNotNull()).select(KEY, "Accident_Severity")
    gravest = read_table(spark, base_path, "casualties").where(F.col(KEY).isNotNull()) \
        .groupBy(KEY).agg(F.min("Casualty_Severity").alias("gravest"),
                          F.count(F.lit(1)).alias("casualty_rows"))
    return current.join(gravest, KEY).where(
        ~F.col("Accident_Severity").eqNullSafe(F.col("gravest"))).select(
        KEY, "Accident_Severity", "gravest", "casualty_rows")


def accident_key_format_check(spark: SparkSession, base_path: str) -> DataFrame:
    """Per export: rows, null keys and non-null keys not in the 16-character layout."""
    parts = []
    for name in EXPORTS:
        k = F.col(KEY)
        parts.append(read_table(spark, base_path, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(k.isNull()).alias("null_keys"),
            F.count_if(k.isNotNull() & ~is_well_formed_key(k)).alias("malformed_keys")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def hot_accident_keys(spark: SparkSession, base_path: str, top: int = 10) -> DataFrame:
    """The accident keys with the most vehicle rows (ties by key), with their share of rows."""
    vehicles = read_table(spark, base_path, "vehicles").select(KEY)
    total = vehicles.select(F.count(F.lit(1))).scalar()
    counts = vehicles.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("vehicle_rows"))
    ranked = counts.orderBy(F.col("vehicle_rows").desc(), F.col(KEY).asc()).limit(top)
    # At most ``top`` rows remain after the distributed top-k, so one ordered window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("vehicle_rows").desc(), F.col(KEY).asc()))
    return ranked.select(rank.alias("rank"), KEY, "vehicle_rows",
                         (F.col("vehicle_rows") / total).alias("share"))


# The eight accident-record study features audited for the missing code.
AUDITED_FEATURES = (
    "Number_of_Vehicles", "Number_of_Casualties", "First_Road_Class", "Speed_limit",
    "Junction_Detail", "Light_Conditions", "Urban_or_Rural_Area",
    "Did_Police_Officer_Attend_Scene_of_Accident",
)


def sentinel_rate_by_force(spark: SparkSession, base_path: str) -> DataFrame:
    """Per police force: accident rows, rows with a -1 in any audited feature, and the share."""
    acc = read_table(spark, base_path, "accidents")
    incomplete = None
    for c in AUDITED_FEATURES:
        cond = F.coalesce(F.col(c) == F.lit(-1), F.lit(False))
        incomplete = cond if incomplete is None else incomplete | cond
    out = acc.groupBy("Police_Force").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(incomplete).alias("incomplete_rows"))
    return out.withColumn("share", safe_ratio("incomplete_rows", "rows"))


def accident_timestamp_normalization(spark: SparkSession, base_path: str) -> DataFrame:
    """Every accident row's parsed date, timestamp, and whether the weekday code agrees."""
    acc = read_table(spark, base_path, "accidents")
    d = accident_date("Date")
    dated = acc.select(KEY, "loaded_at", "Time", "Day_of_Week", d.alias("accident_date"))
    return dated.select(
        KEY, "loaded_at", "accident_date",
        accident_timestamp("accident_date", "Time").alias("accident_at"),
        F.when(F.col("accident_date").isNotNull(),
               F.coalesce(F.col("Day_of_Week") == F.dayofweek("accident_date"), F.lit(False)))
        .alias("weekday_ok"))


def late_delivery_report(spark: SparkSession, base_path: str, late_days: int = 30) -> DataFrame:
    """Per accident month: distinct deliveries, those arriving over 30 days late, and the share."""
    acc = read_table(spark, base_path, "accidents").distinct()
    dated = acc.select("loaded_at", accident_date("Date").alias("d")).where(
        F.col("d").isNotNull())
    due = F.col("d").cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days))
    out = dated.groupBy(F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("loaded_at") > due).alias("late"))
    return out.withColumn("late_share", safe_ratio("late", "deliveries"))
