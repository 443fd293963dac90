"""Streaming jobs over the accident delivery stream (files arriving in a folder).

Every job keeps its progress in a checkpoint folder, so it can be stopped and restarted at any point: a
restart resumes after the last committed micro-batch. Jobs whose result changes merge each micro-batch into
stored tables (see ``operators.versions``), which know the number of their last batch: one that is replayed
after a failure changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from roadsift.functions.columns import accident_date
from roadsift.operators.versions import has_batch, merged_buckets, publish, published, stored_rows
from roadsift.plans.history import merge_deliveries
from roadsift.sources.tables import ACCIDENTS_SCHEMA, CASUALTIES_SCHEMA

KEY, LOADED = "Accident_Index", "loaded_at"
ACCIDENT_COLUMNS = [f.name for f in ACCIDENTS_SCHEMA.fields]
ON_TIME_DAYS = 30


def export_source(base_path: str, name: str) -> str:
    """A path pattern matching exactly ``<base_path>/<name>.parquet`` as a stream source."""
    return f"{base_path.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet delivery files matching ``source`` (a folder or pattern).

    Without ``max_files_per_trigger`` a batch takes all files that wait.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, commit, and stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_stream(spark: SparkSession, source: str, root: str, merge: Callable[[DataFrame, int], object],
                 max_files_per_trigger: int | None = None) -> None:
    """Pass every batch of accident deliveries that waits, and its number, to ``merge``."""
    stream = read_stream(spark, source, ACCIDENTS_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(merge), f"{root}/checkpoint")


# --- Current accidents -------------------------------------------------------------------

def ingest_current_accidents(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold the accident delivery stream into the current table; safe to stop and rerun.

    An older delivery never replaces a newer stored record, and each distinct delivery counts
    once in ``deliveries`` however often it arrives.
    """
    table = f"{root}/current"
    merge_stream(spark, source, root, lambda batch, n: merge_deliveries(
        spark, table, batch, batch_id=n), max_files_per_trigger)
    return merge_deliveries(spark, table, spark.createDataFrame([], ACCIDENTS_SCHEMA))


# --- Distinct deliveries ------------------------------------------------------------------

def dedup_deliveries(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct accident delivery once to a Parquet sink (exactly once)."""
    stream = read_stream(spark, source, ACCIDENTS_SCHEMA, max_files_per_trigger)
    distinct = stream.dropDuplicates([KEY, LOADED])
    writer = distinct.writeStream.outputMode("append").format("parquet") \
        .option("path", f"{root}/distinct")
    run_until_caught_up(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/distinct").select(*ACCIDENT_COLUMNS)


# --- Revisions and fatal alerts ----------------------------------------------------------

_REPORT = StructType().add("at", TimestampNTZType()).add("severity", IntegerType())
_REPORTS = (StructType().add(KEY, StringType()).add("seen", ArrayType(TimestampNTZType()))
            .add("first", _REPORT).add("last", _REPORT).add("fatal_at", TimestampNTZType())
            .add("alerted_in", LongType()))


def merge_reports(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Merge deliveries into the table of what has been reported of each accident, and when.

    ``alerted_in`` is the number of the batch that first reported an accident as fatal. It never changes, so
    the accidents of a batch are its alerts, and each accident is in one of them.
    """
    if has_batch(spark, root, batch_id):
        return

    def merged(rows: DataFrame, together: list[str]) -> DataFrame:
        return rows.groupBy(*together).agg(
            F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"), F.min("first").alias("first"),
            F.max("last").alias("last"), F.min("fatal_at").alias("fatal_at"),
            F.min("alerted_in").alias("alerted_in")).withColumn("alerted_in", F.coalesce(
                "alerted_in", F.when(F.col("fatal_at").isNotNull(), F.lit(batch_id).cast("long"))))

    report = F.struct(F.col(LOADED).alias("at"), F.col("Accident_Severity").alias("severity"))
    fresh = batch.select(KEY, F.array(LOADED).alias("seen"), report.alias("first"), report.alias("last"),
                         F.when(F.col("Accident_Severity") == 1, F.col(LOADED)).alias("fatal_at"),
                         F.lit(None).cast("long").alias("alerted_in"))
    publish(spark, root, merged_buckets(spark, root, _REPORTS, fresh, KEY, merged), batch_id)


def _reports(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None) -> DataFrame:
    table = f"{root}/reports"
    merge_stream(spark, source, root, lambda batch, n: merge_reports(spark, table, batch, n),
                 max_files_per_trigger)
    return stored_rows(spark, table, _REPORTS)


def track_revisions(spark: SparkSession, source: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Accidents delivered more than once, with first and latest delivery and severity."""
    return _reports(spark, source, root, max_files_per_trigger).where(F.size("seen") >= 2).select(
        KEY, F.size("seen").cast("bigint").alias("deliveries"), F.col("first.at").alias("first_loaded_at"),
        F.col("last.at").alias("last_loaded_at"), F.col("first.severity").alias("first_severity"),
        F.col("last.severity").alias("last_severity"))


def new_fatal_alerts(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per accident first reported fatal, with deliveries made before that report.

    Deliveries arrive in any order, so times and counts come from all of them, also later ones.
    """
    earlier = F.size(F.filter("seen", lambda t: t < F.col("fatal_at")))
    return _reports(spark, source, root, max_files_per_trigger).where("alerted_in IS NOT NULL").select(
        KEY, F.col("fatal_at").alias("fatal_loaded_at"), earlier.cast("bigint").alias("earlier_deliveries"))


# --- Daily counts -------------------------------------------------------------------------

_COUNTED = StructType().add("at", TimestampNTZType()).add("accident_date", DateType()).add(
    "severity", IntegerType())
_ON_TIME = StructType().add(KEY, StringType()).add("counted", _COUNTED).add("before", _COUNTED).add(
    "stored", BooleanType())
_DAILY = StructType().add("accident_date", DateType()).add("Accident_Severity", IntegerType()).add(
    "accidents", LongType())


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """The daily counts table as the last merged batch left it."""
    folder = published(spark, root).get("daily")
    return spark.read.schema(_DAILY).parquet(f"{root}/{folder}") if folder else spark.createDataFrame([], _DAILY)


def merge_daily_counts(spark: SparkSession, root: str, batch: DataFrame, batch_id: int | None = None) -> None:
    """Bring the daily counts table up to date with a batch of deliveries.

    Each accident's latest on-time delivery is stored. Where a batch changes it, the accident is taken from
    the count that it was in and added to its new one. Deliveries and counts appear together.
    """
    if has_batch(spark, root, batch_id):
        return
    dated = batch.withColumn("accident_date", accident_date("Date"))
    due = F.col("accident_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(ON_TIME_DAYS))
    latest = F.struct(F.col(LOADED).alias("at"), "accident_date", F.col("Accident_Severity").alias("severity"))
    fresh = dated.where(F.col(LOADED) <= due).select(
        KEY, latest.alias("counted"), F.lit(None).cast(_COUNTED).alias("before"), F.lit(False).alias("stored"))

    def merged(rows: DataFrame, together: list[str]) -> DataFrame:
        return rows.groupBy(*together).agg(
            F.max(F.when(F.col("stored"), F.col("counted"))).alias("before"),
            F.max("counted").alias("counted")).withColumn("stored", F.lit(True))

    new = merged_buckets(spark, root, _ON_TIME, fresh, KEY, merged)
    if new:
        moved = spark.read.schema(_ON_TIME).parquet(f"{root}/{next(iter(new.values()))}").where(
            "NOT counted <=> before").select(F.inline(F.array(*[
                F.struct(F.col(f"{c}.accident_date"), F.col(f"{c}.severity").alias("Accident_Severity"),
                         F.lit(n).cast("long").alias("accidents")) for c, n in (("counted", 1), ("before", -1))])))
        folder = f"daily-{uuid.uuid4().hex}"
        daily_counts(spark, root).union(moved.where("accident_date IS NOT NULL")).groupBy(
            "accident_date", "Accident_Severity").agg(F.sum("accidents").alias("accidents")).where(
            "accidents > 0").write.parquet(f"{root}/{folder}")
        new |= {"daily": folder}
    publish(spark, root, new, batch_id)


def daily_severity_counts(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Accidents per (day, severity) from deliveries made within 30 days of the accident."""
    table = f"{root}/counts"
    merge_stream(spark, source, root, lambda batch, n: merge_daily_counts(spark, table, batch, n),
                 max_files_per_trigger)
    return daily_counts(spark, table)


# --- Casualty enrichment ------------------------------------------------------------------

def enrich_casualties(spark: SparkSession, source: str, current_accidents: DataFrame,
                      root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream casualties and append each, joined to its current accident, to a Parquet sink."""
    stream = read_stream(spark, source, CASUALTIES_SCHEMA, max_files_per_trigger)
    acc = current_accidents.select(KEY, "Accident_Severity", "Speed_limit",
                                   "Urban_or_Rural_Area")
    enriched = stream.join(acc, KEY, "inner").select(
        KEY, "Vehicle_Reference", "Casualty_Reference", "Casualty_Severity",
        "Accident_Severity", "Speed_limit", "Urban_or_Rural_Area")
    writer = enriched.writeStream.outputMode("append").format("parquet") \
        .option("path", f"{root}/enriched")
    run_until_caught_up(writer, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/enriched")
