"""Ingest the three accident exports: declared types, quarantine of unusable keys, typed tables.

Each export is read once and written once, partitioned by ``ingest_outcome``: good rows land in
``<out>/<run>/<table>/ingest_outcome=ok`` and quarantined rows in sibling partitions named for the
reason. A run that is complete replaces the one before as the tables that readers see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators.versions import publish, published
from roadsift.settings import scratch_path
from roadsift.sources.tables import EXPORT_SCHEMAS, ORIGINAL_NAMES, scan_csv

EXPORTS = ("accidents", "vehicles", "casualties")
OK = "ok"


def quarantine_reason(df: DataFrame, table: str):
    """Why a row is unusable (bad accident key, null vehicle number, unreadable value), else ``ok``."""
    key = F.col("Accident_Index")
    reason = F.when(key.isNull(), F.lit("null_accident_key")) \
        .when(F.trim(F.regexp_replace(key, r"\s", " ")) == "", F.lit("blank_accident_key"))
    if table != "accidents":
        reason = reason.when(F.col("Vehicle_Reference").isNull(),
                             F.lit("null_vehicle_reference"))
    if "unreadable" in df.columns:
        reason = reason.when(F.col("unreadable").isNotNull(), F.lit("unreadable_value"))
    return reason.otherwise(F.lit(OK))


def ingest_exports(spark: SparkSession, exports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write typed, quarantined tables for each export and return per-table row counts.

    The rows of ``exports`` are counted when the result is read, so a caller who ignores it reads them once.
    """
    parts, run = [], f"run-{uuid.uuid4().hex}"
    for table in EXPORTS:
        df = exports[table]
        tagged = df.withColumn("ingest_outcome", quarantine_reason(df, table))
        path = f"{out_dir}/{run}/{table}"
        tagged.write.mode("errorifexists").partitionBy("ingest_outcome").parquet(path)
        parts.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_read")).crossJoin(
            spark.read.parquet(path).agg(
                F.count_if(F.col("ingest_outcome") == OK).alias("rows_written"),
                F.count_if(F.col("ingest_outcome") != OK).alias("rows_quarantined"))))
    publish(spark, out_dir, dict.fromkeys(EXPORTS, run))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def written_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The typed, good rows of one export, from the latest complete run."""
    run = published(spark, out_dir)[table]
    return spark.read.schema(EXPORT_SCHEMAS[table]).parquet(
        f"{out_dir}/{run}/{table}/ingest_outcome={OK}")


def column_totals(rows: DataFrame, table: str) -> DataFrame:
    """Control totals of a written export, to compare with its sender's, one row for each column.

    ``header`` is the column's name in the files; ``filled`` counts values and ``total`` adds them up, texts by
    their length. It is null for times and for columns without values.
    """
    headers = {ours: theirs for theirs, ours in ORIGINAL_NAMES.items()}

    def total(name: str, kind: str) -> Column:
        if kind == "timestamp_ntz":
            return F.lit(None).cast("double")
        return F.sum(F.length(name) if kind == "string" else F.col(name)).cast("double")

    sums = rows.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(c).alias("filled"), total(c, kind).alias("total")).alias(c) for c, kind in rows.dtypes])
    return sums.select("rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(headers.get(c, c)).alias("header"), F.col(c).alias("sums"))
        for c in rows.columns]))).select(
        F.lit(table).alias("table_name"), "column_name", "header", "rows", "sums.filled", "sums.total")


def load_csv_exports(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Load the exports from the CSV folders ``accidents``, ``vehicles`` and ``casualties`` under ``source``.

    Typed tables and quarantined rows go to ``out_dir``, as in ``ingest_exports``: loading again replaces what
    readers see. Returns the control totals of the loaded rows.
    """
    ingest_exports(spark, {t: scan_csv(spark, f"{source}/{t}", EXPORT_SCHEMAS[t]) for t in EXPORTS}, out_dir)
    parts = [column_totals(written_table(spark, out_dir, t), t) for t in EXPORTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_exports(spark: SparkSession, base_path: str, fmt: str = "parquet"
                 ) -> dict[str, DataFrame]:
    """The exports under ``base_path`` (``<table>.parquet`` or ``<table>.csv``), keys as text."""
    if fmt == "csv":
        return {t: scan_csv(spark, f"{base_path}/{t}.csv", EXPORT_SCHEMAS[t]) for t in EXPORTS}
    return {t: spark.read.schema(EXPORT_SCHEMAS[t]).parquet(f"{base_path}/{t}.parquet")
            for t in EXPORTS}


def ingest_accident_exports(spark: SparkSession, base_path: str,
                            out_dir: str | None = None) -> DataFrame:
    """Ingest the exports under ``base_path`` into ``out_dir``; return row counts."""
    out = out_dir or scratch_path(spark, "ingest")
    return ingest_exports(spark, read_exports(spark, base_path), out)
