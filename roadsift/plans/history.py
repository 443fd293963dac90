"""The current accidents table: merged from deliveries, and rebuilt as of a past cut-off.

The persistent table keeps the times of each accident's deliveries, so applying the same rows again, in
any order or batching, leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from roadsift.operators.history import state_as_of
from roadsift.operators.versions import has_batch, merged_buckets, publish, stored_rows
from roadsift.settings import scratch_path
from roadsift.sources.tables import ACCIDENTS_SCHEMA, read_table

KEY, LOADED = "Accident_Index", "loaded_at"
ACCIDENT_COLUMNS = [f.name for f in ACCIDENTS_SCHEMA.fields]
_STORED = StructType([*ACCIDENTS_SCHEMA.fields,
                      StructField("seen", ArrayType(ACCIDENTS_SCHEMA[LOADED].dataType))])


def _latest(rows: DataFrame, together: list[str]) -> DataFrame:
    """Each key's latest delivery, with the times of all."""
    of_key = Window.partitionBy(*together)
    return rows.withColumns({
        "seen": F.array_distinct(F.flatten(F.collect_list("seen").over(of_key))),
        "place": F.row_number().over(of_key.orderBy(F.desc(LOADED)))}).where("place = 1")


def merge_deliveries(spark: SparkSession, table_root: str, batch: DataFrame, buckets: int = 64,
                     batch_id: int | None = None) -> DataFrame:
    """Merge a batch of accident deliveries into the current table under ``table_root``.

    Returns the current table after the merge: one row per key with the latest delivery's
    columns and ``deliveries``, the number of distinct deliveries merged for the key. A batch whose number has
    been merged before is passed over.
    """
    if not has_batch(spark, table_root, batch_id):
        fresh = batch.dropDuplicates([KEY, LOADED]).withColumn("seen", F.array(LOADED))
        publish(spark, table_root,
                merged_buckets(spark, table_root, _STORED, fresh, KEY, _latest, buckets), batch_id)
    return stored_rows(spark, table_root, _STORED).select(
        *ACCIDENT_COLUMNS, F.size("seen").cast("bigint").alias("deliveries"))


def accident_current_upsert(spark: SparkSession, base_path: str,
                            table_root: str | None = None) -> DataFrame:
    """Merge every accident delivery into a (new) persistent current table and return it."""
    root = table_root or scratch_path(spark, "accident_current")
    return merge_deliveries(spark, root, read_table(spark, base_path, "accidents"))


def accident_state_as_of(spark: SparkSession, base_path: str,
                         cutoff: str = "2018-01-01 00:00:00") -> DataFrame:
    """The current accidents table as it stood at ``cutoff`` (deliveries loaded by then)."""
    acc = read_table(spark, base_path, "accidents")
    return state_as_of(acc, cutoff, KEY, LOADED, "deliveries").select(
        *ACCIDENT_COLUMNS, "deliveries")
