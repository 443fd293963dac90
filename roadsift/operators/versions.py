"""Stored tables that change by merges, each of which readers see in full or not at all.

A table is a folder with parts, such as buckets of keys. A merge writes the parts that it changes to a new
folder. One small file then names the folder of every part, and the newest such file is what readers
follow. A merge that breaks off leaves a folder that nothing names, and can be run again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_FILE = 1_000_000
_BATCH = "batch"


def _newest(spark: SparkSession, root: str) -> int:
    try:
        files = spark.read.schema("part string").parquet(f"{root}/published").inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # nothing has been published yet
            return 0
        raise
    return max((int(v) for f in files for v in re.findall(r"/version=(\d+)/", f)), default=0)


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part of the table under ``root``; empty before the first merge."""
    version = _newest(spark, root)
    if not version:
        return {}
    rows = spark.read.schema("part string, folder string").parquet(f"{root}/published/version={version}")
    return {r.part: r.folder for r in rows.collect()}


def publish(spark: SparkSession, root: str, parts: dict[str, str], batch: int | None = None) -> None:
    """Make the given folders the newest of their parts; other parts stay. One writer at a time.

    Call it once the folders are written in full. ``batch`` is the number of the batch merged with them.
    """
    new = published(spark, root) | parts | ({} if batch is None else {_BATCH: str(batch)})
    spark.createDataFrame(sorted(new.items()), "part string, folder string").coalesce(1).write.mode(
        "append").parquet(f"{root}/published/version={_newest(spark, root) + 1}")


def has_batch(spark: SparkSession, root: str, batch: int | None) -> bool:
    """Whether the batch of this number has been merged already."""
    return batch is not None and int(published(spark, root).get(_BATCH, -1)) >= batch


def stored_rows(spark: SparkSession, root: str, kind: StructType, parts: set[str] | None = None) -> DataFrame:
    """The rows of the table's buckets, or of some of them."""
    folders = [f"{root}/{folder}/bucket={part}" for part, folder in sorted(published(spark, root).items())
               if part.isdigit() and (parts is None or part in parts)]
    return spark.read.schema(kind).parquet(*folders) if folders else spark.createDataFrame([], kind)


def merged_buckets(spark: SparkSession, root: str, kind: StructType, fresh: DataFrame, key: str,
                   merge: Callable[[DataFrame, list[str]], DataFrame], buckets: int = 64) -> dict[str, str]:
    """Merge rows into the table's buckets of keys; returns the new folders, not yet published.

    ``merge`` gets the stored and the fresh rows of the touched buckets, and the columns that hold all rows
    of a key together. Its result must have the columns of ``kind`` and these. A bucket of many rows is
    dealt to several tasks. Keep ``buckets`` the same for a table.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    fresh = fresh.select(*kind.fieldNames()).where(F.col(key).isNotNull())
    sizes = {str(r.bucket): r["count"] for r in fresh.groupBy(bucket).count().collect()}
    if not sizes:
        return {}
    before = stored_rows(spark, root, kind, set(sizes))
    shares = -(-(before.count() + sum(sizes.values())) // (ROWS_PER_FILE * len(sizes)))
    rows = before.unionByName(fresh).select(
        "*", bucket, F.pmod(F.xxhash64(F.lit(1), key), F.lit(shares)).alias("share"))
    folder = f"merge-{uuid.uuid4().hex}"
    merge(rows.repartition("bucket", "share"), ["bucket", "share", key]).select(
        *kind.fieldNames(), "bucket").write.partitionBy("bucket").parquet(f"{root}/{folder}")
    return dict.fromkeys(sizes, folder)
