"""Cutting lineage and writing results to the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and read it back.

    Later actions start from the written files instead of replaying the joins, and a lost
    executor costs nothing already written. Requires ``spark.checkpoint.dir``.
    """
    return df.checkpoint(eager=True)


def fixed_layout(df: DataFrame, cols: list[str], rows_per_part: int = 50_000) -> DataFrame:
    """The same rows, dealt to partitions and ordered by their values in ``cols`` alone.

    Model fits draw their random rows partition by partition and add up numbers in that order. Laid out
    like this, equal rows give equal models on any cluster and with any number of shuffle partitions.
    ``df`` is read twice, so it should be a written table.
    """
    parts = -(-max(df.count(), 1) // rows_per_part)
    return df.repartition(parts, *cols).sortWithinPartitions(*cols)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return a reader over it.

    The folder must not exist: each run writes its own complete snapshot, so a re-run never
    appends to or mixes with an earlier output, and nothing earlier is deleted.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
