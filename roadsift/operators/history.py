"""Delivery history: the current record per key, and the state as of a cut-off.

Accident records are re-delivered (exact copies) and revised (a later ``loaded_at``). The
current table keeps, per key, the latest delivery plus how many distinct deliveries were seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "Accident_Index", order_col: str = "loaded_at",
                   count_col: str | None = "deliveries") -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order_col``.

    Rows equal in (key, order_col) must be copies of each other. ``count_col`` (if given) counts
    distinct ``order_col`` values of the key, so exact copies count once.

    Planned as one shuffle on ``key`` and one sort: a ranking window and a partition-wide max
    share the partitioning and ordering, so no second exchange or sort is added. Records
    wider than fixed-width types would otherwise force a two-exchange sort aggregation.
    """
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy(F.col(order_col).desc())
    ranked = df.where(F.col(key).isNotNull()).withColumns({
        "_rn": F.row_number().over(ordered),
        "_dr": F.dense_rank().over(ordered),
    })
    if count_col:
        ranked = ranked.withColumn(count_col, F.max("_dr").over(by_key).cast("bigint"))
    return ranked.where(F.col("_rn") == 1).drop("_rn", "_dr")


def state_as_of(df: DataFrame, cutoff: str, key: str = "Accident_Index",
                order_col: str = "loaded_at", count_col: str = "deliveries") -> DataFrame:
    """The current table as it stood at ``cutoff``: only rows with ``order_col <= cutoff`` count.

    The cut-off filter is pushed into the Parquet scan.
    """
    bound = F.lit(cutoff).cast(df.schema[order_col].dataType)
    return latest_per_key(df.where(F.col(order_col) <= bound), key, order_col, count_col)
