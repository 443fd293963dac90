"""Joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all rows is busy: there are fewer than 10,000 such keys.
BUSY_SHARE = 1e-4
BUSY_ROWS = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str, total: int, count_col: str = "n") -> DataFrame:
    """Inner join of ``rows`` with the one row that ``table`` has for each key.

    ``count_col`` of ``table`` says how many of the ``total`` rows have the key. The busy keys, whose number
    is bounded, are sent to every task, so their rows stay where they are instead of meeting in one task.
    ``rows`` is read twice, so it should be a written table or cheap to make.
    """
    busy_at = max(total * BUSY_SHARE, BUSY_ROWS)
    values = [c for c in table.columns if c not in (key, count_col)]
    busy = table.where(F.col(count_col) > busy_at).select(key, F.struct(*values).alias("busy key"))
    sent = rows.join(F.broadcast(busy), key, "left")
    others = sent.where("`busy key` IS NULL").select(*rows.columns).join(
        table.where(F.col(count_col) <= busy_at).select(key, *values), key)
    return sent.where("`busy key` IS NOT NULL").select(*rows.columns, "`busy key`.*").unionByName(others)
