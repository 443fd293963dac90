"""Row counts, for jobs that compose them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One-row table with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))
