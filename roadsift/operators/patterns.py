"""Sets of column values that many rows share, and how often a flag is set among them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsift.operators.persist import materialize


def frequent_patterns(rows: DataFrame, fields: Sequence[str], flag: str, min_share: float,
                      longest: int = 3) -> DataFrame:
    """(items, rows, flagged) for every set of up to ``longest`` items that ``min_share`` of the rows have.

    An item is a text ``field=value``; -1 and null give none. ``flagged`` counts rows where ``flag``
    is true. Rows with equal values are counted first and then stand for all their copies.

    A pattern cannot be more frequent than its items. So values that are too rare alone are left out before
    the rows are counted by every set of up to ``longest`` fields, all in one aggregation.
    """
    fields = sorted(fields)
    kinds = materialize(rows.select(*[F.when(F.col(f) != -1, F.col(f)).alias(f) for f in fields], flag).groupBy(
        *fields).agg(F.count("*").alias("rows"), F.count_if(flag).alias("flagged")))
    least = (kinds.agg(F.sum("rows")).first()[0] or 0) * min_share

    def counted(df: DataFrame, longest: int) -> DataFrame:
        sets = [list(s) for n in range(1, longest + 1) for s in combinations(fields, n)]
        return df.groupingSets(sets, *fields).agg(
            F.sum("rows").alias("rows"), F.sum("flagged").alias("flagged"),
            (len(fields) - F.bit_count(F.grouping_id())).alias("size")).where(F.col("rows") >= least)

    # At most one value in ``min_share`` of a field is frequent, so the driver can hand them on.
    common: dict[str, list] = {f: [] for f in fields}
    for r in counted(kinds, 1).collect():
        for f in fields:
            if r[f] is not None:
                common[f].append(r[f])
    usable = kinds.select(*[F.when(F.col(f).isin(common[f]), F.col(f)).alias(f) for f in fields], "rows", "flagged")
    items = F.array_compact(F.array(*[F.concat(F.lit(f"{f}="), f) for f in fields]))
    # A group with fewer items than fields is one of rows without a value.
    return counted(usable, min(longest, len(fields))).withColumn("items", items).where(
        F.size("items") == F.col("size")).select("items", "rows", "flagged")
