"""Column statistics over whole tables: modes, label correlations, sentinel audits, summaries.

Each statistic is one aggregation over all requested columns (never one job per column), and
results come back as long tables ``(column, ...)`` so they can be joined, written or compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long(df: DataFrame, cols: Sequence[str], value_name: str) -> DataFrame:
    """Unpivot ``cols`` into (column, value) rows, keeping every row."""
    return df.unpivot([], list(cols), "column", value_name)


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, rows) for every value of every column, null included.

    The unpivot and the partial count run in one stage, so only one row per distinct
    (column, value) per task is shuffled.
    """
    return (_long(df.select(*[F.col(c).cast("int").alias(c) for c in cols]), cols, "value")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


def column_modes(df: DataFrame, cols: Sequence[str], sentinel: int = -1) -> DataFrame:
    """Most frequent value of each column, two ways, in one pass.

    ``mode_valid`` ignores ``sentinel`` and null (ties to the smaller value; null when the
    column has no such value) and ``valid_rows`` counts rows holding it (0 if none).
    ``mode_any`` counts the sentinel and null as values (ties to the smaller value, null
    smallest).
    """
    freq = value_frequencies(df, cols)
    valid = F.col("value").isNotNull() & (F.col("value") != F.lit(sentinel))
    best_valid = F.max(F.when(valid, F.struct(F.col("rows"), (-F.col("value")).alias("neg"),
                                              F.col("value"))))
    best_any = F.max(F.struct(F.col("rows"), F.col("value").isNull().alias("is_null"),
                              (-F.coalesce(F.col("value"), F.lit(0))).alias("neg"),
                              F.col("value")))
    modes = freq.groupBy("column").agg(best_valid.alias("v"), best_any.alias("a"))
    return modes.select(
        "column",
        F.col("v.value").alias("mode_valid"),
        F.coalesce(F.col("v.rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.col("a.value").alias("mode_any"),
    )


def collect_modes(df: DataFrame, cols: Sequence[str], sentinel: int = -1,
                  count_sentinel: bool = False) -> dict[str, int | None]:
    """Modes as a small driver-side dict (one value per column), for use as literals."""
    field = "mode_any" if count_sentinel else "mode_valid"
    return {r["column"]: r[field] for r in column_modes(df, cols, sentinel).collect()}


def usual_values(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Each column's most frequent value that is neither null nor negative; 0 without any."""
    usable = df.select(*[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in cols])
    return {c: mode or 0 for c, mode in collect_modes(usable, cols).items()}


def target_correlations(df: DataFrame, target: str, cols: Sequence[str],
                        nulls: str = "zero") -> DataFrame:
    """Pearson correlation of each column with ``target`` as (column, r), in one aggregation.

    ``nulls='zero'`` reads a null as 0 (like ``DataFrame.stat.corr`` on nullable data);
    ``nulls='pairwise'`` uses only rows where both values are present. ``r`` is null when a side
    has zero variance or fewer than two rows.
    """
    if nulls not in ("zero", "pairwise"):
        raise ValueError("nulls must be 'zero' or 'pairwise'")

    def pair(c: str):
        x, y = F.col(c).cast("double"), F.col(target).cast("double")
        if nulls == "zero":
            return F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
        both = x.isNotNull() & y.isNotNull()
        return F.when(both, x), F.when(both, y)

    def pearson(c: str):
        # covar / (sd * sd) with try_divide: a constant side gives null instead of raising a
        # division by zero (corr does raise under ANSI mode).
        x, y = pair(c)
        return F.try_divide(F.covar_pop(y, x), F.stddev_pop(y) * F.stddev_pop(x))

    wide = df.agg(*[pearson(c).alias(c) for c in cols])
    return _long(wide, cols, "r").select(
        "column", F.when(~F.isnan("r"), F.col("r")).alias("r"))


def select_by_correlation(correlations: DataFrame, threshold: float = 0.14,
                          exclude: Sequence[str] = ()) -> DataFrame:
    """Rows of a correlation table whose ``abs(r)`` is strictly above ``threshold``."""
    out = correlations.where(F.abs(F.col("r")) > F.lit(threshold))
    return out.where(~F.col("column").isin(*exclude)) if exclude else out


def sentinel_counts(df: DataFrame, cols: Sequence[str], sentinel: int = -1) -> DataFrame:
    """(column, sentinel_rows, null_rows) for each column, in one aggregation."""
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c) == F.lit(sentinel)).alias(f"s_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"s_{c}").alias("sentinel_rows"),
                 F.col(f"n_{c}").alias("null_rows"))
        for c in cols]))
    return wide.select(stack.alias("s")).select("s.*")


def feature_summary(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Per ``group`` value and column: rows (non-null), mean, population stddev, min, max."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x.cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(x.cast("double")).alias(f"s_{c}"),
                 F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    wide = df.groupBy(group).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("rows"),
                 F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("stddev"),
                 F.col(f"lo_{c}").cast("int").alias("min_value"),
                 F.col(f"hi_{c}").cast("int").alias("max_value"))
        for c in cols]))
    return wide.select(F.col(group), stack.alias("s")).select(group, "s.*")
