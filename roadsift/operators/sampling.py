"""Sampling and splitting, keyed (reproducible) or with Spark's own seeded samplers.

A keyed draw depends only on a row's key columns, so the chosen rows do not change with
partitioning, file layout, retries or executor loss, and identical rows stay or go together.
Spark's ``sampleBy`` / ``randomSplit`` are offered for the unkeyed variant; their choice of
rows depends on how the data happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsift.functions.columns import keyed_uniform


def _fraction_of(col: str, fractions: Mapping[object, float]) -> Column:
    expr = None
    for value, fraction in fractions.items():
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(float(fraction))) if expr is None else \
            expr.when(cond, F.lit(float(fraction)))
    return expr


def stratified_sample(df: DataFrame, col: str, fractions: Mapping[object, float], seed: int = 0,
                      keys: Sequence[str] | None = None, draw_col: str | None = None) -> DataFrame:
    """Bernoulli sample per stratum of ``col`` without replacement; unlisted strata are dropped.

    With ``keys`` a row is kept when ``keyed_uniform(seed, *keys) < fraction``; the draw can be
    kept as ``draw_col``. Without ``keys`` Spark's ``sampleBy`` is used.
    """
    if keys is None:
        return df.sampleBy(col, dict(fractions), seed)
    draw = keyed_uniform(seed, *keys)
    if draw_col:
        df = df.withColumn(draw_col, draw)
        draw = F.col(draw_col)
    return df.where(draw < _fraction_of(col, fractions))


def rebalance_classes(df: DataFrame, label: str, fractions: Mapping[object, float] | None = None,
                      seed: int = 0, keys: Sequence[str] | None = None,
                      draw_col: str | None = None) -> DataFrame:
    """Undersample the majority class in one pass (default: all of class 0, 2% of class 1)."""
    return stratified_sample(df, label, fractions or {0: 1.0, 1: 0.02}, seed, keys, draw_col)


def mark_split(df: DataFrame, keys: Sequence[str], seed: int = 123, train_fraction: float = 0.7,
               col: str = "is_train") -> DataFrame:
    """Flag rows for training when their keyed draw is below ``train_fraction``."""
    return df.withColumn(col, keyed_uniform(seed, *keys) < F.lit(train_fraction))


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 123,
                     keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete, unstratified split into (train, test).

    With ``keys`` the split is a keyed draw (grouped by those keys; pass only the accident key
    to keep all rows of one accident on one side). Without, Spark's ``randomSplit``.
    """
    if keys is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    fraction = weights[0] / float(sum(weights))
    draw = keyed_uniform(seed, *keys)
    return df.where(draw < fraction), df.where(draw >= fraction)
