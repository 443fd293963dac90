"""Choice of features by what they tell about a label beyond the features already chosen."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsift.operators.persist import materialize

# Columns with more values than this are cut into ranges of equally many rows.
FEW_VALUES = 20
RANGES = 10
_PARTS = 64


class Choice(NamedTuple):
    """A chosen column, what it tells about the label in nats, and what it added when chosen."""

    column: str
    information: float
    gain: float


def range_starts(df: DataFrame, cols: Sequence[str]) -> dict[str, list[float]]:
    """The least value of each group of values that count as one, for every column.

    A column with few values keeps them apart. In others a value belongs to the range that the share of
    rows with smaller values gives. Values are counted first, then ranked within parts of a column, so no task
    has to order a whole column.
    """
    counts = materialize(df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).unpivot(
        [], [f"`{c}`" for c in cols], "column", "value").where("value IS NOT NULL").groupBy(
        "column", "value").agg(F.count("*").alias("rows")))
    cuts = counts.groupBy("column").agg(
        F.percentile_approx("value", [i / _PARTS for i in range(1, _PARTS)], 10 * _PARTS).alias("cuts"),
        F.count("*").alias("values"), F.sum("rows").alias("all"))
    parted = counts.join(F.broadcast(cuts), "column").withColumn(
        "part", F.size(F.filter("cuts", lambda x: x < F.col("value")))).drop("cuts")
    before = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    in_part = parted.withColumn("below", F.coalesce(
        F.sum("rows").over(before.partitionBy("column", "part")), F.lit(0)))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("column", "part").agg(F.sum("rows").alias("rows")).select(
        "column", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    ranked = in_part.join(F.broadcast(offsets), ["column", "part"])
    group = F.when(F.col("values") <= FEW_VALUES, F.col("value")).otherwise(
        F.floor(RANGES * (F.col("below") + F.col("offset")) / F.col("all")).cast("double"))
    starts = ranked.groupBy("column", group.alias("group")).agg(F.min("value").alias("start"))
    found: dict[str, list[float]] = {c: [] for c in cols}
    for r in starts.collect():
        found[r.column].append(r.start)
    return {c: sorted(x) for c, x in found.items()}


def _information(cells: Counter) -> float:
    """What x tells about the label given y, in nats, from counts by (x, y, label)."""
    n, of_xy, of_yl, of_y = sum(cells.values()), Counter(), Counter(), Counter()
    for (x, y, label), k in cells.items():
        of_xy[x, y] += k
        of_yl[y, label] += k
        of_y[y] += k
    return sum(k / n * log(k * of_y[y] / (of_xy[x, y] * of_yl[y, label])) for (x, y, label), k in cells.items())


def choose_features(df: DataFrame, cols: Sequence[str], label: str, most: int,
                    least_gain: float = 0.001) -> list[Choice]:
    """Choose up to ``most`` columns, each time the one that adds most to what the chosen ones tell.

    A column's gain is its mutual information with the label, alone or given any one chosen column,
    whichever is least: a column that repeats a chosen one gains nothing. Null is a value of its own. Equal
    gains go by name, without a part before a colon. Each step counts all columns against the last chosen one
    in one job; only these counts, a few hundred for a column, reach the driver.
    """
    def coded_as(value: Column, starts: list[float]) -> Column:
        known = F.array(*map(F.lit, starts)).cast("array<double>")
        return F.when(value.isNull(), 0).otherwise(F.size(F.filter(known, lambda x: x <= value)))

    starts = range_starts(df, cols)
    coded = materialize(df.select(label, *[
        coded_as(F.col(f"`{c}`"), starts[c]).alias(f"c{i}") for i, c in enumerate(cols)]))
    codes = {f"c{i}": c for i, c in enumerate(cols)}

    def informations(left: list[str], given: str | None) -> dict[str, float]:
        y = F.lit(0) if given is None else F.col(given)
        cells: dict[str, Counter] = {c: Counter() for c in left}
        for r in coded.select(label, y.alias("y"), *left).unpivot([label, "y"], left, "column", "x").groupBy(
                "column", "x", "y", label).count().collect():
            cells[r.column][r.x, r.y, r[label]] = r["count"]
        return {c: _information(counts) for c, counts in cells.items()}

    alone = informations(list(codes), None)
    gains, chosen = dict(alone), []
    while gains and len(chosen) < most and max(gains.values()) > least_gain:
        best = min((c for c in gains if gains[c] >= max(gains.values()) - 1e-9),
                   key=lambda c: (codes[c].rpartition(": ")[2], codes[c]))
        chosen.append(Choice(codes[best], alone[best], gains.pop(best)))
        if gains:
            gains = {c: min(gains[c], i) for c, i in informations(list(gains), best).items()}
    return chosen
