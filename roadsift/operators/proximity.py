"""Points on the globe linked by short distances, without comparing all of them.

The globe is cut into cells much wider than the distance. Each cell links its own points and those just
outside it, so only points near a border are left to connect cells with each other.

Within a cell, points are placed in cubes so small that any two points of one are neighbours. Only points of
different, nearby cubes are compared, and only while nothing else links the two. So a place with very many
points costs little more than its distinct coordinates, and neither the date line nor the poles need care.
"""

from __future__ import annotations

from itertools import product
from math import pi, sin

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsift.operators.graph import connected_components
from roadsift.operators.persist import materialize

EARTH_RADIUS = 6_371_000.0
CELL_WIDTH = 100  # times the distance
FEW_CUBES = 200
_COMPARED = 1_000_000  # pairs at once


def _near(p: np.ndarray, q: np.ndarray, radius: float) -> np.ndarray:
    """Whether the great-circle distance between unit vectors is at most ``radius`` metres."""
    half = np.sqrt(((p - q) ** 2).sum(axis=-1)) / 2
    return 2 * EARTH_RADIUS * np.arcsin(np.minimum(half, 1)) <= radius


def _any_near(p: np.ndarray, q: np.ndarray, radius: float) -> bool:
    step = max(_COMPARED // len(q), 1)
    return any(_near(p[i:i + step, None], q[None], radius).any() for i in range(0, len(p), step))


def linked_points(longitude: np.ndarray, latitude: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of one that stands for all points which chains of neighbours link to it."""
    lon, lat = np.radians(longitude), np.radians(latitude)
    at = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    # A cube's diagonal is as long as the straight line between two points at this distance.
    side = 2 * EARTH_RADIUS * sin(min(radius / EARTH_RADIUS, pi) / 2) / 3 ** 0.5 * (1 - 1e-9)
    cubes = np.floor(at * EARTH_RADIUS / side).astype(np.int64)
    cubes -= cubes.min(axis=0) - 2
    wide = cubes.max(axis=0) + 3
    number = (cubes[:, 0] * wide[1] + cubes[:, 1]) * wide[2] + cubes[:, 2]
    order = np.argsort(number, kind="stable")
    at = at[order]
    known, starts, cube_of = np.unique(number[order], return_index=True, return_inverse=True)
    ends = np.append(starts[1:], len(at))
    root = list(range(len(known)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    # Cubes further apart hold no neighbours. One of each two opposite steps is enough.
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)
             and sum(max(abs(i) - 1, 0) ** 2 for i in s) <= 3]

    def neighbours():
        if len(known) <= FEW_CUBES:  # comparing all is faster then
            yield np.triu_indices(len(known), 1)
            return
        for x, y, z in steps:
            wanted = known + (x * wide[1] + y) * wide[2] + z
            there = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            a = np.flatnonzero(known[there] == wanted)
            yield a, there[a]

    unsure = []
    for a, b in neighbours():
        near = _near(at[starts[a]], at[starts[b]], radius)
        for i, j in zip(a[near].tolist(), b[near].tolist(), strict=True):
            root[top(i)] = top(j)
        more = ~near & (ends[a] - starts[a] + ends[b] - starts[b] > 2) & _near(
            at[starts[a]], at[starts[b]], 3.01 * radius)
        unsure += zip(a[more].tolist(), b[more].tolist(), strict=True)
    for i, j in unsure:
        if top(i) != top(j) and _any_near(at[starts[i]:ends[i]], at[starts[j]:ends[j]], radius):
            root[top(i)] = top(j)
    tops = np.array([top(i) for i in range(len(known))], dtype=np.int64)
    found = np.empty(len(at), dtype=np.int64)
    found[order] = order[starts[tops[cube_of]]]
    return found


def chained_groups(points: DataFrame, radius: float, longitude: str = "Longitude",
                   latitude: str = "Latitude") -> DataFrame:
    """Add ``group``: equal for points that chains of neighbours link, at most ``radius`` metres apart each.

    The value itself has no meaning. Points without both coordinates are left out.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    placed = points.where(F.col(longitude).isNotNull() & F.col(latitude).isNotNull()).withColumn(
        "place", F.struct(F.col(longitude).cast("double").alias("lon"), F.col(latitude).cast("double").alias("lat")))
    lon, lat = F.radians("lon"), F.radians("lat")
    width, reach = CELL_WIDTH * radius, radius * (1 + 1e-6) + 0.001

    def cell(metres, shift: float = 0.0):
        return F.floor((metres + shift) / width)

    axes = [x * EARTH_RADIUS for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    spots = placed.select("place.*").distinct().select(
        "lon", "lat", *[F.struct(cell(x).alias("own"), cell(x, -reach).alias("low"), cell(x, reach).alias("high"))
                        .alias(n) for n, x in zip("xyz", axes, strict=True)])
    border = F.lit(False)
    for n in "xyz":
        border |= F.col(f"{n}.low") != F.col(f"{n}.high")
    spread = spots.withColumn("border", border)
    for n in "xyz":
        spread = spread.withColumn(f"c{n}", F.explode(F.sequence(f"{n}.low", f"{n}.high")))
    spread = spread.select("lon", "lat", "border", "cx", "cy", "cz", (
        (F.col("cx") == F.col("x.own")) & (F.col("cy") == F.col("y.own")) & (F.col("cz") == F.col("z.own")))
        .alias("home"))

    def linked(rows: pa.Table) -> pa.Table:
        to = linked_points(rows["lon"].to_numpy(), rows["lat"].to_numpy(), radius)
        out = rows.select(["lon", "lat", "border", "home"])
        return out.append_column("to_lon", rows["lon"].take(to)).append_column("to_lat", rows["lat"].take(to))

    found = materialize(spread.groupBy("cx", "cy", "cz").applyInArrow(
        linked, "lon double, lat double, border boolean, home boolean, to_lon double, to_lat double").select(
        F.struct("lon", "lat").alias("place"), "border", "home",
        F.struct(F.col("to_lon").alias("lon"), F.col("to_lat").alias("lat")).alias("to")))
    groups = connected_components(found.where("border").select(F.col("place").alias("a"), F.col("to").alias("b")))
    named = found.where("home").join(groups.withColumnRenamed("node", "to"), "to", "left").select(
        "place", F.coalesce("root", "to").alias("group"))
    return placed.join(named, "place").drop("place")
