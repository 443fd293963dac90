"""Exact nearest vectors by inner product, with most candidates ruled out by coarse statistics.

Vectors are cut into segments, of which only the mean and the deviation are compared at first:
for each segment they bound the inner product from above, and so the distance from below. Halving
the segments makes the bound tighter. Candidates that stay above the best scores found so far at
every resolution are scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import partitions, read

SCALE = 1024
SEGMENTS = (4, 8, 16)
QUERY_BLOCK = 512


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Weighted segment means, then deviations: their inner products bound those of the vectors."""
    width = -(-x.shape[1] // segments)
    parts = np.zeros((len(x), segments * width))
    parts[:, :x.shape[1]] = x
    parts = parts.reshape(len(x), segments, width)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * np.sqrt(width)


def best_matches(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, names: np.ndarray, k: int,
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, row places and scores of each query's ``k`` best rows, its own row left out.

    ``own`` and ``names`` are the ids of queries and rows; of equal scores the smaller id counts.
    """
    levels = [s for s in SEGMENTS if s < rows.shape[1]]
    stats = [(_statistics(queries, s), _statistics(rows, s)) for s in levels]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    coarse = stats[0][0] @ stats[0][1].T if stats else np.zeros((len(queries), len(rows)))
    longest = np.sqrt(np.einsum("ij,ij->i", rows, rows).max(initial=0))
    for i, query in enumerate(queries):
        other = np.flatnonzero(names != own[i])
        likely = other if len(other) <= 4 * k else other[
            np.argpartition(-coarse[i][other], 4 * k - 1)[:4 * k]]
        # No sum of products, whole or in part, is larger than this.
        largest = longest * np.sqrt(query @ query)
        scores = rows[likely] @ query
        floor = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        slack = 1e-10 * largest  # more than rounding can take from a bound or a score
        left = other[coarse[i][other] >= floor - slack] if stats else other
        for mine, theirs in stats[1:]:
            left = left[theirs[left] @ mine[i] >= floor - slack]
        scores = exact_scores(rows[left], query, largest)
        best = np.lexsort((names[left], -scores))[:k]
        out.append((np.full(len(best), i), left[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def exact_scores(rows: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole numbers that come as doubles; none of their sums exceeds ``largest``.

    Doubles are exact up to 2^53 and long integers up to 2^63. Beyond that Python's integers add up the
    products, and a result that no long can hold becomes the nearest one that it can.
    """
    if largest < 2 ** 52:
        return (rows @ query).astype(np.int64)
    if largest < 2 ** 62:
        return rows.astype(np.int64) @ query.astype(np.int64)
    whole = list(map(int, query))
    most = 2 ** 63 - 1
    return np.array([max(-most, min(most, sum(a * int(b) for a, b in zip(whole, row, strict=True))))
                     for row in rows.tolist()], np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` picks.

    Components are turned into floor(1024 * x) first. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a query never finds its own id.
    Vectors or ids that are null, and vectors that are empty or hold null or non-finite components,
    take no part, and only vectors of equal length are compared. Of rows with one id all are candidates.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col).cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & good).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * SCALE).cast(
            "double")).alias("x"), is_query.alias("query"))

    def blocks(frame: DataFrame, size: int) -> DataFrame:
        """Rows packed into blocks of vectors of equal length."""
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, lists = batch.column("id").to_numpy(), batch.column("x")
                lengths = pa.compute.list_value_length(lists).to_numpy()
                for length in np.unique(lengths):
                    places = np.flatnonzero(lengths == length)
                    for i in range(0, len(places), size):
                        chosen = places[i:i + size]
                        values = lists.take(pa.array(chosen)).flatten().to_numpy()
                        yield pa.record_batch({
                            "length": pa.array([int(length)], pa.int32()),
                            "ids": pa.array([ids[chosen].tobytes()], pa.binary()),
                            "data": pa.array([values.tobytes()], pa.binary())})
        return frame.select("id", "x").mapInArrow(packed, "length int, ids binary, data binary")

    # Every block of queries has to meet every block of candidates; the shares spread the work.
    width = partitions(spark)
    asked = blocks(rows.where("query"), QUERY_BLOCK).select(
        "length", F.col("ids").alias("own"), F.col("data").alias("asked"),
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("share"))
    held = blocks(rows, 4096).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(width)).cast("int"))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own, asked, ids, data in zip(*(batch.column(c).to_pylist() for c in (
                    "length", "own", "asked", "ids", "data")), strict=True):
                own, ids = np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64)
                i, j, scores = best_matches(np.frombuffer(asked).reshape(-1, length),
                                            np.frombuffer(data).reshape(-1, length), own, ids, k)
                yield pa.record_batch({"query_id": pa.array(own[i]), "vec_id": pa.array(ids[j]),
                                       "score": pa.array(scores)})

    found = held.join(asked, ["share", "length"]).mapInArrow(
        matched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_path: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest(read(spark, base_path, "embeddings"), F.col("vec_id") % 100 == 0)
