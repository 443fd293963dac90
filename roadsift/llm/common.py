"""Helpers shared by the text operators: tables, worker-wide models, batches and vector hashes."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD_BREAK = r"[\x20\x09-\x0D]+"

_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_SLICE = 1 << 21


def read(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """The table ``name`` under ``base_path``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    """How many tasks a shuffle of this session is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, whose true size also lets Spark decide on broadcasts, and
    a lost executor costs nothing that was written.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled_ids(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct rows of ``ids`` (first column: the id), chosen by a hash of the id.

    The bound makes the result fit to be sent to every task.
    """
    key = ids.columns[0]
    return ids.where(F.col(key).isNotNull()).dropDuplicates([key]).orderBy(
        F.xxhash64(key), key).limit(rows)


def held_out(id_column: str) -> Column:
    """Whether a row is kept out of training: a quarter of the ids, told by their CRC."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def kept(key: object, make: Callable[[], object]) -> object:
    """``make()``, run once for each ``key`` in a Python worker and reused by its later tasks.

    Functions reach the workers by value, so module globals do not outlive a task.
    """
    store = sys.modules.setdefault("_roadsift_kept", types.ModuleType("_roadsift_kept")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20,
           ) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array([0 if x is None else x for x in
                          pa.compute.binary_length(batch.column(column)).to_pylist()], np.int64)
        group = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    def make() -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return kept(("powers", base, n), make)


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    size = 1 << max(10, int(len(values)).bit_length())
    np.cumsum(values * _powers(base, size)[:len(values)], out=out[1:])
    return out


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair, from one running sum."""
    sums = _sums(values, base)
    size = 1 << max(10, int(len(values) + 1).bit_length())
    back = _powers(pow(base, -1, 1 << 64), size)
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words' 64-bit hashes of all texts in order, and each text's number of words."""
    lengths = np.array([len(t) for t in texts], np.int64)
    whole = np.frombuffer(b" ".join(texts), np.uint8)
    begins = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
    space = (whole == 32) | ((whole >= 9) & (whole <= 13))
    hashes, at, starts_seen = [], 0, []
    while at < len(whole):
        end = min(len(whole), at + _SLICE)
        if end < len(whole):  # cut between words
            ahead = end
            while ahead < len(whole) and not space[ahead:ahead + 4096].any():
                ahead += 4096
            end = min(len(whole), ahead + int(space[ahead:ahead + 4096].argmax())
                      if ahead < len(whole) else len(whole))
        edge = np.ones(end - at + 2, np.int8)
        edge[1:-1] = space[at:end]
        edges = np.flatnonzero(np.diff(edge))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            hashes.append(_runs(whole[at:end].astype(np.uint64) + np.uint64(1), starts, ends,
                                _BYTE_BASE))
            starts_seen.append(starts + at)
        at = max(end, at + 1)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.searchsorted(np.concatenate(starts_seen), np.append(begins, len(whole) + 1))
    return np.concatenate(hashes), np.diff(first)


def window_hashes(words: np.ndarray, counts: np.ndarray, size: int,
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within one text, and their first words' places."""
    ends = np.cumsum(counts)
    room = np.repeat(ends, counts) - np.arange(len(words))
    starts = np.flatnonzero(room >= size)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    return _runs(words, starts, starts + size, _WORD_BASE), starts


def encoded(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column as UTF-8 bytes; null reads as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns of these names, in any letter case."""
    gone = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])
