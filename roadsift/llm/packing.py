"""Packing of tokenised documents into sequences of fixed length with next to no padding.

Whole sequences are cut off the front of each document; how the rests share sequences is a cutting-
stock problem over the histogram of their lengths. Column generation solves its linear program:
a knapsack over the current prices finds the next worthwhile pattern of lengths, until none is
left. Patterns are used as often as the solution says, rounded, and documents fill them by their
rank among those of equal length. The few rests that rounding leaves are laid end to end.
Only the histogram, whose size is bounded by the sequence length, reaches the driver.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe import tokenizer_text
from .common import kept, pieces, read, saved

LENGTH = 1024
GRAIN = 4
BUCKETS = 1024
_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_encoding(definition: str) -> tiktoken.Encoding:
    """The byte-level tokenizer that a tokenizers file defines, in the faster library."""
    def make() -> tiktoken.Encoding:
        data = json.loads(definition)
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(value[c] for c in name): i for name, i in data["model"]["vocab"].items()
                 if name not in special}
        return tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)

    return kept(("bytes", hashlib.sha256(definition.encode()).hexdigest()), make)


def cutting_patterns(demand: np.ndarray, slack: float = 3e-3, rounds: int = 2000,
                     ) -> list[tuple[dict[int, int], float]]:
    """Patterns of sizes, and how often to use each, that cover ``demand`` with fewest sequences.

    ``demand[s]`` is the number of pieces of size ``s``; a pattern's sizes add up to the last
    index at most. This solves the linear program to within ``slack``, so uses are fractions.
    """
    room = len(demand) - 1
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    # To start with, sizes that fill a sequence together are paired and the surplus stays alone.
    alone = room // sizes
    columns, inverse = np.diag(alone).astype(float), np.diag(1 / alone)
    for i, j in enumerate(np.searchsorted(sizes, room - sizes)):
        if i != j < len(sizes) and sizes[i] + sizes[j] == room and (
                (demand[sizes[i]], j) < (demand[sizes[j]], i)):
            columns[:, i] = inverse[:, i] = 0
            columns[[i, j], i] = 1
            inverse[[i, j], i] = 1, -1 / alone[j]
    uses = inverse @ demand[sizes]

    def knapsack(worth: np.ndarray) -> np.ndarray:
        """The pattern worth most, as a count of each size."""
        best, choice = np.zeros(room + 1), np.full(room + 1, -1)
        for c in range(sizes[0], room + 1):
            fits = np.searchsorted(sizes, c, side="right")
            values = best[c - sizes[:fits]] + worth[:fits]
            k = int(values.argmax())
            if values[k] > best[c - 1]:
                best[c], choice[c] = values[k], k
            else:
                best[c] = best[c - 1]
        column, c = np.zeros(len(sizes)), room
        while c >= sizes[0]:
            if choice[c] < 0:
                c -= 1
            else:
                column[choice[c]] += 1
                c -= sizes[choice[c]]
        return column

    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        if uses.sum() <= (1 + slack) * (sizes @ demand[sizes]) / room:
            break
        column = knapsack(prices)
        if prices @ column <= 1 + slack:
            break
        change = inverse @ column
        limits = np.full(len(sizes), np.inf)
        np.divide(uses, change, out=limits, where=change > 1e-9)
        out = int(limits.argmin())
        uses -= limits[out] * change
        uses[out] = limits[out]
        columns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        uses = np.maximum(uses, 0)
    return [({int(s): int(n) for s, n in zip(sizes, columns[:, j], strict=True) if n}, float(u))
            for j, u in enumerate(uses)]


def _rounded(demand: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Whole uses of the patterns, rounded up where enough pieces are left."""
    left, plan = demand.copy(), []
    for pattern, uses in sorted(cutting_patterns(demand), key=lambda x: (-x[1] % 1, str(x[0]))):
        plan.append([pattern, int(uses + 1e-9)])
        for size, n in pattern.items():
            left[size] -= n * plan[-1][1]
    for entry in plan:
        if all(left[size] >= n for size, n in entry[0].items()):
            entry[1] += 1
            for size, n in entry[0].items():
                left[size] -= n
    return [(pattern, uses) for pattern, uses in plan if uses > 0]


def pack(docs: DataFrame, definition: str, length: int = LENGTH, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all tokens of all documents to sequences of ``length`` tokens at most.

    Each text's ids are followed by ``end_id``; a null text is empty, so it has that id alone.
    Returns a row for each piece: ``doc_id``, ``start`` and ``length`` of the piece in its
    document, ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Lengths are rounded up to multiples of 4 to choose
    patterns. Repeated rows are packed as documents of their own.
    """
    spark, sent = docs.sparkSession, docs.sparkSession.sparkContext.broadcast(definition)
    room = length // GRAIN

    def ids_of(encoding: tiktoken.Encoding, text: str | None) -> bytes:
        ids = encoding.encode_to_numpy(text or "", allowed_special="all")
        return np.append(ids, end_id).astype("<u4").tobytes()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(sent.value)
        for batch in pieces(batches, "text"):
            tokens, whole, rest = [], [], []
            for text in batch.column("text").to_pylist():
                ids = ids_of(encoding, text)
                tokens.append(len(ids) // 4)
                cut = len(ids) - len(ids) % (4 * length)
                whole.append([crc32(ids[i:i + 4 * length]) for i in range(0, cut, 4 * length)])
                rest.append(crc32(ids[cut:]))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "doc_tokens": pa.array(tokens, pa.int64()),
                "whole": pa.array(whole, pa.list_(pa.int64())), "rest": pa.array(rest, pa.int64())})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = saved(texts.mapInArrow(
        measured, f"doc_id {kind}, doc_tokens long, whole array<long>, rest long"), "measured")
    tail = F.col("doc_tokens") % length
    rows = rows.withColumns({
        "tail": tail, "size": F.ceil(tail / GRAIN).cast("int"),
        "bucket": F.pmod(F.xxhash64("doc_id", "rest"), F.lit(BUCKETS)).cast("int")})

    # Ranks among equals: a place in the bucket after all that earlier buckets hold.
    def ranked(frame: DataFrame, name: str, amount: str, *by: str) -> DataFrame:
        sums = frame.groupBy(*by, "bucket").agg(F.expr(f"sum({amount})").alias("n"))
        earlier = Window.partitionBy(*(by or [F.lit(0)])).orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)
        sums = sums.select(*by, "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
        inside = Window.partitionBy(*by, "bucket").orderBy("doc_id", "rest").rowsBetween(
            Window.unboundedPreceding, -1)
        place = F.coalesce(F.sum(F.expr(amount)).over(inside), F.lit(0))
        return frame.withColumn("inside", place).join(sums, [*by, "bucket"]).withColumn(
            name, F.col("inside") + F.col("base")).drop("inside", "base")

    demand = np.zeros(room + 1, np.int64)
    for size, n in rows.where("tail > 0").groupBy("size").count().collect():
        demand[size] = n
    plan = _rounded(demand)
    slots, used, sequences = [], np.zeros(room + 1, np.int64), 0
    for pattern, uses in plan:
        place = 0
        for size, n in pattern.items():
            for _ in range(n):
                slots.append((size, int(used[size]), int(used[size]) + uses, sequences, place))
                used[size] += uses
                place += 1
        sequences += uses
    slots = spark.createDataFrame(
        slots, "size int, low long, high long, sequence long, place int").hint("broadcast")

    tails = ranked(rows.where("tail > 0").drop("whole"), "rank", "1", "size")
    dealt = saved(tails.join(slots, (tails["size"] == slots["size"]) & (F.col("rank") >= F.col("low"))
                             & (F.col("rank") < F.col("high")), "left").select(
        "doc_id", "doc_tokens", "tail", "rest", tails["size"], "rank",
        (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "place"), "dealt")
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)
    shared = dealt.where("sequence_id is not null").select(
        "doc_id", (F.col("doc_tokens") - F.col("tail")).alias("start"), F.col("tail").alias("length"),
        F.col("rest").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.coalesce(F.sum("tail").over(before), F.lit(0)).alias("offset"))

    # What rounding leaves: fewer rests than there are sizes times pieces in a pattern, end to end.
    loose = dealt.where("sequence_id is null").select("doc_id", "doc_tokens", "tail", "rest", "rank",
                                                      "size")
    along = Window.partitionBy(F.lit(0)).orderBy("size", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    loose = saved(loose.withColumn("at", F.coalesce(F.sum("tail").over(along), F.lit(0))), "loose")
    total = loose.agg(F.sum("tail")).first()[0] or 0
    # The last sequence is split into powers of two, which need no padding.
    cuts = [*range(0, total - total % length, length)]
    at = total - total % length
    for bit in reversed(range(length.bit_length())):
        if (total % length) >> bit & 1:
            cuts.append(at)
            at += 1 << bit
    cuts = np.array([*cuts, total], np.int64)

    def laid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(sent.value)
        for batch in batches:
            out = []
            for doc, text, tokens, tail, rest, at in zip(*(batch.column(c).to_pylist() for c in (
                    "doc_id", "text", "doc_tokens", "tail", "rest", "at")), strict=True):
                ids = ids_of(encoding, text)
                if len(ids) != 4 * tokens or crc32(ids[4 * (tokens - tail):]) != rest:
                    continue
                inner = cuts[(cuts > at) & (cuts < at + tail)].tolist()
                for a, b in zip([at, *inner], [*inner, at + tail], strict=True):
                    start = tokens - tail + a - at
                    piece = ids[4 * start:4 * (start + b - a)]
                    i = int(np.searchsorted(cuts, a, side="right")) - 1
                    out.append((doc, start, b - a, crc32(piece), tokens, sequences + i,
                                a - int(cuts[i])))
            names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
            types = (batch.schema.field("doc_id").type, *[pa.int64()] * 6)
            yield pa.record_batch({n: pa.array([r[i] for r in out], t)
                                   for i, (n, t) in enumerate(zip(names, types, strict=True))})

    # Rows with one id may have different texts; length and checksum tell which is meant.
    ids = loose.select(F.col("doc_id").alias("id")).distinct()
    again = texts.join(F.broadcast(ids), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    again = again.dropDuplicates().withColumnRenamed("doc_id", "id").join(
        F.broadcast(loose), F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")
    cut = again.mapInArrow(laid, f"doc_id {kind}, start long, length long, ids_crc32 long, "
                                 "doc_tokens long, sequence_id long, offset long")
    full = ranked(rows.where(F.size("whole") > 0), "first", "size(whole)").select(
        "doc_id", "doc_tokens", "first", F.posexplode("whole").alias("i", "ids_crc32")).select(
        "doc_id", (F.col("i") * F.lit(length)).cast("long").alias("start"),
        F.lit(length).cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("first") + F.col("i") + sequences + len(cuts)).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return full.unionByName(shared).unionByName(cut)


def packed_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read(spark, base_path, "documents"), tokenizer_text("byte_bpe_50k.json"))
