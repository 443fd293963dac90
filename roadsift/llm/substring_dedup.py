"""Removal of passages that repeat word for word, within a document or across the corpus.

Fixed-block anchors: the corpus is read as non-overlapping blocks of half a window, which any
repeated window must contain, and the index of these blocks is probed with every rolling block.
Hits are extended to whole windows, whose hashes name the first place of each; overlapping
repeated windows make up the maximal repeats that are cut out.

Texts are shuffled once, dealt into shares by id. A share sends each distinct hash once, so a
passage that a third of the corpus holds costs a row per share, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import encoded, partitions, read, window_hashes, without, word_hashes

_SENT = "to int, share int, hashes binary, more binary"
_BACK = "share int, hashes binary"


def _dealt(share: int, hashes: np.ndarray, more: np.ndarray, width: int, kind: type) -> pa.Table:
    """A row for each of ``width`` receivers, which the hashes' upper halves choose."""
    to = ((hashes >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)
    order = np.argsort(to.astype(np.uint16 if width < 1 << 16 else np.uint32), kind="stable")
    cuts = np.searchsorted(to[order], np.arange(width + 1, dtype=np.uint64))
    hashes, more = hashes[order].astype(kind), more[order]
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pa.table({
        "to": pa.array([i for i, _, _ in rows], pa.int32()),
        "share": pa.array([share] * len(rows), pa.int32()),
        "hashes": pa.array([hashes[a:b].tobytes() for _, a, b in rows], pa.binary()),
        "more": pa.array([more[a:b].tobytes() for _, a, b in rows], pa.binary()),
    })


def _gathered(batches: Iterator[pa.RecordBatch], kind: type, more: type,
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, what came with them, and their shares."""
    hashes, extra, shares = [np.zeros(0, kind)], [np.zeros(0, more)], [np.zeros(0, np.int32)]
    for batch in batches:
        for share, h, m in zip(*(batch.column(c).to_pylist() for c in ("share", "hashes", "more")),
                               strict=True):
            hashes.append(np.frombuffer(h, kind))
            extra.append(np.frombuffer(m, more))
            shares.append(np.full(len(hashes[-1]), share, np.int32))
    return np.concatenate(hashes), np.concatenate(extra), np.concatenate(shares)


def _answers(hashes: np.ndarray, shares: np.ndarray) -> pa.RecordBatch:
    """The hashes that each share asked for and that are found."""
    order = np.argsort(shares, kind="stable")
    hashes, shares = hashes[order], shares[order]
    names, firsts = np.unique(shares, return_index=True)
    cuts = [*firsts, len(shares)]
    return pa.record_batch({
        "share": pa.array(names, pa.int32()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)],
                           pa.binary()),
    })


def _found(hashes: np.ndarray, answers: pa.Table, kind: type) -> np.ndarray:
    """Which hashes are among a share's answers."""
    known = np.sort(np.concatenate([np.zeros(0, kind), *(
        np.frombuffer(x, kind) for x in answers.column("hashes").to_pylist())]))
    if not len(known):
        return np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return known[at] == hashes


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``window`` words seen earlier in the corpus.

    Earlier means a smaller id, or the same document and an earlier start; windows are judged on
    the input. Returns the columns of ``docs`` with ``text_col`` as the kept words joined by one
    space, and ``n_words``, ``n_removed`` and ``removed_spans`` (pairs of first word and word
    after the last) added; input columns of these names are replaced. A null text has no words
    and comes back empty, a null id comes after all others, and of rows with equal id and text
    the first in any order counts as the earlier. Windows are compared by 64-bit hashes.
    """
    half = window // 2
    if half < 1:
        raise ValueError("a window has two words at least")
    width = 2 * partitions(docs.sparkSession)  # small shares: a task holds one whole
    docs = without(docs, "n_words", "n_removed", "removed_spans")
    names = docs.columns
    # Short names of our own, so that no name in the input can clash with a helper column.
    texts = docs.toDF(*[f"c{i}" for i in range(len(names))])
    key, body = (f"c{names.index(c)}" for c in (id_col, text_col))
    texts = texts.select("*", F.pmod(F.xxhash64(key), F.lit(width)).cast("int").alias("share"))
    texts = texts.repartitionById(width, F.col("share")).groupBy("share")

    def ordered(table: pa.Table) -> tuple[pa.Table, list[bytes], np.ndarray]:
        table = table.sort_by([(key, "ascending"), (body, "ascending")])
        ids = table.column(key).cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        return table, encoded(table.column(body)), ids

    def probes(table: pa.Table) -> pa.Table:
        share = table.column("share")[0].as_py()
        words, counts = word_hashes(encoded(table.column(body)))
        hashes, starts = window_hashes(words, counts, half)
        place = starts - np.repeat(np.cumsum(counts) - counts, counts)[starts]
        # Bit 0: a block of the index; bit 1: found twice in this share.
        order = np.argsort(hashes, kind="stable")
        hashes, block = hashes[order], (place[order] % half == 0).astype(np.uint8)
        firsts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        if not len(firsts):
            return _dealt(share, hashes, block, width, np.uint32)
        flags = np.maximum.reduceat(block, firsts)
        flags |= (np.diff(np.append(firsts, len(hashes))) > 1).astype(np.uint8) << 1
        return _dealt(share, hashes[firsts], flags, width, np.uint32)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, flags, shares = _gathered(batches, np.uint32, np.uint8)
        if not len(hashes):
            return
        order = np.argsort(hashes, kind="stable")
        hashes, flags, shares = hashes[order], flags[order], shares[order]
        firsts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        sizes = np.diff(np.append(firsts, len(hashes)))
        seen = np.bitwise_or.reduceat(flags, firsts)
        hit = np.repeat((seen & 1 > 0) & ((sizes > 1) | (seen & 2 > 0)), sizes)
        if hit.any():
            yield _answers(hashes[hit], shares[hit])

    def extended(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _dealt(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), 1, np.uint64)
        share = table.column("share")[0].as_py()
        _, texts, ids = ordered(table)
        words, counts = word_hashes(texts)
        blocks, at = window_hashes(words, counts, half)
        hits = np.zeros(len(words) + window + 1, np.int64)
        hits[at + 1] = _found(blocks.astype(np.uint32), answers, np.uint32)
        hits = np.cumsum(hits)
        hashes, starts = window_hashes(words, counts, window)
        near = hits[starts + window - half + 1] > hits[starts]
        hashes, starts = hashes[near], starts[near]
        _, firsts = np.unique(hashes, return_index=True)
        firsts.sort()
        owner = np.repeat(ids, counts)[starts[firsts]]
        return _dealt(share, hashes[firsts], owner, width, np.uint64)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, shares = _gathered(batches, np.uint64, np.int64)
        if not len(hashes):
            return
        order = np.lexsort((ids, hashes))
        hashes, shares = hashes[order], shares[order]
        again = np.append(False, hashes[1:] == hashes[:-1])
        if again.any():
            yield _answers(hashes[again], shares[again])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, texts, _ = ordered(table)
        words, counts = word_hashes(texts)
        hashes, starts = window_hashes(words, counts, window)
        repeated = np.ones(len(hashes), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        repeated |= _found(hashes, answers, np.uint64)
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, starts[repeated], 1)
        np.add.at(cover, starts[repeated] + window, -1)
        gone = np.cumsum(cover)[:-1] > 0
        ends = np.cumsum(counts)
        kept_texts, removed, spans = [], [], []
        for text, a, b in zip(texts, ends - counts, ends, strict=True):
            out = gone[a:b]
            n = int(out.sum())
            removed.append(n)
            kept_texts.append(b" ".join(compress(text.split(), ~out) if n else text.split()))
            edges = np.flatnonzero(np.diff(np.concatenate(([0], out, [0])).astype(np.int8))) \
                if n else np.zeros(0, np.int64)
            spans.append([{"first": int(x), "end": int(y)}
                          for x, y in zip(edges[::2], edges[1::2], strict=True)])
        table = table.drop_columns(["share"])
        table = table.set_column(table.column_names.index(body), body,
                                 pa.array(kept_texts, pa.binary()).cast(pa.string()))
        return (table.append_column("n_words", pa.array(counts, pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64()))
                .append_column("removed_spans", pa.array(spans, pa.list_(pa.struct(
                    [("first", pa.int64()), ("end", pa.int64())])))))

    def dealt(sent: DataFrame) -> DataFrame:
        return sent.repartitionById(width, F.col("to"))

    def home(answers: DataFrame) -> DataFrame:
        return answers.repartitionById(width, F.col("share")).groupBy("share")

    hits = dealt(texts.applyInArrow(probes, _SENT)).mapInArrow(matches, _BACK)
    repeats = dealt(texts.cogroup(home(hits)).applyInArrow(extended, _SENT)).mapInArrow(
        later, _BACK)
    span = T.ArrayType(T.StructType([T.StructField("first", T.LongType()),
                                     T.StructField("end", T.LongType())]))
    result = T.StructType(
        [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema.fields)]
        + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
           T.StructField("removed_spans", span)])
    return texts.cogroup(home(repeats)).applyInArrow(cut, result).toDF(
        *names, "n_words", "n_removed", "removed_spans")


def repeated_passages(spark: SparkSession, base_path: str) -> DataFrame:
    """Words, removed words and a digest of the kept text for every document."""
    docs = read(spark, base_path, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
