"""Near-copies by SimHash: documents whose fingerprints differ in a few bits at most.

A binary trie self-join finds the links: pairs of trie nodes are walked together, their differing
bits added up, and a pair is left as soon as it exceeds the allowed distance. The trie is laid out
once for each way to choose two of distance + 2 bit blocks as its top: two fingerprints within
the distance agree on some two blocks, so they meet under one node of one layout, and the
layouts' top nodes are dealt over the cluster. Exact copies are one fingerprint in all this.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators.graph import connected_components
from roadsift.operators.skew import look_up

from .common import encoded, partitions, pieces, read, saved

BITS = 64
_LEAF = 64
_PAIRS = 1 << 20


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text: the majority of its word shingles' XXH64 bits, 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined[a:b], seed) for a, b in
              zip(starts, ends[shingle - 1:] or ends[-1:], strict=False))
    total, ones = 0, np.zeros(BITS, np.int64)
    while len(block := np.fromiter(islice(hashes, 1 << 16), "<u8")):
        total += len(block)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _layouts(distance: int) -> list[list[tuple[int, int]]]:
    """Bit blocks (lowest bit, width) of each layout from the top; the first two are its top."""
    count = distance + 2
    widths = [BITS // count + (i < BITS % count) for i in range(count)]
    blocks = [(at - w, w) for at, w in zip(accumulate(widths), widths, strict=True)]
    return [[blocks[i], blocks[j], *(b for k, b in enumerate(blocks) if k not in (i, j))]
            for i, j in combinations(range(count), 2)]


def _laid_out(values: np.ndarray, layout: list[tuple[int, int]], back: bool = False) -> np.ndarray:
    """Move each value's bits to the layout's order, or back."""
    out, top = np.zeros_like(values), BITS
    for low, width in layout:
        top -= width
        source, target = (top, low) if back else (low, top)
        part = (values >> np.uint64(source)) & np.uint64((1 << width) - 1)
        out |= part << np.uint64(target)
    return out


def _forest(a: np.ndarray, b: np.ndarray, size: int, label: np.ndarray) -> np.ndarray:
    """Merge the groups in ``label`` along the links a-b; a group is named by its first member."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(up := label[label], label):
            label = up
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def trie_links(values: np.ndarray, top: int, distance: int) -> np.ndarray:
    """Self-join sorted, distinct 64-bit values that share their first ``top`` bits.

    Returns for each value the place of its group's first value; links join values that differ
    in ``distance`` bits at most.
    """
    label = np.arange(len(values))
    cuts = np.flatnonzero(np.append(True, np.diff(values >> np.uint64(BITS - top)) > 0))
    ends = np.append(cuts[1:], len(values))
    many = ends - cuts > 1
    # A node is a run of values with one prefix: places a0 to a1, and b0 to b1 of its partner.
    first = np.stack([cuts, ends, cuts, ends, np.zeros_like(cuts)])[:, many]
    stack = [(top, first[:, i:i + _PAIRS]) for i in range(0, first.shape[1], _PAIRS)]
    while stack:
        depth, (a0, a1, b0, b1, errors) = stack.pop()
        leaf = ((a1 - a0) * (b1 - b0) <= _LEAF) | (depth == BITS)
        if leaf.any():
            width = (b1 - b0)[leaf]
            pairs = (a1 - a0)[leaf] * width
            node = np.repeat(np.arange(len(pairs)), pairs)
            at = np.arange(len(node)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            a, b = a0[leaf][node] + at // width[node], b0[leaf][node] + at % width[node]
            near = (a < b) & (np.bitwise_count(values[a] ^ values[b]) <= distance)
            label = _forest(a[near], b[near], len(values), label)
        inner = np.flatnonzero(~leaf)
        if not len(inner):
            continue
        a0, a1, b0, b1, errors = (x[inner] for x in (a0, a1, b0, b1, errors))
        bit = np.uint64(1 << (BITS - 1 - depth))
        below = ~np.uint64((1 << (BITS - depth)) - 1) if depth else np.uint64(0)
        am = np.clip(np.searchsorted(values, (values[a0] & below) | bit), a0, a1)
        bm = np.clip(np.searchsorted(values, (values[b0] & below) | bit), b0, b1)
        same = a0 == b0  # a node with itself: its two halves meet once
        children = np.concatenate([
            np.stack([a0, am, b0, bm, errors]), np.stack([am, a1, bm, b1, errors]),
            np.stack([a0, am, bm, b1, errors + 1]),
            np.stack([am, a1, b0, bm, errors + 1])[:, ~same]], axis=1)
        filled = (children[1] > children[0]) & (children[3] > children[2])
        children = children[:, filled & (children[4] <= distance)
                            & ((children[0] != children[2]) | (children[1] - children[0] > 1))]
        stack += [(depth + 1, children[:, i:i + _PAIRS])
                  for i in range(0, children.shape[1], _PAIRS)]
    return label


def near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``distance`` bits or fewer.

    Returns ``id``, ``fingerprint`` (a long with the 64 bits) and ``component``, the smallest id
    that links reach, one row for each row of ``docs``. Texts without words, null ones included,
    have fingerprint 0 and are linked like any other. A null id never names a group unless all
    its ids are null.
    """
    spark = docs.sparkSession

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in encoded(batch.column("text"))],
                             np.uint64)
            yield pa.record_batch({"id": batch.column("id"),
                                   "fingerprint": pa.array(found.view(np.int64))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = saved(rows.mapInArrow(prints, f"id {kind}, fingerprint long"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    layouts = _layouts(distance)
    top = min(sum(w for _, w in layout[:2]) for layout in layouts)

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for i, layout in enumerate(layouts):
                moved = _laid_out(values, layout)
                yield pa.record_batch({
                    "layout": pa.array(np.full(len(moved), i, np.int32)),
                    "top": pa.array((moved >> np.uint64(BITS - top)).astype(np.int32)),
                    "value": pa.array(moved.view(np.int64))})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def links(last: bool) -> Iterator[pa.RecordBatch]:
            layout, node, values = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            same = (layout == layout[-1]) & (node == node[-1])
            end = len(values) if last else len(values) - int(same.sum())
            if end < len(values):
                held.append((layout[end:], node[end:], values[end:]))
            for i in np.unique(layout[:end]):
                mine = np.sort(values[:end][layout[:end] == i])
                label = trie_links(mine, top, distance)
                far = np.flatnonzero(label != np.arange(len(mine)))
                own = _laid_out(mine, layouts[i], back=True).view(np.int64)
                yield pa.record_batch({"a": pa.array(own[far]), "b": pa.array(own[label[far]])})

        size = 0
        for batch in batches:
            if batch.num_rows:
                held.append((batch.column("layout").to_numpy(), batch.column("top").to_numpy(),
                             batch.column("value").to_numpy().view(np.uint64)))
                size += batch.num_rows
                if size >= 1 << 20:
                    yield from links(last=False)
                    size = 0
        if held:
            yield from links(last=True)

    nodes = distinct.select("fingerprint").mapInArrow(
        laid_out, "layout int, top int, value long").repartition(
        partitions(spark), "layout", "top").sortWithinPartitions("layout", "top")
    groups = connected_components(nodes.mapInArrow(joined, "a long, b long"))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = saved(named.select("fingerprint", "id", "copies",
                               F.coalesce("root", "fingerprint").alias("root")), "groups")
    # Both a text with very many copies and a group of very many texts stay spread over tasks.
    smallest = named.groupBy("root").agg(F.min("id").alias("component"), F.count("*").alias("n"))
    members = look_up(named.select("fingerprint", "copies", "root"), smallest, "root", named.count())
    return look_up(rows, saved(members.drop("root"), "members"), "fingerprint", rows.count(), "copies").select(
        "id", "fingerprint", "component")


def simhash_groups(spark: SparkSession, base_path: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read(spark, base_path, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
            "fingerprint"), F.col("component").alias("component_id"))
