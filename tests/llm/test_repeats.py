"""Repeated passages and near-copies against plain loops over made-up texts."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from roadsift.llm.common import held_out, saved
from roadsift.llm.simhash_dedup import near_copies
from roadsift.llm.substring_dedup import remove_repeats
from roadsift.operators import skew

# All texts here are random words made up for the test.
SCHEMA = "doc_id long, text string, share int, n_words string, C0 string"


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random texts that borrow passages from each other, with some odd ones among them."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(n):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 150))]
        for _ in range(rng.randrange(3)):
            source = (rng.choice(texts) or "").split() if texts else words
            at = rng.randrange(len(source) + 1)
            words[rng.randrange(len(words)):0] = source[at:at + rng.randrange(10, 60)]
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(words))
    loop = " ".join(f"r{i % 7}" for i in range(90))
    return [*texts, None, "", " \n", loop, texts[3], texts[3], "é ß " * 30,
            " ".join(f"long{rng.randrange(9000)}" for _ in range(60_000))]


def cut_by_loops(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[str, int, int]]:
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out[i] = left, len(words), len(gone)
    return out


@pytest.mark.parametrize("window", [20, 7])
def test_repeated_windows_are_cut_as_by_loops(spark, window):
    texts = made_up_texts(window)
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], SCHEMA)
    found = remove_repeats(docs, window)
    assert found.columns == ["doc_id", "text", "share", "C0", "n_words", "n_removed", "removed_spans"]
    got = {}
    for r in found.collect():
        assert sum(s.end - s.first for s in r.removed_spans) == r.n_removed
        got[r.doc_id] = r.text, r.n_words, r.n_removed
    assert got == cut_by_loops(rows, window)
    assert sum(n for _, _, n in got.values()) > 500


def test_repeats_of_rows_with_null_and_equal_ids(spark):
    text = " ".join(f"a{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (9, text)],
                                 "doc_id long, text string")
    left = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeats(docs).collect())
    assert left == [(5, 0), (5, 25), (9, 25), (99, 25)]
    assert remove_repeats(docs.limit(0)).collect() == []


def print_by_loops(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_are_grouped_as_by_loops(spark):
    rng = random.Random(4)
    texts = [t for t in made_up_texts(2, 40) if t is None or len(t) < 10_000]
    for text in [t for t in texts if t and len(t) > 300][:20]:
        words = text.split()
        for _ in range(4):
            words[rng.randrange(len(words))] = "Changed"
            texts.append(" ".join(words))
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], SCHEMA)
    prints = {i: print_by_loops(t) for i, t in rows}
    group = {i: i for i in prints}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    found = {r.id: (r.fingerprint % (1 << 64), r.component) for r in near_copies(docs).collect()}
    assert found == {i: (p, top(i)) for i, p in prints.items()}
    assert len({top(i) for i in group}) < len(group) - 10


def test_near_copies_of_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "ONE  two"), (None, None), (8, "")],
                                 "doc_id long, text string")
    assert sorted((r.component, r.id or -1) for r in near_copies(docs).collect()) == [
        (4, -1), (4, 4), (8, -1), (8, 8)]
    assert near_copies(docs.limit(0)).collect() == []


def test_near_copies_with_busy_texts_and_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_ROWS", 3)  # what more than three rows share is busy
    texts = made_up_texts(4, 20) + ["copied text that many have"] * 30 + [""] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first: dict = {}
    found = {r.id: r for r in near_copies(docs).collect()}
    assert len(found) == len(texts)
    for i, r in sorted(found.items()):
        assert r.component == found[first.setdefault(r.fingerprint, i)].component <= i


def test_saved_tables_are_new_each_time(spark):
    rows = spark.range(5).withColumn("out", held_out("id"))
    once, twice = saved(rows, "rows"), saved(rows, "rows")
    assert once.inputFiles() != twice.inputFiles()
    assert once.where(F.col("out").isNull()).count() == 0 and twice.count() == 5
