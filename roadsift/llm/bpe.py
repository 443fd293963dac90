"""Byte-pair encoding of whole tables, and its reverse.

Texts are cut into word pieces, and the distinct ones of a run of rows are encoded together with a
pair occurrence index: every pair of neighbouring symbols that has a merge rule is kept under the
rule's rank with all its places. The lowest active rank is merged everywhere at once, which adds
the new neighbours' places to the lists of their own ranks, until no rule applies.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator, Sized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .common import kept, pieces, read

# Bytes of text encoded at once, and characters of distinct words whose ids a task keeps.
_BATCH = 4 << 20
_STORE = 8 << 20


class Store(dict):
    """Words met so far, numbered in order, with their ids once they are added."""

    def __init__(self) -> None:
        self.size = 0
        self.fresh: list[str] = []
        self.ids = self.counts = np.zeros(0, np.int64)

    def __missing__(self, unit: str) -> int:
        code = self[unit] = len(self)
        self.fresh.append(unit)
        self.size += len(unit) + 16
        return code

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Keep the ids of the fresh words."""
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        self.fresh = []


class WordBpe:
    """A tokenizer of the kind that drops white space, lowers case and marks the ends of words."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the text of a tokenizer file as the tokenizers library writes it."""
        data = json.loads(definition)
        self.library, self.store = Tokenizer.from_str(definition), Store()
        model = data["model"]
        kinds = [n["type"] for n in (data["normalizer"] or {}).get("normalizers", [])]
        if kinds != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"]:
            raise ValueError("not a tokenizer with lower-case words and word ends")
        self.vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names = [""] * (1 + max([*self.vocabulary.values(), *self.special.values()]))
        for name, i in (self.vocabulary | self.special).items():
            self.names[i] = name
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Printable stand-ins for bytes: visible Latin-1 characters stay, others follow from 256.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.bytes_of = {name: b for b, name in byte_names.items()}
        end = model["end_of_word_suffix"]
        self.inner = np.array([self.vocabulary[byte_names[b]] for b in range(256)], np.int64)
        self.last = np.array([self.vocabulary[byte_names[b] + end] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(*(
            (self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in merges),
            strict=True))
        self.left, self.right, self.made = left, right, made
        keys = left * len(self.names) + right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge rule of each pair, -1 without one."""
        keys = a * len(self.names) + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and each word's number of ids."""
        sizes = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        symbol = np.append(self.inner[raw], -1)  # the extra place closes the last word
        symbol[ends - 1] = self.last[raw[ends - 1]]
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        after[ends - 1] = len(raw)
        before[ends - sizes] = len(raw)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[after[at] < len(raw)]
            rank = self.ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
            for r, i, j in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:], strict=False):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(at[i:j])

        index(np.arange(len(raw)))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # of overlapping pairs, every other one from the left
                chained = np.append(False, after[at[:-1]] == at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.made[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            earlier = before[at]
            index(np.concatenate([at, earlier[earlier < len(raw)]]))
        left_over = symbol[:-1] >= 0
        counts = np.add.reduceat(left_over, ends - sizes) if len(words) else sizes
        return symbol[:-1][left_over], counts

    def parts(self, unit: str) -> list[bytes]:
        """The word pieces of a text without white space."""
        if unit.isascii():
            return [w.encode() for w in self.words.findall(unit.lower())]
        # Other letters follow the library's own Unicode tables, which may be older than Python's.
        shown = self.library.pre_tokenizer.pre_tokenize_str(
            self.library.normalizer.normalize_str(unit))
        return [bytes(map(self.bytes_of.__getitem__, piece)) for piece, _ in shown]

    def units(self, text: str) -> list[str]:
        """Runs without white space, with special tokens on their own."""
        if self.specials.search(text):
            return [u for part in self.specials.split(text)
                    for u in ([part] if part in self.special else self.units(part))]
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
            return [u for u in regex.split(r"\p{White_Space}+", text) if u]
        return text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and each text's number of ids."""
        if self.store.size > _STORE:
            self.store = Store()
        store = self.store
        rows = [np.fromiter(map(store.__getitem__, self.units(t)), np.int64) for t in texts]
        if store.fresh:
            store.add(*self.encode_units(store.fresh))
        out, counts = _gather(store.ids, store.counts, np.concatenate([*rows, np.zeros(0, np.int64)]))
        return out, _group_sums(counts, rows)

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in order, and each one's number of ids."""
        known: dict[bytes, int] = {}
        parts = [[-1 - self.special[u]] if u in self.special else
                 [known.setdefault(p, len(known)) for p in self.parts(u)] for u in units]
        ids, counts = self.encode_words(list(known))
        # Special tokens follow the words: their ids are their own.
        special = sorted(self.special.values())
        place = {-1 - s: len(known) + i for i, s in enumerate(special)}
        flat = np.array([place[p] if p < 0 else p for ps in parts for p in ps], np.int64)
        out, part_counts = _gather(np.append(ids, special),
                                   np.append(counts, np.ones(len(special), np.int64)), flat)
        return out, _group_sums(part_counts, parts)


def _group_sums(values: np.ndarray, groups: list[Sized]) -> np.ndarray:
    """The sum of each group's values; the groups lie one after the other."""
    sums, sizes = np.concatenate(([0], np.cumsum(values))), np.array([len(g) for g in groups], np.int64)
    stops = np.cumsum(sizes)
    return sums[stops] - sums[stops - sizes]


def _gather(values: np.ndarray, counts: np.ndarray, chosen: np.ndarray,
            ) -> tuple[np.ndarray, np.ndarray]:
    """The values of the chosen groups one after the other, and each one's number of values."""
    starts, sizes = (np.cumsum(counts) - counts)[chosen], counts[chosen]
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[np.arange(len(shift)) + shift], sizes


def _model(definition: str) -> WordBpe:
    digest = hashlib.sha256(definition.encode()).hexdigest()
    return kept(("bpe", digest), lambda: WordBpe(definition))


def _token_lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(counts))).astype(np.int32), ids.astype(np.int32))


def _joined_names(lists: pa.ListArray, names: pa.Array) -> pa.Array:
    """Each list's token names with one space between them; null reads as an empty list."""
    counts = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(
        zero_copy_only=False)
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.compute.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets), names.take(lists.flatten())), " ")


def _mapped(docs: DataFrame, column: str, definition: str, make: Callable, added: dict[str, T.DataType],
            ) -> DataFrame:
    """Add the columns that ``make(model, values)`` gives for runs of rows; old ones of the names go."""
    names = [c for c in docs.columns if c.lower() not in added]
    at, sent = f"c{names.index(column)}", docs.sparkSession.sparkContext.broadcast(definition)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(sent.value)
        for batch in batches:
            for part in pieces([batch], at, _BATCH) if pa.types.is_string(
                    batch.schema.field(at).type) else [batch]:
                yield pa.RecordBatch.from_arrays([*part.columns, *make(model, part.column(at))],
                                                 names=[*part.schema.names, *added])

    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    schema = T.StructType([*rows.schema.fields, *(T.StructField(n, t) for n, t in added.items())])
    return rows.mapInArrow(mapped, schema).toDF(*names, *added)


_IDS, _DECODED = {"token_ids": T.ArrayType(T.IntegerType())}, {"decoded": T.StringType()}


def _encode(model: WordBpe, texts: pa.Array) -> list[pa.Array]:
    return [_token_lists(*model.encode([t or "" for t in texts.to_pylist()]))]


def _decode(model: WordBpe, lists: pa.ListArray) -> list[pa.Array]:
    return [_joined_names(lists, pa.array(model.names))]


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row, an array of ints; a column of this name is replaced.

    ``definition`` is the text of a tokenizer file. A null text has no tokens. Rows are treated one by
    one, so repeated rows get equal ids.
    """
    return _mapped(docs, text_col, definition, _encode, _IDS)


def decode_ids(docs: DataFrame, definition: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` to every row: the tokens' names joined by one space, special ones included.

    This is how a tokenizer without a decoder puts tokens together. Null ids give an empty text;
    a column named ``decoded`` is replaced.
    """
    return _mapped(docs, ids_col, definition, _decode, _DECODED)


def encode_and_decode(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one step, which keeps one Python worker a core busy."""
    def both(model: WordBpe, texts: pa.Array) -> list[pa.Array]:
        ids = _encode(model, texts)
        return ids + _decode(model, ids[0])

    return _mapped(docs, text_col, definition, both, _IDS | _DECODED)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name``, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, for every document."""
    definition = tokenizer_text("word_bpe_49k.json")
    docs = read(spark, base_path, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(docs, definition).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
