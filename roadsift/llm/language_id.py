"""Language identification with n-gram filters whose slots hold a bit for each language.

One Bloom filter per language is stored bit-sliced: slot i has bit l set if language l's filter
has slot i set, so the AND of an n-gram's few slots names every language that holds it, in one
lookup whatever the number of languages. A text's n-grams are counted per language, the count
that chance alone would give is taken off, and the language with most n-grams left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import held_out, kept, mix, pieces, read, sampled_ids

UNDETERMINED = "und"
SLOTS = 1 << 18
PROBES = 2
TRAINING_ROWS = 20_000
_SLICE = 1 << 20


@dataclass
class Filters:
    """Languages in order, and for each slot the bits of the languages that set it."""

    languages: list[str]
    slots: np.ndarray

    def chance(self) -> np.ndarray:
        """How likely each language's filter holds an n-gram that it never got."""
        bits = np.arange(len(self.languages), dtype=np.uint64)
        return np.array([((self.slots >> b) & np.uint64(1)).mean() ** PROBES for b in bits])


def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _probes(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(20 * i)).astype(np.int64) & (SLOTS - 1) for i in range(PROBES)]


def letter_trigrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed trigrams with a letter in the middle, and the text each is from, in slices.

    Case is ignored and everything but letters reads as one blank.
    """
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    is_letter = kept("letters", _letters)
    for at in range(0, len(points) - 2, _SLICE):
        part = points[at:at + _SLICE + 2]
        letter = is_letter[part]
        part = np.where(letter, part, 0).astype(np.uint64)
        middle = np.flatnonzero(letter[1:-1])
        grams = mix((part[middle] << np.uint64(42)) | (part[middle + 1] << np.uint64(21))
                    | part[middle + 2])
        yield grams, np.searchsorted(ends, middle + at, side="right")


def fit_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                share: float = 0.2, least: int = 3) -> Filters:
    """Learn the filters from rows with a text and a language, all of which are read.

    A language holds an n-gram if it was seen there ``least`` times and its rate is ``share`` of
    its highest rate in any language, so stray foreign sentences do not count. 64 languages at most.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            names, codes = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str),
                                     return_inverse=True)
            grams, langs = (np.concatenate(x) for x in zip(*(
                (g, codes[t]) for g, t in letter_trigrams(_lowered(batch.column("text")))),
                strict=True))
            for i, name in enumerate(names):
                found, n = np.unique(grams[langs == i], return_counts=True)
                yield pa.record_batch({"lang": pa.array([str(name)] * len(found), pa.string()),
                                       "gram": pa.array(found.view(np.int64)), "n": pa.array(n)})

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    counts = rows.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    table = counts.where(F.col("n") >= least).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    if len(languages) > 64:
        raise ValueError("64 languages at most")
    codes = np.array([languages.index(x) for x in table.column("lang").to_pylist()], np.int64)
    grams, place = np.unique(table.column("gram").to_numpy().view(np.uint64), return_inverse=True)
    rates = np.zeros((len(grams), len(languages)))
    rates[place, codes] = table.column("n").to_numpy()
    rates /= np.maximum(rates.sum(axis=0), 1)
    slots = np.zeros(SLOTS, np.uint64)
    for i in range(len(languages)):
        held = grams[(rates[:, i] > 0) & (rates[:, i] >= share * rates.max(axis=1))]
        for probe in _probes(held):
            np.bitwise_or.at(slots, probe, np.uint64(1 << i))
    return Filters(languages, slots)


def _lowered(column: pa.Array) -> list[str]:
    return [(t or "").lower() for t in column.to_pylist()]


def predict_languages(docs: DataFrame, filters: Filters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row; input columns of these names are replaced.

    The score is the share of the text's n-grams that the language holds, beyond chance. Texts
    without a letter, null ones included, are ``und`` with score 0. Of languages with equal counts
    the first by name wins.
    """
    names = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    chance, at = filters.chance(), f"c{names.index(text_col)}"
    model = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.slots))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, slots = model.value
        for batch in pieces(batches, at):
            hits = np.zeros((len(languages), batch.num_rows))
            total = np.zeros(batch.num_rows)
            for grams, texts in letter_trigrams(_lowered(batch.column(at))):
                if not len(grams):
                    continue
                first, *more = _probes(grams)
                found = slots[first]
                for probe in more:
                    found &= slots[probe]
                cuts = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
                total[texts[cuts]] += np.diff(np.append(cuts, len(texts)))
                for i in range(len(languages)):
                    hits[i, texts[cuts]] += np.add.reduceat(
                        (found >> np.uint64(i)) & np.uint64(1), cuts)
            real = np.maximum(hits - chance[:, None] * total, 0) / (1 - chance[:, None] + 1e-12)
            score = np.clip(real / np.maximum(total, 1), 0, 1)
            best = score.argmax(axis=0) if languages else np.zeros(batch.num_rows, np.int64)
            known = (total > 0) & bool(languages)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array([languages[b] if k else UNDETERMINED for b, k in
                           zip(best, known, strict=True)], pa.string()),
                 pa.array([float(score[b, i]) if k else 0.0 for i, (b, k) in
                           enumerate(zip(best, known, strict=True))], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    return rows.mapInArrow(scored, schema).toDF(*names, "lang_pred", "lang_score")


def trained_filters(docs: DataFrame, rows: int = TRAINING_ROWS) -> Filters:
    """Filters from ``rows`` at most of the documents that have a language and are not held out."""
    ids = sampled_ids(docs.where(~held_out("doc_id") & F.col("lang").isNotNull()
                                 & F.col("text").isNotNull()).select("doc_id"), rows)
    return fit_filters(docs.join(F.broadcast(ids), "doc_id"))


def document_languages(spark: SparkSession, base_path: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, base_path, "documents")
    filters = trained_filters(docs)
    return predict_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
