"""Quality rules for texts, told by DataFrame functions alone.

Base rules count symbols, repeated lines and repeated passages. What they pass is judged by a
log-likelihood ratio: hashed n-grams (each word, the character trigram that ends it, and the word with
the next one) have one multinomial over trusted texts and one over the raw corpus, and a document is
kept if its n-grams' mean log ratio reaches a fixed threshold. Every count is over whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD_BREAK, read, sampled_ids

BUCKETS = 1 << 17
THRESHOLD = -0.25
TRUSTED_ROWS = 20_000
SYMBOLS = "#*$%&|<>"
_RUN = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def _grams(word: Column) -> tuple[Column, Column]:
    """The buckets of a word and of its ending."""
    return (F.pmod(F.hash(word), F.lit(BUCKETS)),
            F.pmod(F.hash(F.substring(word, -3, 3), F.lit(1)), F.lit(BUCKETS)))


def _pairs(words: Column) -> Column:
    """The bucket of each word with the next one.

    All words that follow themselves share a bucket: each such pair alone is too rare to be known.
    """
    def pair(word: Column, i: Column) -> Column:
        following = F.get(words, i + 1)
        return F.pmod(F.when(word == following, F.lit(0)).otherwise(
            F.hash(word, following, F.lit(2))), F.lit(BUCKETS))

    return F.transform(words, pair)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is named and wherever
    Spark moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated(words: Column) -> Column:
    """How many words lie in a run of 8 that the text has twice or more."""
    def doubled(hashes: Column, length: int) -> Column:
        # Hashes of runs twice as long, each from those of two runs that follow each other.
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + length)))

    def covered(places: Column) -> Column:
        return F.aggregate(F.transform(places, lambda p, k: F.least(
            F.lit(_RUN), F.coalesce(F.get(places, k + 1) - p, F.lit(_RUN)))),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def again(ordered: Column) -> Column:
        # Places of hashes that equal a neighbour's once sorted.
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(x.h == F.get(ordered, k).h, F.lit(False))

        return F.sort_array(F.transform(F.filter(
            ordered, lambda x, k: same(x, k + 1) | same(x, k - 1)), lambda x: x.i))

    def count(runs: Column) -> Column:
        pairs = F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(
            F.sort_array(pairs), lambda x: _let(again(x), covered))).otherwise(F.lit(0).cast("long"))

    twos = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    eights = _let(twos, lambda x: _let(doubled(x, 2), lambda y: doubled(y, 4)))
    return _let(F.slice(eights, F.lit(1), F.greatest(F.lit(0), F.size(words) - (_RUN - 1))), count)


def fit_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", rows: int = TRUSTED_ROWS) -> list[float]:
    """Log ratio of each n-gram bucket's share in trusted texts to its share in all of ``docs``.

    ``trusted`` has the ids of texts known to be good; ``rows`` of them at most are taken, in the
    order of a hash, so that they can be sent to every task. The raw corpus is counted whole.
    A bucket's trusted count is compared with the one that its raw count lets expect, each with one more,
    so that rare n-grams say little. Without any trusted text all ratios are 0.
    """
    ids = sampled_ids(trusted.select(F.col(id_col).alias("id")), rows).withColumn("good", F.lit(1))
    words = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    counts = (words.join(F.broadcast(ids), "id", "left")
              .select(F.coalesce("good", F.lit(0)).alias("good"), F.inline(F.arrays_zip(
                  F.col("words").alias("word"), _pairs(F.col("words")).alias("pair"))))
              .toDF("good", "word", "pair")
              .select("good", F.explode(F.array(*_grams(F.col("word")), "pair")).alias("gram"))
              .groupBy("gram").agg(F.count("*").alias("n"), F.sum("good").alias("good"))).collect()
    ratios, known = [0.0] * BUCKETS, sum(row["good"] for row in counts)
    if known:
        share = known / sum(row["n"] for row in counts)
        for row in counts:
            ratios[row["gram"]] = math.log(row["good"] + 1) - math.log(row["n"] * share + 1)
    return ratios


def apply_rules(docs: DataFrame, ratios: list[float], text_col: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """Add rule figures and the verdict to every row of ``docs``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``ratio`` (null without words) and ``kept``; input columns of these names
    are replaced. A null text has no words, so it fails the base rules.
    """
    names = [c for c in docs.columns if c.lower() not in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "ratio", "kept")]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # A subquery's value: as a constant, all ratios would be spelled out wherever Spark describes the plan.
    weights = docs.sparkSession.createDataFrame(pa.table({"weights": pa.array(
        [[float(f"{x:.4f}") for x in ratios]], pa.list_(pa.float64()))})).scalar()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def total(words: Column, weights: Column) -> Column:
        grams = F.aggregate(words, F.lit(0.0), lambda t, w: t + sum(
            F.get(weights, g) for g in _grams(w)))
        return F.aggregate(_pairs(words), grams, lambda t, g: t + F.get(weights, g))

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias(
                "n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias(
                "n_dup_lines"),
            _repeated(words).alias("n_repeat_words"),
            (_let(F.col("`gram weights`"), lambda w: total(words, w))
             / F.nullif(3 * F.size(words), F.lit(0))).alias("ratio"))

    def judged(x: Column) -> Column:
        failed = (x.n_words < 20) | (100 * x.n_repeat_words > 30 * x.n_words)
        return F.struct(
            *[x[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words")],
            failed.alias("base_failed"), x.ratio.alias("ratio"),
            (~failed & (x.ratio >= threshold)).alias("kept"))

    rules = _let(_let(_words(text), figures), judged)
    return docs.withColumn("gram weights", weights).select(
        *[F.col(f"`{c}`") for c in names], rules.alias("quality rules")).select(
        *[F.col(f"`{c}`") for c in names], "`quality rules`.*")


def trusted_ids(spark: SparkSession, base_path: str) -> DataFrame:
    """Documents that the labels call good."""
    return read(spark, base_path, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, base_path: str) -> DataFrame:
    """Rule figures and verdict for every document."""
    docs = read(spark, base_path, "documents").select("doc_id", "text")
    ratios = fit_ratios(docs, trusted_ids(spark, base_path))
    return apply_rules(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio")
