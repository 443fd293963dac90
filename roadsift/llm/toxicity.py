"""Toxic passages by maximum-scoring segments.

Each token scores its log-odds between toxic and clean training texts, smoothed by a Dirichlet
prior. A scan linear in the text's length finds all maximal segments; one of score S in a text of
m words is as good as K * m * exp(-S) such segments expected by chance, the extreme-value law for
segment scores. The segments that chance does not explain are the toxic passages, and their joint
surprise, put on a probability scale with training texts set aside for it, is the text's score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import held_out, pieces, read, sampled_ids

TRAINING_ROWS = 20_000
PRIOR = 0.5
CERTAIN = 3.0
K = 0.1
REACH = 50
_STEM = 5
_EDGES = ".,;:!?\"'()#*$%&|"


@dataclass
class ToxicityModel:
    """Scores of telling tokens, the score of all others, and the logistic scale of a surprise."""

    weights: dict[str, float]
    rest: float
    slope: float = 1.0
    offset: float = -2.0


def tokens(word: str) -> tuple[str, str]:
    """A word as it is counted, in lower case without marks around it, and its beginning.

    The beginning stands for all forms of a word, so that rare ones are known too.
    """
    word = word.lower().strip(_EDGES)
    return word, word[:_STEM] + "*" if len(word) >= _STEM else word


def segments(places: list[int], scores: list[float], rest: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text, as (first word, word after the last, score).

    ``places`` and ``scores`` are those of the words with a positive score; every word between
    scores ``rest``, which is 0 or less.
    """
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    left: list[int] = []  # the nearest earlier segment with a lower sum before it
    total, at = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        total += rest * (place - at)
        first, end, low, high = place, place + 1, total, total + score
        total, at = high, place + 1
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = left[j]
            if j < 0 or found[j][3] >= high:
                found.append((first, end, low, high))
                left.append(j)
                break
            first, low = found[j][0], found[j][2]
            del found[j:], left[j:]
    return [(first, end, high - low) for first, end, low, high in found]


def _scorer(weights: dict[str, float], rest: float,
            ) -> Callable[[str], tuple[float, list[tuple[int, int, float]]]]:
    class Seen(dict):
        def __missing__(self, word: str) -> float:
            if len(self) > 500_000:
                self.clear()
            value = self[word] = max(weights.get(t, 0.0) for t in tokens(word))
            return value

    seen = Seen()

    def surprise(text: str) -> tuple[float, list[tuple[int, int, float]]]:
        words = text.split()
        found = list(map(seen.__getitem__, words))
        if not any(found):
            return 0.0, []
        # The odds are of a token's presence, so one said again soon adds less: a half, a third and so
        # on. What was said is forgotten with the distance, and later passages count in full.
        places, scores, said = np.flatnonzero(found).tolist(), [], {}
        for i in places:
            word = tokens(words[i])[0]
            last, times = said.get(word, (i, 0.0))
            times *= math.exp((last - i) / REACH)
            scores.append(found[i] / (1 + times))
            said[word] = i, times + 1
        chance = math.log(K * len(found)) if K * len(found) > 1 else 0.0
        passages = [s for s in segments(places, scores, rest) if s[2] > chance]
        return sum(s[2] - chance for s in passages), passages

    return surprise


def fit_toxicity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from texts labelled 0 or 1, all of which are read; rows with a null are left out.

    Three quarters by id give the tokens' log-odds, counted once a text; the others set the
    probability scale. ``docs`` must be a bounded sample: one figure a text returns to the driver.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                       F.col(label_col).cast("int").alias("toxic")).where(
                           "id is not null and text is not null and toxic in (0, 1)")

    def aside(row_id: str) -> bool:
        return crc32(f"scale {row_id}".encode()) % 4 == 0

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            uses: Counter = Counter()  # in clean texts, with repeats
            for row_id, text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not aside(row_id):
                    # The empty token, which every text has, counts the texts, and its uses the words.
                    words = Counter(text.split())
                    seen[toxic].update({"", *chain.from_iterable(map(tokens, words))})
                    if not toxic:
                        uses[""] += words.total()
                        for word, n in words.items():
                            for token in set(tokens(word)) - {""}:
                                uses[token] += n
            yield pa.record_batch({
                "token": pa.array([w for x in seen.values() for w in x], pa.string()),
                "bad": pa.array([0] * len(seen[0]) + [*seen[1].values()], pa.int64()),
                "good": pa.array([*seen[0].values()] + [0] * len(seen[1]), pa.int64()),
                "uses": pa.array([uses[w] for w in seen[0]] + [0] * len(seen[1]), pa.int64())})

    counts = rows.mapInArrow(counted, "token string, bad long, good long, uses long").groupBy("token").agg(
        *[F.sum(c).alias(c) for c in ("bad", "good", "uses")]).where("bad > 1 or token = ''")
    table = counts.toPandas().set_index("token")
    if "" not in table.index or not table.loc["", "bad"] or not table.loc["", "good"]:
        return ToxicityModel({}, 0.0)
    texts = table.loc[""]
    table = table.drop(index="")
    odds = (np.log((table.bad + PRIOR) / (texts.bad - table.bad + PRIOR))
            - np.log((table.good + PRIOR) / (texts.good - table.good + PRIOR)))
    spread = np.sqrt(1 / (table.bad + PRIOR) + 1 / (table.good + PRIOR))
    telling = odds[(odds / spread > CERTAIN) & (odds > 1)]
    # With this score for all other words, exp(score) has mean 1 at most over the words of clean
    # texts, as the law asks.
    gain = ((np.exp(telling) - 1) * (table.uses[telling.index] + PRIOR)).sum() / max(texts.uses, 1)
    model = ToxicityModel(telling.to_dict(), float(np.log1p(-min(gain, 0.2))))

    weights, rest = model.weights, model.rest

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surprise = _scorer(weights, rest)
        for batch in pieces(batches, "text"):
            kept = [(surprise(text)[0], toxic) for row_id, text, toxic in
                    zip(*(c.to_pylist() for c in batch.columns), strict=True) if aside(row_id)]
            yield pa.record_batch({"x": pa.array([x for x, _ in kept], pa.float64()),
                                   "y": pa.array([y for _, y in kept], pa.int32())})

    scale = rows.mapInArrow(measured, "x double, y int").toPandas()
    if scale.y.nunique() == 2:
        model.slope, model.offset = _logistic(np.minimum(scale.x, 30).to_numpy(), scale.y.to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method."""
    order = np.lexsort((y, x))
    design, y, beta = np.stack([x, np.ones_like(x)], axis=1)[order], y[order], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (y - p) - ridge * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(beta[0], 1e-3)), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``is_toxic`` and ``toxic_passages`` to every row.

    A passage is its first word, the word after its last, and its score. Input columns of these
    names are replaced. A null or empty text has no passage and gets the lowest score.
    """
    names = [c for c in docs.columns
             if c.lower() not in ("toxicity", "is_toxic", "toxic_passages")]
    at = f"c{names.index(text_col)}"
    passage = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType()),
                            T.StructField("score", T.DoubleType())])
    arrow = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    sent = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.rest, model.slope, model.offset))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, rest, slope, offset = sent.value
        surprise = _scorer(weights, rest)
        for batch in pieces(batches, at):
            found = [surprise(text or "") for text in batch.column(at).to_pylist()]
            scores = [1 / (1 + math.exp(-(slope * min(x, 30.0) + offset))) for x, _ in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()),
                 pa.array([x >= threshold for x in scores], pa.bool_()),
                 pa.array([[dict(zip(("first", "end", "score"), p, strict=True)) for p in passages]
                           for _, passages in found], arrow)],
                names=[*batch.schema.names, "toxicity", "is_toxic", "toxic_passages"])

    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    schema = T.StructType([*rows.schema.fields, T.StructField("toxicity", T.DoubleType()),
                           T.StructField("is_toxic", T.BooleanType()),
                           T.StructField("toxic_passages", T.ArrayType(passage))])
    return rows.mapInArrow(scored, schema).toDF(*names, "toxicity", "is_toxic", "toxic_passages")


def document_toxicity(spark: SparkSession, base_path: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that are not held out."""
    docs = read(spark, base_path, "documents").select("doc_id", "text")
    labels = read(spark, base_path, "labels").where(
        ~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = fit_toxicity(docs.join(F.broadcast(sampled_ids(labels, TRAINING_ROWS)), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"))
