"""Hold-out evaluation of binary classifiers from prediction and label columns.

Every count-based metric follows from one pass that counts the four (prediction, label)
cells. For class c: P = tp / predicted (0 if never predicted), R = tp / actual (0 if absent),
F = 2PR / (P + R) (0 if both are 0), weight = actual / n. Weighted recall always equals
accuracy. The hard-prediction AUC is (TPR + TNR) / 2, the value a ROC curve over a 0/1 score
gives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CLASSES = (0, 1)


def _cell(p: int, y: int) -> str:
    return f"c_{p}_{y}"


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: Sequence[int] = _CLASSES, group: Sequence[str] = ()) -> DataFrame:
    """Wide counts ``c_<prediction>_<label>`` for every class pair, plus ``n``, in one pass."""
    p = F.col(prediction).cast("double")
    y = F.col(label).cast("double")
    aggs = [F.count_if((p == F.lit(float(a))) & (y == F.lit(float(b)))).alias(_cell(a, b))
            for a in classes for b in classes]
    aggs.append(F.count(F.lit(1)).alias("n"))
    return scored.groupBy(*group).agg(*aggs) if group else scored.agg(*aggs)


def confusion_grid(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   classes: Sequence[int] = _CLASSES, group: Sequence[str] = ()) -> DataFrame:
    """Zero-filled (prediction, label, rows) grid with one row per class pair."""
    wide = confusion_counts(scored, label, prediction, classes, group)
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("prediction"), F.lit(b).alias("label"),
                 F.col(_cell(a, b)).alias("rows"))
        for a in classes for b in classes]))
    return wide.select(*group, cells.alias("g")).select(*group, "g.*")


def _metric_columns(classes: Sequence[int]) -> dict[str, Column]:
    n = F.col("n").cast("double")
    tp = {c: F.col(_cell(c, c)).cast("double") for c in classes}
    actual = {c: sum((F.col(_cell(p, c)) for p in classes), F.lit(0)).cast("double")
              for c in classes}
    predicted = {c: sum((F.col(_cell(c, y)) for y in classes), F.lit(0)).cast("double")
                 for c in classes}
    prec = {c: F.coalesce(F.try_divide(tp[c], predicted[c]), F.lit(0.0)) for c in classes}
    rec = {c: F.coalesce(F.try_divide(tp[c], actual[c]), F.lit(0.0)) for c in classes}
    f1 = {c: F.coalesce(F.try_divide(2 * prec[c] * rec[c], prec[c] + rec[c]), F.lit(0.0))
          for c in classes}
    weight = {c: F.try_divide(actual[c], n) for c in classes}
    correct = sum((tp[c] for c in classes), F.lit(0.0))
    cols = {
        "test_rows": F.col("n").cast("bigint"),
        "accuracy": F.try_divide(correct, n),
        "error_rate": F.try_divide(n - correct, n),
        "weighted_precision": sum((weight[c] * prec[c] for c in classes), F.lit(0.0)),
        "weighted_recall": sum((weight[c] * rec[c] for c in classes), F.lit(0.0)),
        "weighted_f1": sum((weight[c] * f1[c] for c in classes), F.lit(0.0)),
    }
    if len(classes) == 2:
        neg, pos = classes
        tpr = F.try_divide(tp[pos], actual[pos])
        tnr = F.try_divide(tp[neg], actual[neg])
        cols["auc"] = (tpr + tnr) / F.lit(2.0)
    return cols


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction", classes: Sequence[int] = _CLASSES,
                           group: Sequence[str] = ()) -> DataFrame:
    """test_rows, accuracy, error_rate, weighted precision / recall / F1 and hard AUC.

    One aggregation over the scored rows (per ``group`` if given). ``auc`` is null when the
    rows hold only one label.
    """
    return metrics_of_counts(confusion_counts(scored, label, prediction, classes, group), classes, group)


def metrics_of_counts(counts: DataFrame, classes: Sequence[int] = _CLASSES,
                      group: Sequence[str] = ()) -> DataFrame:
    """The metrics of ``classification_metrics`` from rows of ``confusion_counts``."""
    return counts.select(*group, *[expr.alias(name) for name, expr in _metric_columns(classes).items()])


def score_auc(scored: DataFrame, label: str = "label", score: str = "score",
              positive: int = 1, group: Sequence[str] = (), ranges: int = 256) -> DataFrame:
    """Exact area under the ROC curve of a real-valued score, ties counted as half.

    AUC = P(score of a random positive > score of a random negative) + 0.5 P(equal). Rows are
    first reduced to (score, positives, negatives); the distinct scores fall into ranges between
    ``ranges`` boundaries computed once, are ranked within each, and the ranges' totals (a proven
    bound) give each one's offset - so no step sorts all scores in one task.
    Null when one class is absent.
    """
    g = list(group)
    is_pos = (F.col(label).cast("double") == F.lit(float(positive))).cast("long")
    by_score = (scored.where(F.col(score).isNotNull())
                .groupBy(*g, score)
                .agg(F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")))
    cuts = by_score.agg(F.percentile_approx(
        score, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    limits = F.array(*[F.lit(x) for x in sorted(set(cuts))]).cast("array<double>")
    below = F.aggregate(limits, F.lit(0), lambda n, x: n + (x < F.col(score)).cast("int"))
    ranged = by_score.withColumn("_part", below)
    local = Window.partitionBy("_part", *g).orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("neg_before_local", F.coalesce(F.sum("neg").over(local), F.lit(0)))
    part_totals = ranked.groupBy("_part", *g).agg(F.sum("neg").alias("part_neg"))
    earlier = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.withColumn(
        "neg_offset", F.coalesce(F.sum("part_neg").over(earlier), F.lit(0))
    ).select("_part", *g, "neg_offset")
    joined = ranked.join(F.broadcast(offsets), ["_part", *g])
    wins = F.col("pos") * (F.col("neg_offset") + F.col("neg_before_local") + 0.5 * F.col("neg"))
    out = joined.groupBy(*g).agg(F.sum(wins).alias("w"), F.sum("pos").alias("p"),
                                 F.sum("neg").alias("q"))
    return out.select(*g, F.try_divide(F.col("w"), F.col("p") * F.col("q")).alias("auc"))
