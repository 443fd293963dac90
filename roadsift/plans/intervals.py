"""How sure the comparison of the classifiers is: bootstrap intervals over whole accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsift.operators.bootstrap import resampled_sums
from roadsift.operators.evaluate import classification_metrics, confusion_counts, metrics_of_counts
from roadsift.operators.persist import materialize
from roadsift.plans import study as S
from roadsift.plans.models import scored_test_rows

METRICS = ["accuracy", "weighted_precision", "weighted_f1", "auc"]
CELLS = [f"c_{p}_{y}" for p in (0, 1) for y in (0, 1)]


def metric_intervals(scored: DataFrame, unit: str = S.KEY, resamples: int = 1000) -> DataFrame:
    """(model, metric, value, lower, upper, best_share) from scored rows of several models.

    ``lower`` and ``upper`` enclose 95% of the resamples. Each draws whole units, here accidents, as the rows
    of one are alike, and the same units for all models. ``best_share`` is the share of resamples in which
    no model has a greater value. A resample without both labels does not count for ``auc``.
    """
    counts = confusion_counts(scored, S.LABEL, "prediction", group=["model", unit]).drop("n")
    models = sorted(r.model for r in scored.select("model").distinct().collect())
    # One column for each model and cell of its grid: the models share the draws.
    wide = counts.groupBy(unit).agg(*[
        F.sum(F.when(F.col("model") == m, F.col(c)).otherwise(0)).alias(f"{c} {i}")
        for i, m in enumerate(models) for c in CELLS])
    sums = resampled_sums(wide, unit, wide.columns[1:], resamples)
    grids = sums.select("resample", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), *[F.col(f"{c} {i}").alias(c) for c in CELLS])
        for i, m in enumerate(models)]))).withColumn("n", sum((F.col(c) for c in CELLS), F.lit(0)))
    drawn = metrics_of_counts(grids.where("n > 0"), group=["resample", "model"]).unpivot(
        ["resample", "model"], METRICS, "metric", "value").where("value IS NOT NULL")
    best = F.max("value").over(Window.partitionBy("resample", "metric"))
    spread = drawn.withColumn("best", (F.col("value") == best).cast("double")).groupBy("model", "metric").agg(
        F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"),
        F.avg("best").alias("best_share"))
    values = classification_metrics(scored, S.LABEL, "prediction", group=["model"]).unpivot(
        ["model"], METRICS, "metric", "value")
    return values.join(spread, ["model", "metric"], "left").select(
        "model", "metric", "value", F.col("ends")[0].alias("lower"), F.col("ends")[1].alias("upper"),
        "best_share")


def classifier_metric_intervals(spark: SparkSession, base_path: str) -> DataFrame:
    """95% intervals for the metrics of the five classifiers and of the stand-in rule."""
    table = S.feature_table(spark, base_path)
    rule = S.rule_scored_test_rows(table).select(
        F.lit("rule").alias("model"), S.KEY, S.LABEL, F.col("prediction").cast("double"))
    scored = scored_test_rows(table).select("model", S.KEY, S.LABEL, "prediction")
    return metric_intervals(materialize(scored.unionByName(rule)))
