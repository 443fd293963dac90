"""The study's model comparison on fairer rows: without repeats, and without leakage.

Both jobs feed the models of ``plans.models``. One builds the balanced sample from deduplicated
rows. The other splits by accident and learns the values for missing codes from training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.functions.columns import keyed_uniform
from roadsift.operators.persist import write_table
from roadsift.operators.prepare import collapse_categories
from roadsift.operators.profile import collect_modes
from roadsift.plans import study as S
from roadsift.plans.models import compare_models
from roadsift.settings import scratch_path

METRICS = ["accuracy", "error_rate", "weighted_precision", "weighted_recall", "weighted_f1", "auc"]


def study_on_deduplicated_rows(spark: SparkSession, base_path: str,
                               out_dir: str | None = None) -> DataFrame:
    """The study from balanced sample to model metrics, in which a repeated row counts once."""
    out = out_dir or scratch_path(spark, "study_on_deduplicated_rows")
    sample = write_table(S.deduplicated_sample(spark, base_path), f"{out}/balanced_sample")
    table = write_table(S.build_feature_table(sample), f"{out}/cleaned")
    label0, label1, train = table.agg(
        F.count_if(F.col(S.LABEL) == 0), F.count_if(F.col(S.LABEL) == 1), F.count_if("is_train")).first()
    return compare_models(table, out).select(
        "model", F.lit(label0).cast("long").alias("label0_rows"),
        F.lit(label1).cast("long").alias("label1_rows"),
        F.lit(train).cast("long").alias("train_rows"), "test_rows", *METRICS)


def split_by_accident(sample: DataFrame) -> DataFrame:
    """Mark about 70% of the accidents for training, with all their rows."""
    return sample.withColumn("is_train", keyed_uniform(S.SPLIT_SEED, S.KEY) < S.TRAIN_FRACTION)


def learned_modes(train: DataFrame) -> dict[str, int]:
    """Each feature's most frequent value but -1 and null; 0 without any."""
    return {c: mode or 0 for c, mode in collect_modes(train, S.FEATURES).items()}


def filled_and_collapsed(rows: DataFrame, modes: dict[str, int]) -> DataFrame:
    """Replace -1 and null by the given values, then collapse the code columns."""
    return collapse_categories(rows.withColumns({
        c: F.when(F.col(c) != -1, F.col(c)).otherwise(F.lit(mode)) for c, mode in modes.items()}))


def grouped_split_model_comparison(spark: SparkSession, base_path: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Metrics of all five models when nothing about the test accidents reaches the training."""
    out = out_dir or scratch_path(spark, "grouped_split_model_comparison")
    sample = write_table(split_by_accident(S.sampled_rows(spark, base_path)), f"{out}/balanced_sample")
    modes = learned_modes(sample.where("is_train"))
    write_table(spark.createDataFrame(sorted(modes.items()), "feature string, mode int"), f"{out}/modes")
    table = write_table(filled_and_collapsed(sample, modes), f"{out}/cleaned")
    train = table.where("is_train").count()
    return compare_models(table, out).select(
        "model", F.lit(train).cast("long").alias("train_rows"), "test_rows", *METRICS)
