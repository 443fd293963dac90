"""The study run with Spark's unkeyed seeded samplers instead of keyed draws.

This recipe keeps all fatal rows and samples 2% of the others with ``sampleBy`` (seed 0), takes modes that
count -1 and null as values (a null mode turns -1 into null), collapses codes, splits with
``randomSplit([0.7, 0.3], seed=123)``, fits the five models and clusters the training rows. Spark's seeded
samplers draw per partition, so on the same input files and partitioning the job chooses the same
rows every time, and on a different layout it chooses different ones. The keyed jobs in
``study_queries`` are the layout-independent version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators.persist import materialize, write_table
from roadsift.operators.prepare import collapse_categories
from roadsift.operators.profile import collect_modes
from roadsift.plans import study as S
from roadsift.plans.clusters import kmeans_report, points_of
from roadsift.plans.models import compare_models
from roadsift.plans.variants import METRICS
from roadsift.settings import scratch_path

SAMPLER_SEED = 0
SPLITTER_SEED = 123


def clean_counting_missing(sample: DataFrame) -> DataFrame:
    """Modes counting -1 and null (null smallest on ties); -1 becomes the mode, then collapse."""
    modes = collect_modes(sample, S.FEATURES, count_sentinel=True)
    return collapse_categories(sample.withColumns({
        c: F.when(F.col(c) == -1, F.lit(m).cast("int")).otherwise(F.col(c)) for c, m in modes.items()}))


def randomly_split(rows: DataFrame) -> DataFrame:
    """All rows, each marked for training or test by Spark's ``randomSplit``; ``rows`` is read twice."""
    train, test = rows.randomSplit([S.TRAIN_FRACTION, 1 - S.TRAIN_FRACTION], SPLITTER_SEED)
    return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))


def unkeyed_study_metrics(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Per model: training and test rows and hold-out metrics of the study run with unkeyed samplers.

    Writes the sampled, marked rows, the metrics, the count grids and the k-means report.
    """
    out = out_dir or scratch_path(spark, "unkeyed_study")
    sample = materialize(S.unkeyed_sample(S.merged_rows(spark, base_path), SAMPLER_SEED))
    cleaned = materialize(clean_counting_missing(sample).select(*S.ROW_KEYS, S.LABEL, *S.FEATURES))
    table = write_table(randomly_split(cleaned), f"{out}/sampled_rows")
    write_table(kmeans_report(points_of(table)), f"{out}/kmeans_report")
    train = table.where("is_train").count()
    return compare_models(table, out).select(
        "model", F.lit(train).cast("long").alias("train_rows"), "test_rows", *METRICS)
