"""The whole fatal-accident study as one job, writing every intermediate table.

Each step reads the previous step's written output, so the expensive join runs once, a
failure restarts from written tables, and every intermediate can be inspected. Keyed draws
make a rerun on the same input choose the same sample, split and test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators.persist import write_table
from roadsift.operators.profile import collect_modes
from roadsift.operators.relational import row_count
from roadsift.plans import clusters, models
from roadsift.plans import study as S
from roadsift.settings import scratch_path


def run_study(spark: SparkSession, base_path: str, out_dir: str) -> DataFrame:
    """Run the study from the exports under ``base_path`` into ``out_dir``; return metrics."""
    merged = write_table(S.merged_rows(spark, base_path), f"{out_dir}/merged_rows")
    write_table(row_count(merged), f"{out_dir}/merged_row_count")
    sample = write_table(S.balanced_sample(merged), f"{out_dir}/balanced_sample")
    write_table(sample.groupBy(S.LABEL).agg(F.count(F.lit(1)).alias("rows")),
                f"{out_dir}/balanced_class_counts")
    write_table(S.feature_screen(sample), f"{out_dir}/feature_screen")
    modes = collect_modes(sample, S.FEATURES)
    write_table(S.sentinel_audit_table(sample, modes), f"{out_dir}/sentinel_audit")
    cleaned = S.mark_split(S.clean_features(sample, modes), S.ROW_KEYS, S.SPLIT_SEED,
                           S.TRAIN_FRACTION).select(*S.ROW_KEYS, S.LABEL, *S.FEATURES,
                                                    "is_train")
    table = write_table(cleaned, f"{out_dir}/cleaned")
    scored = write_table(models.scored_test_rows(table), f"{out_dir}/scored_test_rows")
    metrics, grids = models.comparison_tables(scored)
    write_table(grids, f"{out_dir}/confusion_grids")
    write_table(clusters.kmeans_report(clusters.points_of(table)), f"{out_dir}/kmeans_report")
    return write_table(metrics, f"{out_dir}/metrics")


def fatality_study_end_to_end(spark: SparkSession, base_path: str,
                              out_dir: str | None = None) -> DataFrame:
    """The study end to end into a new output folder; returns the per-model metrics."""
    return run_study(spark, base_path, out_dir or scratch_path(spark, "fatality_study"))
