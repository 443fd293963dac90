"""Jobs over the study's merged rows, balanced sample and cleaned feature table.

Each job takes the SparkSession and the folder holding the exports (``accidents.parquet``,
``vehicles.parquet``, ``casualties.parquet``) and returns a DataFrame. Jobs whose purpose
includes writing a table also take an output folder (a fresh folder under the session's
shared checkpoint folder by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsift.functions.columns import keyed_uniform, severity_label
from roadsift.operators.evaluate import classification_metrics, confusion_grid
from roadsift.operators.information import choose_features
from roadsift.operators.persist import write_table
from roadsift.operators.prepare import collapse_categories, impute_mode
from roadsift.operators.profile import collect_modes, feature_summary
from roadsift.plans import study as S
from roadsift.settings import scratch_path
from roadsift.sources.tables import load_exports

KEY, VEHICLE = S.KEY, S.VEHICLE


def _child_multiplicity(vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """Per accident key: merged rows each of its accident rows produces (sum of v x c).

    Both sides are reduced to counts per (key, vehicle) before joining, and the per-key sum is
    combined map-side, so a pile-up never lands whole in one task.
    """
    v = vehicles.where(F.col(KEY).isNotNull() & F.col(VEHICLE).isNotNull()) \
        .groupBy(KEY, VEHICLE).agg(F.count(F.lit(1)).alias("v"))
    c = casualties.where(F.col(KEY).isNotNull() & F.col(VEHICLE).isNotNull()) \
        .groupBy(KEY, VEHICLE).agg(F.count(F.lit(1)).alias("c"))
    return v.join(c, [KEY, VEHICLE]).groupBy(KEY).agg(F.sum(F.col("v") * F.col("c")).alias("m"))


def merged_casualty_rows(spark: SparkSession, base_path: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write and return the study's starting table: one row per matching accident, vehicle
    and casualty row, with the keys, delivery time, severity and the 11 study features."""
    out = out_dir or scratch_path(spark, "merged_casualty_rows")
    return write_table(S.merged_rows(spark, base_path), out)


def joined_row_count(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows of the three-way join, counted without building it.

    Sum over keys of (accident rows x vehicle rows x casualty rows), from per-key counts.
    """
    t = load_exports(spark, base_path)
    a = t["accidents"].where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("a"))
    m = _child_multiplicity(t["vehicles"], t["casualties"])
    return m.join(a, KEY).agg(
        F.coalesce(F.sum(F.col("a") * F.col("m")), F.lit(0)).cast("bigint").alias("rows"))


def severity_label_recode(spark: SparkSession, base_path: str) -> DataFrame:
    """Every accidents row with its binary label (0 fatal, 1 non-fatal, others as stored)."""
    acc = load_exports(spark, base_path)["accidents"]
    return acc.select(KEY, "loaded_at", "Accident_Severity",
                      severity_label("Accident_Severity").alias("label"))


def class_distribution(spark: SparkSession, base_path: str) -> DataFrame:
    """Merged rows per label before sampling, with share and rank (rows desc, label asc).

    Uses per-key counts: each accident row contributes its child multiplicity to its label.
    """
    t = load_exports(spark, base_path)
    a = t["accidents"].where(F.col(KEY).isNotNull()).groupBy(
        KEY, severity_label("Accident_Severity").alias("label")).agg(
        F.count(F.lit(1)).alias("a"))
    m = _child_multiplicity(t["vehicles"], t["casualties"])
    counts = m.join(a, KEY).groupBy("label").agg(
        F.sum(F.col("a") * F.col("m")).cast("bigint").alias("rows"))
    # One row per distinct label value: a handful of rows, so a global window is fine here.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("rows").desc(), F.col("label").asc_nulls_first())
    return counts.select(
        "label", "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.row_number().over(order).alias("rank"))


def balanced_class_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows per label after keyed undersampling (all fatal rows, about 2% of the others)."""
    sample = S.sampled_rows(spark, base_path)
    return sample.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def rebalanced_sample_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """The rows chosen by the keyed undersampling, with their draw."""
    sample = S.sampled_rows(spark, base_path, draw_col="draw")
    return sample.select(*S.ROW_KEYS, "label", "draw")


def approx_rebalanced_class_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows per label after undersampling with Spark's unkeyed seeded sampler (seed 0)."""
    sample = S.unkeyed_sample(S.merged_rows(spark, base_path))
    return sample.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def severity_feature_screen(spark: SparkSession, base_path: str) -> DataFrame:
    """Correlation of each feature with the label over the sample, and the 0.14 selection."""
    return S.feature_screen(S.sampled_rows(spark, base_path))


def label_correlations(spark: SparkSession, base_path: str) -> DataFrame:
    """Correlation of every study column with the label, null read as 0 and pairwise."""
    return S.sample_correlations(S.sampled_rows(spark, base_path))


def feature_modes(spark: SparkSession, base_path: str) -> DataFrame:
    """Most frequent value of each study column over the sample, with and without -1/null."""
    return S.sample_modes(S.sampled_rows(spark, base_path))


def sentinel_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """-1 and null counts per study column before and after mode imputation of the sample."""
    return S.sentinel_audit_table(S.study_sample(spark, base_path))


def fatality_feature_table(spark: SparkSession, base_path: str,
                           out_dir: str | None = None) -> DataFrame:
    """Build, write and return the cleaned, split table; also writes the -1 audit next to it."""
    out = out_dir or scratch_path(spark, "fatality_feature_table")
    sample = S.study_sample(spark, base_path)
    modes = collect_modes(sample, S.FEATURES)
    write_table(S.sentinel_audit_table(sample, modes), f"{out}/sentinel_audit")
    table = S.mark_split(S.clean_features(sample, modes), S.ROW_KEYS, S.SPLIT_SEED,
                         S.TRAIN_FRACTION).select(*S.ROW_KEYS, "label", *S.FEATURES, "is_train")
    return write_table(table, f"{out}/cleaned")


def feature_vectors(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned rows without null features, the 11 features packed as array<double>."""
    return S.vectors(S.build_feature_table(S.study_sample(spark, base_path)))


def train_test_split_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows per (is_train, label) of the cleaned table."""
    table = S.build_feature_table(S.study_sample(spark, base_path))
    return table.groupBy("is_train", "label").agg(F.count(F.lit(1)).alias("rows"))


def grouped_train_test_split(spark: SparkSession, base_path: str) -> DataFrame:
    """A 70/30 split drawn per accident key, so an accident never lands on both sides."""
    sample = S.sampled_rows(spark, base_path)
    side = F.when(keyed_uniform(S.SPLIT_SEED, KEY) < F.lit(S.TRAIN_FRACTION), F.lit("train")) \
        .otherwise(F.lit("test"))
    return sample.withColumn("side", side).groupBy("side", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("accidents"))


def train_only_imputation(spark: SparkSession, base_path: str) -> DataFrame:
    """Modes from training rows only and how many -1 codes they replace on each side."""
    return S.train_only_modes(S.study_sample(spark, base_path))


def merged_feature_modes(accidents: DataFrame, vehicles: DataFrame,
                         casualties: DataFrame) -> dict[str, int | None]:
    """Modes of the 11 features over all merged rows, without building the merged rows.

    An accident row appears in as many merged rows as its key's child multiplicity
    (sum over vehicles of vehicle rows x casualty rows); a vehicle row in (accident rows of its
    key) x (casualty rows of its vehicle). Value counts are those weights summed, so only
    per-key counts are joined; vehicle values are summed per (key, feature, value) first, which
    collapses a pile-up before it meets the accident counts.
    """
    keyed = F.col(KEY).isNotNull() & F.col(VEHICLE).isNotNull()
    c = casualties.where(keyed).groupBy(KEY, VEHICLE).agg(F.count(F.lit(1)).alias("c"))
    m = _child_multiplicity(vehicles, casualties)
    a = accidents.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("a"))
    acc = accidents.select(KEY, *[F.col(f).cast("int") for f in S.ACCIDENT_FEATURES]) \
        .unpivot([KEY], S.ACCIDENT_FEATURES, "column", "value") \
        .join(m, KEY).groupBy("column", "value").agg(F.sum("m").alias("rows"))
    veh = vehicles.where(keyed).select(KEY, VEHICLE, *S.VEHICLE_FEATURES) \
        .unpivot([KEY, VEHICLE], S.VEHICLE_FEATURES, "column", "value") \
        .join(c, [KEY, VEHICLE]).groupBy(KEY, "column", "value").agg(F.sum("c").alias("w")) \
        .join(a, KEY).groupBy("column", "value").agg(F.sum(F.col("w") * F.col("a")).alias("rows"))
    freq = acc.unionByName(veh)
    valid = F.col("value").isNotNull() & (F.col("value") != F.lit(-1))
    best = freq.where(valid).groupBy("column").agg(
        F.max(F.struct(F.col("rows"), (-F.col("value")).alias("neg"), F.col("value"))).alias("b"))
    found = {r["column"]: r["b"]["value"] for r in best.collect()}
    return {f: found.get(f) for f in S.FEATURES}


def full_mode_imputation(spark: SparkSession, base_path: str) -> DataFrame:
    """All merged rows with -1 replaced by the feature's mode over all merged rows."""
    t = load_exports(spark, base_path)
    modes = merged_feature_modes(t["accidents"], t["vehicles"], t["casualties"])
    merged = S.merge_exports(t["accidents"], t["vehicles"], t["casualties"])
    return impute_mode(merged, modes).select(*S.ROW_KEYS, *S.FEATURES)


def feature_means_by_label(spark: SparkSession, base_path: str) -> DataFrame:
    """Per label and cleaned feature: non-null rows, mean, population stddev, min and max."""
    table = S.build_feature_table(S.study_sample(spark, base_path))
    return feature_summary(table, "label", S.FEATURES)


def _rule_metrics(spark: SparkSession, base_path: str) -> DataFrame:
    table = S.build_feature_table(S.study_sample(spark, base_path))
    return classification_metrics(S.rule_scored_test_rows(table))


def rule_confusion_grid(spark: SparkSession, base_path: str) -> DataFrame:
    """Zero-filled 2x2 (prediction, label) counts of the stand-in rule on the test rows."""
    table = S.build_feature_table(S.study_sample(spark, base_path))
    return confusion_grid(S.rule_scored_test_rows(table))


def rule_accuracy(spark: SparkSession, base_path: str) -> DataFrame:
    """Accuracy of the stand-in rule on the test rows."""
    return _rule_metrics(spark, base_path).select("accuracy")


def rule_error_rate(spark: SparkSession, base_path: str) -> DataFrame:
    """Misclassification rate of the stand-in rule on the test rows."""
    return _rule_metrics(spark, base_path).select("error_rate")


def rule_weighted_precision(spark: SparkSession, base_path: str) -> DataFrame:
    """Class-weighted precision of the stand-in rule on the test rows."""
    return _rule_metrics(spark, base_path).select("weighted_precision")


def rule_weighted_recall(spark: SparkSession, base_path: str) -> DataFrame:
    """Class-weighted recall of the stand-in rule on the test rows (equals accuracy)."""
    return _rule_metrics(spark, base_path).select("weighted_recall")


def rule_weighted_f1(spark: SparkSession, base_path: str) -> DataFrame:
    """Class-weighted F1 of the stand-in rule on the test rows."""
    return _rule_metrics(spark, base_path).select("weighted_f1")


def hard_prediction_auc(spark: SparkSession, base_path: str) -> DataFrame:
    """ROC AUC of the stand-in rule's hard 0/1 prediction: (TPR + TNR) / 2."""
    return _rule_metrics(spark, base_path).select("auc")


def merged_rows_deduplicated(spark: SparkSession, base_path: str) -> DataFrame:
    """The merged rows built from current accidents and distinct vehicles and casualties."""
    t = S.deduplicated_exports(spark, base_path)
    return S.merge_exports(t["accidents"], t["vehicles"], t["casualties"].distinct())


def merged_column_correlations(spark: SparkSession, base_path: str) -> DataFrame:
    """Correlation of every numeric column of the merged table with the fatal label."""
    t = load_exports(spark, base_path)
    return S.every_column_screen(t["accidents"], t["vehicles"], t["casualties"])


def non_redundant_feature_choice(spark: SparkSession, base_path: str) -> DataFrame:
    """Columns of the merged table that each tell something new about the label, in order of choice."""
    t = load_exports(spark, base_path)
    sample, columns = S.every_column_sample(t["accidents"], t["vehicles"], t["casualties"])
    # A casualty's severity is part of the answer, and row numbers mean nothing.
    columns = [c for c in columns if c.split(": ")[1] not in ("Casualty_Severity", VEHICLE, S.CASUALTY)]
    chosen = choose_features(sample, columns, S.LABEL, most=len(S.FEATURES))
    return spark.createDataFrame(
        [(i, *c.column.split(": "), c.information, c.gain) for i, c in enumerate(chosen, 1)],
        "step int, table_name string, column_name string, information double, gain double")


def collapsed_vehicle_codes(spark: SparkSession, base_path: str) -> DataFrame:
    """Vehicle rows with their accident's junction code, all code columns collapsed."""
    t = load_exports(spark, base_path)
    vehicles = t["vehicles"].select(S.KEY, S.VEHICLE, *S.VEHICLE_FEATURES)
    joined = vehicles.join(t["accidents"].select(S.KEY, "Junction_Detail"), S.KEY)
    return collapse_categories(joined).select(S.KEY, S.VEHICLE, "Junction_Detail", *S.VEHICLE_FEATURES)
