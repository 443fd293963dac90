"""The fatal-accident study, from the three exports to the cleaned, split feature table.

Flow: accidents, vehicles and casualties are inner-joined into one row per matching
(accident row, vehicle row, casualty row); severity becomes a binary label (0 fatal,
1 non-fatal); a keyed undersampling keeps every fatal row and about 2% of the rest; missing
codes (-1) are replaced by column modes; four code columns are collapsed; rows are marked for
training or test by a keyed draw. Keyed draws make the sample and split independent of
partitioning, so reruns and retried tasks choose the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.functions.columns import keyed_uniform, severity_label
from roadsift.operators.history import latest_per_key
from roadsift.operators.persist import materialize
from roadsift.operators.prepare import collapse_categories, feature_array, impute_mode
from roadsift.operators.profile import (
    collect_modes,
    column_modes,
    sentinel_counts,
    target_correlations,
)
from roadsift.operators.sampling import mark_split, rebalance_classes, stratified_sample
from roadsift.sources.tables import load_exports

KEY = "Accident_Index"
VEHICLE = "Vehicle_Reference"
CASUALTY = "Casualty_Reference"
ROW_KEYS = [KEY, VEHICLE, CASUALTY]
LABEL = "label"

# The study's 11 features, in the fixed order of its feature vector: eight from the accident
# record, then three from the vehicle record.
ACCIDENT_FEATURES = [
    "Number_of_Vehicles", "Number_of_Casualties", "First_Road_Class", "Speed_limit",
    "Junction_Detail", "Light_Conditions", "Urban_or_Rural_Area",
    "Did_Police_Officer_Attend_Scene_of_Accident",
]
VEHICLE_FEATURES = ["Junction_Location", "Skidding_and_Overturning", "Hit_Object_off_Carriageway"]
FEATURES = ACCIDENT_FEATURES + VEHICLE_FEATURES

SAMPLE_SEED = 0
SAMPLE_FRACTIONS = {0: 1.0, 1: 0.02}
SPLIT_SEED = 123
TRAIN_FRACTION = 0.7
CORRELATION_THRESHOLD = 0.14

MERGED_COLUMNS = [KEY, VEHICLE, CASUALTY, "loaded_at", "Accident_Severity", *FEATURES]


def merge_exports(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """One row per matching (accidents row, vehicles row, casualties row).

    Vehicles join casualties on (Accident_Index, Vehicle_Reference) first, which spreads a
    pile-up over its many vehicle numbers; the result then joins accidents on
    Accident_Index alone, where a pile-up is one hot key that Spark's skew-join handling splits.
    Keys match exactly as stored; null keys never match; repeated rows multiply.
    """
    a = accidents.select(KEY, "loaded_at", "Accident_Severity", *ACCIDENT_FEATURES)
    v = vehicles.select(KEY, VEHICLE, *VEHICLE_FEATURES)
    c = casualties.select(KEY, VEHICLE, CASUALTY)
    vc = v.join(c, [KEY, VEHICLE], "inner")
    return vc.join(a, KEY).select(*MERGED_COLUMNS)


def merged_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """The study's starting table read from the exports under ``base_path``."""
    t = load_exports(spark, base_path)
    return merge_exports(t["accidents"], t["vehicles"], t["casualties"])


def with_label(merged: DataFrame) -> DataFrame:
    """Add the binary label: 0 fatal, 1 non-fatal; other values pass through, null stays null."""
    return merged.withColumn(LABEL, severity_label("Accident_Severity"))


def balanced_sample(merged: DataFrame, seed: int = SAMPLE_SEED,
                    fractions: dict[int, float] | None = None,
                    draw_col: str | None = None) -> DataFrame:
    """Labelled rows of labels 0 and 1, undersampled by a keyed draw on the three row keys."""
    labelled = with_label(merged)
    return rebalance_classes(labelled, LABEL, fractions or SAMPLE_FRACTIONS, seed,
                             keys=ROW_KEYS, draw_col=draw_col)


def sampled_casualties(accidents: DataFrame, casualties: DataFrame) -> DataFrame:
    """Casualty rows that can end up in the balanced sample, found before anything is joined.

    The draw needs the casualty's keys alone, so about 98% of the rows never reach a join: what
    stays was drawn for the non-fatal class or belongs to an accident with a fatal delivery.
    """
    drawn = F.coalesce(keyed_uniform(SAMPLE_SEED, *ROW_KEYS) < SAMPLE_FRACTIONS[1], F.lit(False))
    fatal = accidents.where(severity_label("Accident_Severity") == 0).select(KEY).distinct()
    return casualties.where(drawn).unionByName(
        casualties.where(~drawn).join(fatal, KEY, "left_semi"))


def sampled_rows(spark: SparkSession, base_path: str, draw_col: str | None = None) -> DataFrame:
    """The balanced sample of the merged rows, joined from sampled casualties only."""
    t = load_exports(spark, base_path)
    few = sampled_casualties(t["accidents"], t["casualties"].select(*ROW_KEYS))
    return balanced_sample(merge_exports(t["accidents"], t["vehicles"], few), draw_col=draw_col)


def deduplicated_exports(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """Current accidents, and vehicles without repeated rows, which their two keys tell apart.

    Casualty rows have no such key. They are as delivered: compare whole rows, after any filter.
    """
    t = load_exports(spark, base_path)
    return t | {"accidents": latest_per_key(t["accidents"], KEY, "loaded_at", None),
                "vehicles": t["vehicles"].dropDuplicates([KEY, VEHICLE])}


def deduplicated_sample(spark: SparkSession, base_path: str) -> DataFrame:
    """The balanced sample of the deduplicated merged rows, joined from sampled casualties only."""
    t = deduplicated_exports(spark, base_path)
    few = sampled_casualties(t["accidents"], t["casualties"]).distinct()
    return balanced_sample(merge_exports(t["accidents"], t["vehicles"], few))


def unkeyed_sample(merged: DataFrame, seed: int = SAMPLE_SEED,
                   fractions: dict[int, float] | None = None) -> DataFrame:
    """The same undersampling with Spark's seeded ``sampleBy`` (rows vary with partitioning)."""
    labelled = with_label(merged).where(F.col(LABEL).isin(0, 1))
    return stratified_sample(labelled, LABEL, fractions or SAMPLE_FRACTIONS, seed)


def study_sample(spark: SparkSession, base_path: str) -> DataFrame:
    """The balanced sample, checkpointed: small, and read by several later steps."""
    return materialize(sampled_rows(spark, base_path))


def clean_features(sample: DataFrame, modes: dict[str, int | None] | None = None) -> DataFrame:
    """Impute -1 with modes (fitted on ``sample`` unless given), then collapse codes."""
    modes = collect_modes(sample, FEATURES) if modes is None else modes
    return collapse_categories(impute_mode(sample, modes))


def build_feature_table(sample: DataFrame, modes: dict[str, int | None] | None = None) -> DataFrame:
    """The cleaned table: keys, label, 11 cleaned features and the keyed training flag."""
    cleaned = mark_split(clean_features(sample, modes), ROW_KEYS, SPLIT_SEED, TRAIN_FRACTION)
    return cleaned.select(*ROW_KEYS, LABEL, *FEATURES, "is_train")


def feature_table(spark: SparkSession, base_path: str) -> DataFrame:
    """The cleaned, split table, checkpointed for the model and report steps that share it."""
    return materialize(build_feature_table(study_sample(spark, base_path)))


# --- Stand-in rule ------------------------------------------------------------------------

def stand_in_rule(speed: str = "Speed_limit", light: str = "Light_Conditions"):
    """A fixed rule to exercise the metrics: 0 (fatal) when speed >= 60 or dark (>= 6), else 1.

    A null speed counts as below 60.
    """
    risky = (F.coalesce(F.col(speed), F.lit(0)) >= 60) | (F.col(light) >= 6)
    return F.when(risky, F.lit(0)).otherwise(F.lit(1))


def rule_scored_test_rows(table: DataFrame) -> DataFrame:
    """Test rows of the cleaned table with the stand-in rule's prediction."""
    return table.where(~F.col("is_train")).withColumn("prediction", stand_in_rule())


# --- Sample statistics --------------------------------------------------------------------

def sample_correlations(sample: DataFrame) -> DataFrame:
    """(column, r_zero, r_pairwise) for the 11 features and the label itself."""
    cols = FEATURES + [LABEL]
    zero = target_correlations(sample, LABEL, cols, "zero").withColumnRenamed("r", "r_zero")
    pair = target_correlations(sample, LABEL, cols, "pairwise") \
        .withColumnRenamed("r", "r_pairwise")
    return zero.join(pair, "column")


def feature_screen(sample: DataFrame, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """(feature, r, selected) with null read as 0; selected when abs(r) > threshold."""
    r = target_correlations(sample, LABEL, FEATURES, "zero")
    return r.select(F.col("column").alias("feature"), "r",
                    F.coalesce(F.abs(F.col("r")) > F.lit(threshold), F.lit(False))
                    .alias("selected"))


def every_column_sample(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame,
                        ) -> tuple[DataFrame, list[str]]:
    """The balanced sample with every numeric column of the three exports, and these columns' names.

    The columns are named ``table: column``. The severity that became the label is not among them, and the
    vehicle number counts under vehicles only.
    """
    tables = {"accidents": accidents, "vehicles": vehicles, "casualties": casualties}
    numeric = {name: [c for c, kind in df.dtypes if kind in ("int", "double")
                      and c != "Accident_Severity" and (name, c) != ("casualties", VEHICLE)]
               for name, df in tables.items()}

    def named(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.select(*keys, *[F.col(c).alias(f"{name}: {c}") for c in numeric[name]])

    few = named(sampled_casualties(accidents, casualties), "casualties", *ROW_KEYS)
    merged = named(vehicles, "vehicles", KEY, VEHICLE).join(few, [KEY, VEHICLE]).join(
        named(accidents, "accidents", KEY, "Accident_Severity"), KEY)
    return balanced_sample(merged), [f"{name}: {c}" for name, cols in numeric.items() for c in cols]


def every_column_screen(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame,
                        threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """(table_name, column_name, r, selected) for every numeric column of the merged table.

    This is how the study's features were found: each column is correlated with the label over the balanced
    sample, null read as 0.
    """
    sample, columns = every_column_sample(accidents, vehicles, casualties)
    r = target_correlations(sample, LABEL, columns)
    parts = F.split("column", ": ")
    return r.select(parts[0].alias("table_name"), parts[1].alias("column_name"), "r",
                    F.coalesce(F.abs("r") > threshold, F.lit(False)).alias("selected"))


def sample_modes(sample: DataFrame) -> DataFrame:
    """(column, mode_valid, valid_rows, mode_any) for the 11 features and the label."""
    return column_modes(sample, FEATURES + [LABEL])


def sentinel_audit_table(sample: DataFrame, modes: dict[str, int | None] | None = None
                         ) -> DataFrame:
    """Per column (11 features, label): -1 before imputation, nulls, -1 after imputation."""
    cols = FEATURES + [LABEL]
    modes = collect_modes(sample, FEATURES) if modes is None else modes
    imputed = impute_mode(sample, modes)
    before = sentinel_counts(sample, cols).withColumnRenamed("sentinel_rows", "sentinel_before") \
        .withColumnRenamed("null_rows", "nulls")
    after = sentinel_counts(imputed, cols).select(
        "column", F.col("sentinel_rows").alias("sentinel_after"))
    return before.join(after, "column").select("column", "sentinel_before", "nulls",
                                               "sentinel_after")


def train_only_modes(sample: DataFrame) -> DataFrame:
    """Modes fitted on training rows only and the -1 replacements they make on each side."""
    marked = mark_split(sample, ROW_KEYS, SPLIT_SEED, TRAIN_FRACTION)
    modes = column_modes(marked.where(F.col("is_train")), FEATURES).select(
        F.col("column").alias("feature"), F.col("mode_valid").alias("train_mode"))
    aggs = []
    for c in FEATURES:
        miss = F.col(c) == F.lit(-1)
        aggs.append(F.count_if(miss & F.col("is_train")).alias(f"tr_{c}"))
        aggs.append(F.count_if(miss & ~F.col("is_train")).alias(f"te_{c}"))
    counts = marked.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"tr_{c}").alias("tr"),
                 F.col(f"te_{c}").alias("te")) for c in FEATURES])).alias("s")).select("s.*")
    has_mode = F.col("train_mode").isNotNull()
    return counts.join(modes, "feature", "left").select(
        "feature", "train_mode",
        F.when(has_mode, F.col("tr")).otherwise(F.lit(0)).cast("bigint").alias("train_replaced"),
        F.when(has_mode, F.col("te")).otherwise(F.lit(0)).cast("bigint").alias("test_replaced"))


def vectors(table: DataFrame) -> DataFrame:
    """Rows of the cleaned table with all 11 features present, packed as array<double>."""
    complete = table.dropna(subset=FEATURES)
    return complete.select(*ROW_KEYS, LABEL, "is_train",
                           feature_array(FEATURES).alias("features"))
