"""Choice of classifier settings by cross-validation over accidents.

An accident's rows are alike, so folds that cut through accidents would reward models that remember
them. Here each accident lies in one fold. The test accidents are read once, by the chosen model.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.functions.columns import keyed_uniform
from roadsift.operators import classify as C
from roadsift.operators.evaluate import score_auc
from roadsift.operators.persist import write_table
from roadsift.plans import study as S
from roadsift.plans.models import fit_model, split_inputs
from roadsift.plans.variants import filled_and_collapsed, learned_modes, split_by_accident
from roadsift.settings import scratch_path

FOLDS = 3
FOLD_SEED = 7
CANDIDATES = {
    ("decision_tree", "depth=5"): {"depth": 5},
    ("decision_tree", "depth=10"): {"depth": 10},
    ("decision_tree", "depth=15"): {"depth": 15},
    ("random_forest", "trees=10"): {"trees": 10},
    ("random_forest", "trees=50"): {"trees": 50},
    ("logistic_regression", "l2=0"): {"l2": 0.0},
    ("logistic_regression", "l2=0.01"): {"l2": 0.01},
    ("logistic_regression", "l2=0.1"): {"l2": 0.1},
}


def with_folds(train: DataFrame, folds: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold``, from 0, the same for all rows of an accident."""
    return train.withColumn("fold", F.floor(keyed_uniform(seed, S.KEY) * folds).cast("int"))


def prepared(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) inputs of split rows, with all values for gaps taken from the training rows."""
    return split_inputs(write_table(
        filled_and_collapsed(rows, learned_modes(rows.where("is_train"))), path))


def _scored(fitted, rows: DataFrame, **names: object) -> DataFrame:
    scored = C.score(fitted, rows)
    return scored.select(*[F.lit(v).alias(k) for k, v in names.items()], S.LABEL,
                         C.positive_score(scored).alias("score"))


def cross_validated(train: DataFrame, out: str, folds: int = FOLDS, at_once: int = 8) -> DataFrame:
    """(model, setting, fold, auc) of every candidate fitted without each fold in turn."""
    inputs = []
    for fold in range(folds):
        fitted, held = prepared(train.withColumn("is_train", F.col("fold") != fold), f"{out}/fold-{fold}")
        inputs.append((fitted.persist(), held))

    def fit(task: tuple[int, tuple[str, str]]) -> DataFrame:
        fold, (name, setting) = task
        fitted, held = inputs[fold]
        model = fit_model(name, fitted, **CANDIDATES[name, setting])
        return _scored(model, held, model=name, setting=setting, fold=fold)

    tasks = [(fold, candidate) for fold in range(folds) for candidate in CANDIDATES]
    with ThreadPool(at_once) as pool:
        parts = pool.map(inheritable_thread_target(train.sparkSession)(fit), tasks)
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    scored = write_table(scored, f"{out}/scored_folds")
    for fitted, _ in inputs:
        fitted.unpersist()
    return score_auc(scored, S.LABEL, "score", group=["model", "setting", "fold"])


def model_tuning_by_accident(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Mean AUC of every candidate over the folds, and the best one's AUC on the test accidents.

    The chosen model, fitted again on all training rows, is saved as ``model`` in the output folder.
    """
    out = out_dir or scratch_path(spark, "model_tuning_by_accident")
    sample = write_table(split_by_accident(S.sampled_rows(spark, base_path)), f"{out}/balanced_sample")
    aucs = cross_validated(with_folds(sample.where("is_train")), out)
    means = {(r.model, r.setting): r.auc for r in aucs.groupBy("model", "setting").agg(
        F.avg("auc").alias("auc")).collect()}
    chosen = max(CANDIDATES, key=lambda c: -1.0 if means.get(c) is None else means[c])
    train, test = prepared(sample, f"{out}/cleaned")
    model = fit_model(chosen[0], train, **CANDIDATES[chosen])
    model.write().save(f"{out}/model")
    found = score_auc(_scored(model, test), S.LABEL, "score").first()
    rows = [(*c, means.get(c), c == chosen, found.auc if c == chosen and found else None) for c in CANDIDATES]
    return write_table(spark.createDataFrame(
        rows, "model string, setting string, mean_auc double, chosen boolean, test_auc double"), f"{out}/choice")
