"""The study's five classifiers, trained on the cleaned table's training rows.

Model input: the 11 cleaned features in the study's order as a vector and the label. A null or
negative feature counts as that feature's most frequent other value among the training rows, so
every test row gets a prediction from every model and the models can be compared on identical rows.
Training rows are laid out by their values, so a model does not depend on how its input was stored. The naive Bayes parameter and score jobs instead leave out rows
with a null or negative feature, as a count model requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.operators import classify as C
from roadsift.operators.evaluate import classification_metrics, confusion_grid, score_auc
from roadsift.operators.persist import fixed_layout, materialize, write_table
from roadsift.operators.prepare import assemble_features
from roadsift.operators.profile import usual_values
from roadsift.plans import study as S
from roadsift.settings import scratch_path

MODEL_NAMES = ("decision_tree", "random_forest", "logistic_regression", "naive_bayes",
               "linear_svm")
TREE_SEED = 42
FOREST_SEED = 42


def split_inputs(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) model inputs of a cleaned, split table, which should be a written one."""
    train = table.where(F.col("is_train"))
    fill = usual_values(train, S.FEATURES)
    laid_out = fixed_layout(train, [*S.ROW_KEYS, S.LABEL, *S.FEATURES])
    return (C.model_input(laid_out, S.FEATURES, fill),
            C.model_input(table.where(~F.col("is_train")), S.FEATURES, fill))


def fit_model(name: str, train: DataFrame, depth: int = 10, trees: int = 10, l2: float = 0.0):
    """Fit one of the study's models, with the study's settings unless told otherwise."""
    if name == "decision_tree":
        return C.fit_decision_tree(train, S.LABEL, "entropy", depth, 100, TREE_SEED)
    if name == "random_forest":
        return C.fit_random_forest(train, S.LABEL, "entropy", trees, 5, 100, FOREST_SEED)
    if name == "logistic_regression":
        return C.fit_logistic_regression(train, S.LABEL, 10, l2)
    if name == "naive_bayes":
        return C.fit_naive_bayes(train, S.LABEL, 1.0, "multinomial")
    if name == "linear_svm":
        return C.fit_linear_svm(train, S.LABEL, 100)
    raise ValueError(f"unknown model {name}")


def _scored(name: str, model, test: DataFrame, keys: Sequence[str]) -> DataFrame:
    out = C.score(model, test)
    return out.select(F.lit(name).alias("model"), *keys, S.LABEL, "prediction",
                      C.positive_score(out, name != "linear_svm").alias("score"))


def scored_test_rows(table: DataFrame, names=MODEL_NAMES, keys: Sequence[str] = S.ROW_KEYS) -> DataFrame:
    """(model, keys, label, prediction, score) for every test row and model."""
    train, test = split_inputs(table)
    train = train.persist()
    try:
        parts = [_scored(n, fit_model(n, train), test, keys) for n in names]
    finally:
        train.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _predictions(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    table = S.feature_table(spark, base_path)
    train, test = split_inputs(table)
    return C.score(fit_model(name, train), test)


def decision_tree_predictions(spark: SparkSession, base_path: str) -> DataFrame:
    """Decision tree (entropy, depth 10, 100 bins) predictions for every test row."""
    out = _predictions(spark, base_path, "decision_tree")
    return out.select(*S.ROW_KEYS, S.LABEL, "prediction")


def random_forest_predictions(spark: SparkSession, base_path: str) -> DataFrame:
    """Random forest (10 trees, entropy, depth 5, 100 bins) predictions for every test row."""
    out = _predictions(spark, base_path, "random_forest")
    return out.select(*S.ROW_KEYS, S.LABEL, "prediction")


def logistic_regression_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Logistic regression (10 iterations) predictions and probability of label 1."""
    out = _predictions(spark, base_path, "logistic_regression")
    return out.select(*S.ROW_KEYS, S.LABEL, "prediction",
                      C.positive_score(out).alias("probability"))


def linear_svm_predictions(spark: SparkSession, base_path: str) -> DataFrame:
    """Linear SVM (hinge loss, 100 iterations, threshold 0) predictions for every test row."""
    out = _predictions(spark, base_path, "linear_svm")
    return out.select(*S.ROW_KEYS, S.LABEL, "prediction")


def _count_rows(table: DataFrame) -> DataFrame:
    ok = None
    for c in S.FEATURES:
        cond = F.col(c).isNotNull() & (F.col(c) >= 0)
        ok = cond if ok is None else ok & cond
    return assemble_features(table.where(ok), S.FEATURES)


def naive_bayes_model(spark: SparkSession, base_path: str) -> DataFrame:
    """Log priors and log likelihoods of multinomial naive Bayes (smoothing 1)."""
    data = _count_rows(S.feature_table(spark, base_path))
    model = C.fit_naive_bayes(data.where(F.col("is_train")), S.LABEL, 1.0, "multinomial")
    return C.naive_bayes_parameters(spark, model, S.FEATURES)


def naive_bayes_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Per test row: the two class scores (log prior + x . log likelihood) and the argmax."""
    data = _count_rows(S.feature_table(spark, base_path))
    model = C.fit_naive_bayes(data.where(F.col("is_train")), S.LABEL, 1.0, "multinomial")
    out = C.score(model, data.where(~F.col("is_train")))
    raw = vector_to_array(F.col("rawPrediction"))
    return out.select(*S.ROW_KEYS, S.LABEL, raw.getItem(0).alias("score0"),
                      raw.getItem(1).alias("score1"),
                      F.when(raw.getItem(1) > raw.getItem(0), F.lit(1)).otherwise(F.lit(0))
                      .alias("prediction"))


def comparison_tables(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(metrics per model, zero-filled count grid per model) from scored test rows."""
    return (classification_metrics(scored, S.LABEL, "prediction", group=["model"]),
            confusion_grid(scored, S.LABEL, "prediction", group=["model"]))


def compare_models(table: DataFrame, out: str) -> DataFrame:
    """Fit all five models on a cleaned, split table; write and return their metrics.

    Scored test rows and count grids are written beside them under ``out``.
    """
    scored = write_table(scored_test_rows(table), f"{out}/scored_test_rows")
    metrics, grids = comparison_tables(scored)
    write_table(grids, f"{out}/confusion_grids")
    return write_table(metrics, f"{out}/metrics")


def fatality_classifier_comparison(spark: SparkSession, base_path: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Fit all five models, write their metrics and count grids, return the metrics."""
    return compare_models(S.feature_table(spark, base_path),
                          out_dir or scratch_path(spark, "fatality_classifier_comparison"))


def classifier_confusion_grids(spark: SparkSession, base_path: str) -> DataFrame:
    """Zero-filled (prediction, label) count grid of each of the five models."""
    scored = scored_test_rows(S.feature_table(spark, base_path))
    return confusion_grid(scored, S.LABEL, "prediction", group=["model"])


def score_auc_by_model(spark: SparkSession, base_path: str) -> DataFrame:
    """Per model: AUC of its real score and AUC of its hard prediction."""
    scored = materialize(scored_test_rows(S.feature_table(spark, base_path)))
    real = score_auc(scored, S.LABEL, "score", group=["model"]).withColumnRenamed(
        "auc", "auc_score")
    hard = classification_metrics(scored, S.LABEL, "prediction", group=["model"]).select(
        "model", F.col("auc").alias("auc_hard"))
    return real.join(hard, "model", "right").select("model", "auc_score", "auc_hard")


def tree_leaf_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Every leaf of the decision tree and the forest reached by test rows: rule and class mix."""
    table = S.feature_table(spark, base_path)
    train, test = split_inputs(table)
    parts = []
    for name in ("decision_tree", "random_forest"):
        model = fit_model(name, train)
        rules = C.tree_rules(spark, model, S.FEATURES, scratch_path(spark, f"model_{name}"))
        counts = C.leaf_counts(model, test, S.LABEL)
        parts.append(counts.join(F.broadcast(rules), ["tree", "leaf"]).select(
            F.lit(name).alias("model"), "tree", "leaf", "rule", "rows", "label0_rows",
            "label1_rows"))
    return parts[0].unionByName(parts[1])
