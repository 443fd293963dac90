"""Classifier fitting and scoring with MLlib, plus a per-leaf profile of tree models.

Fits run on Spark's distributed MLlib estimators; only model-sized values (coefficients, tree
nodes) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from roadsift.operators.prepare import assemble_features


def model_input(df: DataFrame, cols: Sequence[str], fill: Mapping[str, int],
                out: str = "features") -> DataFrame:
    """Assemble ``cols`` into a vector; a null or negative value reads as the column's in ``fill``."""
    usable = {c: F.when(F.col(c) >= 0, F.col(c)).otherwise(F.lit(fill[c])) for c in cols}
    return assemble_features(df.withColumns(usable), cols, out)


def fit_decision_tree(train: DataFrame, label: str, impurity: str = "entropy",
                      max_depth: int = 10, max_bins: int = 100, seed: int = 42,
                      features: str = "features") -> Model:
    """One classification tree."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(train)


def fit_random_forest(train: DataFrame, label: str, impurity: str = "entropy",
                      num_trees: int = 10, max_depth: int = 5, max_bins: int = 100,
                      seed: int = 42, features: str = "features") -> Model:
    """A forest with bootstrap rows and per-node feature subsets (``auto``)."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, impurity=impurity,
                                  numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                  bootstrap=True, featureSubsetStrategy="auto",
                                  seed=seed).fit(train)


def fit_logistic_regression(train: DataFrame, label: str, max_iter: int = 10, l2: float = 0.0,
                            features: str = "features") -> Model:
    """Binomial logistic regression: intercept, ridge penalty, standardisation, threshold 0.5."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                              family="binomial", regParam=l2, fitIntercept=True).fit(train)


def fit_naive_bayes(train: DataFrame, label: str, smoothing: float = 1.0,
                    model_type: str = "multinomial", features: str = "features") -> Model:
    """Naive Bayes reading feature values as counts (they must be non-negative)."""
    return NaiveBayes(featuresCol=features, labelCol=label, smoothing=smoothing,
                      modelType=model_type).fit(train)


def fit_linear_svm(train: DataFrame, label: str, max_iter: int = 100,
                   features: str = "features") -> Model:
    """Hinge-loss linear SVM: intercept, no penalty, threshold 0 (labels must be 0 or 1)."""
    return LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
                     fitIntercept=True, threshold=0.0).fit(train)


def score(model: Model, df: DataFrame) -> DataFrame:
    """Append the model's prediction (and raw / probability columns) to each row."""
    return model.transform(df)


def positive_score(scored: DataFrame, has_probability: bool = True):
    """The score of class 1: its probability, or the raw margin for models without one."""
    col = "probability" if has_probability else "rawPrediction"
    return vector_to_array(F.col(col)).getItem(1)


def naive_bayes_parameters(spark: SparkSession, model: Model,
                           feature_names: Sequence[str]) -> DataFrame:
    """(label, feature, log_prob): log priors (feature null) and log likelihoods per feature."""
    rows = []
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    for c in range(len(pi)):
        rows.append((c, None, float(pi[c])))
        for j, name in enumerate(feature_names):
            rows.append((c, name, float(theta[c][j])))
    return spark.createDataFrame(rows, "label int, feature string, log_prob double")


# --- Tree structure -----------------------------------------------------------------------

def _node_rules(nodes: list[dict], feature_names: Sequence[str]) -> list[tuple[int, str]]:
    """(leaf number, rule text) for one tree, from its saved nodes.

    Leaves are numbered left to right, which is the order MLlib reports in ``leafCol``;
    saved node ids are assigned in pre-order, so that is also leaf order by id.
    """
    by_id = {n["id"]: n for n in nodes}
    rules: dict[int, str] = {}
    stack = [(min(by_id), [])]
    while stack:
        node_id, conds = stack.pop()
        node = by_id[node_id]
        if node["leftChild"] < 0:
            rules[node_id] = " AND ".join(conds) if conds else "TRUE"
            continue
        split = node["split"]
        name = feature_names[split["featureIndex"]]
        values = list(split["leftCategoriesOrThreshold"])
        if split["numCategories"] < 0:
            left, right = f"{name} <= {values[0]:g}", f"{name} > {values[0]:g}"
        else:
            cats = ", ".join(f"{v:g}" for v in values)
            left, right = f"{name} IN ({cats})", f"{name} NOT IN ({cats})"
        stack.append((node["rightChild"], conds + [right]))
        stack.append((node["leftChild"], conds + [left]))
    return [(i, rules[k]) for i, k in enumerate(sorted(rules))]


def tree_rules(spark: SparkSession, model: Model, feature_names: Sequence[str],
               save_path: str) -> DataFrame:
    """(tree, leaf, rule) for a decision tree or every tree of a forest.

    The model is saved to ``save_path`` (a new folder) and its node table read back; a
    model has at most a few thousand nodes, so the rules are built on the driver.
    """
    model.write().save(save_path)
    data = spark.read.parquet(f"{save_path}/data")
    out = []
    if "treeID" in data.columns:
        rows = data.select("treeID", "nodeData.*").collect()
        trees: dict[int, list[dict]] = {}
        for r in rows:
            d = r.asDict(recursive=True)
            trees.setdefault(d.pop("treeID"), []).append(d)
        for tree_id in sorted(trees):
            out += [(tree_id, leaf, rule) for leaf, rule in _node_rules(trees[tree_id],
                                                                        feature_names)]
    else:
        nodes = [r.asDict(recursive=True) for r in data.collect()]
        out = [(0, leaf, rule) for leaf, rule in _node_rules(nodes, feature_names)]
    schema = StructType([StructField("tree", IntegerType()), StructField("leaf", IntegerType()),
                         StructField("rule", StringType())])
    return spark.createDataFrame(out, schema)


def leaf_counts(model: Model, df: DataFrame, label: str) -> DataFrame:
    """(tree, leaf, rows, label0_rows, label1_rows) of the rows of ``df`` reaching each leaf."""
    scored = model.copy().setLeafCol("_leaf").transform(df)
    leaf = F.col("_leaf")
    if "Vector" in str(scored.schema["_leaf"].dataType) or "vector" in \
            scored.schema["_leaf"].dataType.simpleString():
        per_tree = scored.select(F.posexplode(vector_to_array(leaf)).alias("tree", "leaf"), label)
    else:
        per_tree = scored.select(F.lit(0).alias("tree"), leaf.alias("leaf"), label)
    y = F.col(label).cast("int")
    return per_tree.groupBy(F.col("tree").cast("int").alias("tree"),
                            F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 0).alias("label0_rows"),
        F.count_if(y == 1).alias("label1_rows"))
