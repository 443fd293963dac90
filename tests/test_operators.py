"""Operators on small hand-built tables, including nulls, repeats and ties."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from roadsift.operators.cluster import assign_nearest, cluster_cost, cluster_profile, \
    flag_center_anomalies, fit_kmeans
from roadsift.operators.evaluate import classification_metrics, confusion_grid, score_auc
from roadsift.operators.history import latest_per_key, state_as_of
from roadsift.operators.prepare import (
    STUDY_COLLAPSE_RULES,
    assemble_features,
    collapse_categories,
    impute_mode,
    recode_values,
)
from roadsift.operators.profile import column_modes, target_correlations
from roadsift.operators.sampling import rebalance_classes, train_test_split
from roadsift.plans import study as S


def test_merge_drops_null_and_unmatched_keys(spark):
    def rows(schema, *found):
        cols = {c: F.lit(1) for c in (*S.ACCIDENT_FEATURES, *S.VEHICLE_FEATURES, "Accident_Severity", "loaded_at")}
        return spark.createDataFrame(found, schema).withColumns(cols)

    key, vehicle, casualty = "Accident_Index string", "Vehicle_Reference int", "Casualty_Reference int"
    merged = S.merge_exports(
        rows(key, ("A",), ("B",), (None,)),
        rows(f"{key}, {vehicle}", ("A", 1), ("A", 2), ("C", 1), (None, 1)),
        rows(f"{key}, {vehicle}, {casualty}", ("A", 1, 1), ("A", 1, 1), ("A", 3, 1), (None, 1, 1)))
    assert sorted(tuple(r) for r in merged.select(S.ROW_KEYS).collect()) == [("A", 1, 1), ("A", 1, 1)]


def test_recode_collapse_and_idempotence(spark):
    df = spark.createDataFrame([(v, v) for v in (-1, 0, 1, 11, 12, None)],
                               "Hit_Object_off_Carriageway int, Junction_Detail int")
    out = collapse_categories(df, STUDY_COLLAPSE_RULES and {
        "Hit_Object_off_Carriageway": STUDY_COLLAPSE_RULES["Hit_Object_off_Carriageway"],
        "Junction_Detail": STUDY_COLLAPSE_RULES["Junction_Detail"]})
    rows = out.collect()
    assert [r.Hit_Object_off_Carriageway for r in rows] == [1, 0, 1, 1, 12, None]
    assert [r.Junction_Detail for r in rows] == [-1, 0, 1, 11, 12, None]
    twice = collapse_categories(out, {"Junction_Detail": STUDY_COLLAPSE_RULES["Junction_Detail"]})
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in rows]
    lab = recode_values(spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "s int"),
                        "s", {1: 0, 2: 1, 3: 1})
    assert [r.s for r in lab.collect()] == [0, 1, 1, 4, None]


def test_modes_with_and_without_sentinel(spark):
    df = spark.createDataFrame([(v,) for v in (-1, -1, -1, 3, 3, 2, 2, None)], "x int")
    m = column_modes(df, ["x"]).first()
    assert (m.mode_valid, m.valid_rows, m.mode_any) == (2, 2, -1)
    nulls = spark.createDataFrame([(v,) for v in (None, None, 2, 2)], "x int")
    assert column_modes(nulls, ["x"]).first().mode_any is None
    only_missing = spark.createDataFrame([(-1,), (None,)], "x int")
    row = column_modes(only_missing, ["x"]).first()
    assert row.mode_valid is None and row.valid_rows == 0
    imputed = impute_mode(df, {"x": 2})
    assert [r.x for r in imputed.collect()] == [2, 2, 2, 3, 3, 2, 2, None]


def test_correlations_null_readings_and_constant(spark):
    df = spark.createDataFrame(
        list(zip([0, 0, 1, 1, 1], [1, 2, None, 5, 6], [7] * 5)), "y int, x int, k int")
    zero = {r.column: r.r for r in target_correlations(df, "y", ["x", "k"], "zero").collect()}
    pair = {r.column: r.r for r in target_correlations(df, "y", ["x"], "pairwise").collect()}
    assert zero["x"] == pytest.approx(0.458475, abs=1e-6)
    assert pair["x"] == pytest.approx(0.970143, abs=1e-6)
    assert zero["k"] is None


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "prediction double, label int")


def test_metrics_match_hand_values_and_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    pairs = [(0.0, 0)] * 3 + [(1.0, 0)] + [(0.0, 1)] * 2 + [(1.0, 1)] * 4
    df = _scored(spark, pairs)
    m = classification_metrics(df).first()
    assert m.accuracy == pytest.approx(0.7)
    assert m.error_rate == pytest.approx(0.3)
    assert m.weighted_precision == pytest.approx(0.72)
    assert m.weighted_recall == pytest.approx(0.7)
    assert m.weighted_f1 == pytest.approx(0.703030, abs=1e-6)
    assert m.auc == pytest.approx(0.708333, abs=1e-6)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for name, metric in [("f1", "weighted_f1"), ("weightedPrecision", "weighted_precision"),
                         ("weightedRecall", "weighted_recall"), ("accuracy", "accuracy")]:
        assert ev.evaluate(df.withColumn("label", F.col("label").cast("double")),
                           {ev.metricName: name}) == pytest.approx(m[metric])
    one = classification_metrics(_scored(spark, [(1.0, y) for _, y in pairs])).first()
    assert (one.accuracy, one.weighted_precision, one.weighted_recall) == \
        pytest.approx((0.6, 0.36, 0.6))
    assert (one.weighted_f1, one.auc) == pytest.approx((0.45, 0.5))
    grid = {(r.prediction, r.label): r.rows for r in confusion_grid(
        _scored(spark, [(1.0, y) for _, y in pairs])).collect()}
    assert grid == {(0, 0): 0, (0, 1): 0, (1, 0): 4, (1, 1): 6}
    single = classification_metrics(_scored(spark, [(1.0, 1), (0.0, 1)])).first()
    assert single.auc is None


def test_score_auc_matches_all_pairs(spark):
    scores = [0.1, 0.4, 0.35, 0.8, 0.4, 0.4, 0.9, 0.05, 0.6, 0.6]
    labels = [0, 0, 1, 1, 1, 0, 1, 0, 0, 1]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int") \
        .repartition(4)
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0
                for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert score_auc(df).first().auc == pytest.approx(brute)
    grouped = score_auc(df.withColumn("model", F.lit("m")), group=["model"]).first()
    assert grouped.auc == pytest.approx(brute)


def test_latest_per_key_and_as_of(spark):
    rows = [("A", "2018-01-01 00:00:00", 3), ("A", "2018-01-01 00:00:00", 3),
            ("A", "2018-06-01 00:00:00", 2), ("B", "2017-01-01 00:00:00", 1),
            (None, "2017-01-01 00:00:00", 1)]
    df = spark.createDataFrame(rows, "k string, t string, s int") \
        .withColumn("t", F.col("t").cast("timestamp_ntz"))
    cur = {r.k: (r.s, r.deliveries) for r in latest_per_key(df, "k", "t").collect()}
    assert cur == {"A": (2, 2), "B": (1, 1)}
    past = {r.k: (r.s, r.deliveries) for r in
            state_as_of(df, "2018-01-01 00:00:00", "k", "t").collect()}
    assert past == {"A": (3, 1), "B": (1, 1)}


def test_keyed_sample_and_split_are_partitioning_free(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 5 == 0).cast("int").alias("label"))
    a = rebalance_classes(df, "label", {0: 1.0, 1: 0.3}, keys=["k"])
    b = rebalance_classes(df.repartition(7), "label", {0: 1.0, 1: 0.3}, keys=["k"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where("label = 0").count() == df.where("label = 0").count()
    train, test = train_test_split(df, keys=["k"])
    assert train.count() + test.count() == df.count()
    assert train.join(test, "k").count() == 0


def test_naive_bayes_closed_form(spark):
    from roadsift.operators.classify import fit_naive_bayes, naive_bayes_parameters
    df = assemble_features(spark.createDataFrame([(0, 2, 0), (0, 1, 1), (1, 0, 3)],
                                                 "label int, a int, b int"), ["a", "b"])
    model = fit_naive_bayes(df, "label")
    p = {(r.label, r.feature): math.exp(r.log_prob)
         for r in naive_bayes_parameters(spark, model, ["a", "b"]).collect()}
    assert p[(0, None)] == pytest.approx(0.6) and p[(1, None)] == pytest.approx(0.4)
    assert (p[(0, "a")], p[(0, "b")]) == pytest.approx((2 / 3, 1 / 3))
    assert (p[(1, "a")], p[(1, "b")]) == pytest.approx((0.2, 0.8))


def test_tree_rules_and_leaf_counts(spark, tmp_path):
    from roadsift.operators.classify import fit_decision_tree, leaf_counts, tree_rules
    df = assemble_features(spark.createDataFrame([(0, 1), (0, 2), (1, 5), (1, 6)],
                                                 "label int, x int"), ["x"])
    model = fit_decision_tree(df, "label")
    assert model.numNodes == 3
    rules = {r.leaf: r.rule for r in tree_rules(spark, model, ["x"],
                                                str(tmp_path / "m")).collect()}
    assert rules == {0: "x <= 3.5", 1: "x > 3.5"}
    counts = {(r.leaf, r.rows, r.label0_rows, r.label1_rows)
              for r in leaf_counts(model, df, "label").collect()}
    assert counts == {(0, 2, 2, 0), (1, 2, 0, 2)}


def test_kmeans_six_points(spark):
    pts = [(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0), (-20.0, 0.0), (-20.0, 2.0)]
    df = spark.createDataFrame(pts, "a double, b double")
    model = fit_kmeans(assemble_features(df, ["a", "b"]), 3, 1234, 20)
    centres = sorted(tuple(round(v, 6) for v in c) for c in model.clusterCenters())
    assert centres == [(-20.0, 1.0), (0.0, 1.0), (10.0, 1.0)]
    assert cluster_cost(df, ["a", "b"], centres).first().cost == pytest.approx(6.0)
    prof = cluster_profile(df, ["a", "b"], centres)
    assert {r.size for r in prof.collect()} == {2}
    flagged = {(r.cluster, r.feature) for r in flag_center_anomalies(prof).collect()}
    assert flagged == {(0, "a"), (2, "a")}


def test_nearest_centre_ties_go_to_lower_number(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    row = assign_nearest(df, ["x"], [[0.0], [10.0]]).first()
    assert (row.cluster, row.sqdist) == (0, 25.0)


def test_auc_of_separated_scores_is_one_in_any_layout(spark):
    rows = spark.range(20_000).select((F.col("id") >= 10_000).cast("int").alias("label"),
                                      (F.col("id") / 7.0).alias("score")).repartition(8)
    names = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "2",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {n: spark.conf.get(n) for n in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        assert score_auc(rows).first().auc == 1.0
        assert score_auc(rows.withColumn("score", F.lit(0.5))).first().auc == 0.5
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
