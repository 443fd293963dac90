"""Classifier, clustering and study invariants on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadsift.plans import study_queries
from roadsift.plans import clusters, models
from roadsift.plans import study as S
from roadsift.plans.study_sql import FEATURE_TABLE_CTE
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def table(spark, sf_mid):
    return S.feature_table(spark, sf_mid)


def _majority_share(test):
    counts = [r["count"] for r in test.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("name", ["decision_tree", "random_forest", "logistic_regression"])
def test_models_beat_majority_and_cover_test_rows(table, name):
    train, test = models.split_inputs(table)
    scored = models.fit_model(name, train).transform(test)
    n = test.count()
    assert scored.count() == n
    acc = scored.where(F.col("prediction") == F.col("label")).count() / n
    assert acc >= _majority_share(test) - 0.05


def test_comparison_laws(spark, table):
    scored = models.scored_test_rows(table)
    metrics, grids = models.comparison_tables(scored)
    m = {r.model: r for r in metrics.collect()}
    assert set(m) == set(models.MODEL_NAMES)
    n = table.where(~F.col("is_train")).count()
    per_label = None
    for name, r in m.items():
        assert r.test_rows == n
        assert r.error_rate == pytest.approx(1 - r.accuracy)
        assert r.weighted_recall == pytest.approx(r.accuracy)
        for v in (r.accuracy, r.weighted_precision, r.weighted_f1, r.auc):
            assert 0.0 <= v <= 1.0
        g = {(x.prediction, x.label): x.rows for x in grids.where(F.col("model") == name)
             .collect()}
        assert len(g) == 4 and sum(g.values()) == n
        assert (g[(0, 0)] + g[(1, 1)]) / n == pytest.approx(r.accuracy)
        labels = (g[(0, 0)] + g[(1, 0)], g[(0, 1)] + g[(1, 1)])
        per_label = per_label or labels
        assert labels == per_label


def test_naive_bayes_model_matches_closed_form(spark, sf_mid):
    got = {(r.label, r.feature): r.log_prob
           for r in models.naive_bayes_model(spark, sf_mid).collect()}
    ok = " AND ".join(f"{c} IS NOT NULL AND {c} >= 0" for c in S.FEATURES)
    sums = ", ".join(f"sum({c})::DOUBLE" for c in S.FEATURES)
    _, rows = duckdb_rows(
        f"WITH {FEATURE_TABLE_CTE} SELECT label, count(*), {sums} FROM cleaned "
        f"WHERE is_train AND {ok} GROUP BY label ORDER BY label", sf_mid)
    n = sum(r[1] for r in rows)
    for r in rows:
        c, n_c, s = r[0], r[1], r[2:]
        assert got[(c, None)] == pytest.approx(math.log((n_c + 1) / (n + 2)))
        for j, name in enumerate(S.FEATURES):
            assert got[(c, name)] == pytest.approx(math.log((s[j] + 1) / (sum(s) + 11)))
    for c in (0, 1):
        assert sum(math.exp(v) for (lab, f), v in got.items()
                   if lab == c and f is not None) == pytest.approx(1.0)


def test_naive_bayes_scores_agree(spark, sf_mid):
    rows = models.naive_bayes_scores(spark, sf_mid).collect()
    assert rows
    for r in rows:
        assert r.prediction == (1 if r.score1 > r.score0 else 0)


def test_leaf_profile_sums(spark, sf_mid, table):
    prof = models.tree_leaf_profile(spark, sf_mid)
    n = table.where(~F.col("is_train")).count()
    sums = prof.groupBy("model", "tree").agg(F.sum("rows").alias("n"),
                                             F.sum(F.col("label0_rows") + F.col("label1_rows"))
                                             .alias("m")).collect()
    assert {(r.model) for r in sums} == {"decision_tree", "random_forest"}
    assert len([r for r in sums if r.model == "random_forest"]) == 10
    assert all(r.n == n and r.m == n for r in sums)
    depth = prof.select("model", F.size(F.split("rule", " AND ")).alias("d")).groupBy(
        "model").agg(F.max("d").alias("d"))
    limits = {"decision_tree": 10, "random_forest": 5}
    assert all(r.d <= limits[r.model] for r in depth.collect())


def test_kmeans_report_laws(spark, sf_mid):
    points = clusters.training_points(spark, sf_mid)
    report = clusters.kmeans_report(points).collect()
    n = points.count()
    sizes = {r.cluster: r.size for r in report}
    assert sum(sizes.values()) == n
    cost = report[0].cost
    assert all(r.cost == cost for r in report)
    assert all(r.flagged == (abs(r.center) > 5) for r in report)
    mean = [points.agg(F.avg(c)).first()[0] for c in S.FEATURES]
    from roadsift.operators.cluster import cluster_cost
    assert cost <= cluster_cost(points, S.FEATURES, [mean]).first().cost + 1e-6


def test_fixed_centre_laws(spark, sf_mid):
    points = clusters.training_points(spark, sf_mid)
    centres = clusters.fixed_centres(points)
    from roadsift.operators.cluster import cluster_cost, cluster_profile
    cost = cluster_cost(points, S.FEATURES, centres).first().cost
    assert 0 <= cost <= cluster_cost(points, S.FEATURES, [centres[2]]).first().cost + 1e-6
    prof = cluster_profile(points, S.FEATURES, centres)
    per_feature = prof.groupBy("feature").agg(F.sum("size").alias("n")).collect()
    assert len(per_feature) == 11 and all(r.n == points.count() for r in per_feature)


def test_unkeyed_study_scores_all_rows_and_repeats_them(spark, sf_small, out_dir):
    from roadsift.plans.replay import unkeyed_study_metrics
    found = unkeyed_study_metrics(spark, sf_small, out_dir).collect()
    rows = spark.read.parquet(f"{out_dir}/sampled_rows")
    again = unkeyed_study_metrics(spark, sf_small, f"{out_dir}-again")
    assert sorted(map(tuple, found)) == sorted(map(tuple, again.collect()))
    assert sorted(map(repr, rows.collect())) == sorted(
        map(repr, spark.read.parquet(f"{out_dir}-again/sampled_rows").collect()))
    merged = S.with_label(S.merged_rows(spark, sf_small)).groupBy("label").count().collect()
    n0, n1 = (next(r["count"] for r in merged if r.label == label) for label in (0, 1))
    kept = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    assert kept[0] == n0 and abs(kept[1] - 0.02 * n1) <= 4 * math.sqrt(0.0196 * n1)
    assert {r.model for r in found} == set(models.MODEL_NAMES)
    for r in found:
        assert r.train_rows == rows.where("is_train").count()
        assert r.train_rows + r.test_rows == sum(kept.values())
        assert r.error_rate == pytest.approx(1 - r.accuracy)
    assert spark.read.parquet(f"{out_dir}/confusion_grids").count() == 20
    assert spark.read.parquet(f"{out_dir}/kmeans_report").count() == 33


def test_every_column_screen_agrees_with_the_feature_screen(spark, sf_small):
    every = {r.column_name: r for r in study_queries.merged_column_correlations(spark, sf_small).collect()}
    for r in study_queries.severity_feature_screen(spark, sf_small).collect():
        assert every[r.feature].r == pytest.approx(r.r) and every[r.feature].selected == r.selected
    assert len(every) > 40 and "Accident_Severity" not in every
