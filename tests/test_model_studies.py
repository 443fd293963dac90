"""Fairer comparisons, tuning, saved models and intervals: laws, reloads and plain loops."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsift.operators.persist import materialize
from roadsift.plans import clusters, models, risk, tuning, variants
from roadsift.plans import study as S
from roadsift.plans.intervals import metric_intervals
from roadsift.plans.study_queries import merged_rows_deduplicated


@pytest.fixture(scope="module")
def table(spark, sf_mid):
    return S.feature_table(spark, sf_mid)


@pytest.mark.parametrize("value", [None, -1])
def test_a_feature_without_usable_values_counts_as_zero(spark, table, value):
    train, test = models.split_inputs(table.withColumn("Speed_limit", F.lit(value).cast("int")))
    assert train.agg(F.max("Speed_limit"), F.min("Speed_limit")).first() == (0, 0)
    scored = models.fit_model("naive_bayes", train).transform(test)
    assert scored.count() == table.where("NOT is_train").count()


def test_fits_do_not_depend_on_the_layout(spark, table):
    def outcome(parts: int):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        shuffled = materialize(table.repartition(parts, F.rand(parts)))
        train, test = models.split_inputs(shuffled)
        predicted = models.fit_model("random_forest", train).transform(test)
        return (sorted(map(tuple, predicted.select(*S.ROW_KEYS, "prediction").collect())),
                clusters.fitted_centres(clusters.points_of(shuffled)))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert outcome(4) == outcome(16)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_linear_svm_finds_a_separating_line(spark):
    rows = [(float(x), float(y), int(x + 2 * y > 14)) for x in range(10) for y in range(10)]
    df = models.assemble_features(spark.createDataFrame(rows, "x double, y double, label int"), ["x", "y"])
    model = models.fit_model("linear_svm", df)
    right = models.C.score(model, df).where("prediction = label").count()
    assert right >= 97
    a, b = model.coefficients
    assert b / a == pytest.approx(2, rel=0.2) and a > 0


def _check_metrics(rows, out_dir, spark):
    assert {r.model for r in rows} == set(models.MODEL_NAMES)
    for r in rows:
        assert r.error_rate == pytest.approx(1 - r.accuracy) and r.weighted_recall == pytest.approx(r.accuracy)
    assert len({(r.train_rows, r.test_rows) for r in rows}) == 1
    assert spark.read.parquet(f"{out_dir}/confusion_grids").count() == 20


def test_repeated_rows_change_nothing_in_the_deduplicated_study(spark, sf_small, tmp_path, out_dir):
    for name in ("accidents", "vehicles", "casualties"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        rows.union(rows.where(F.xxhash64(*rows.columns) % 3 == 0)).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = variants.study_on_deduplicated_rows(spark, sf_small, out_dir).collect()
    _check_metrics(rows, out_dir, spark)
    assert rows[0].label0_rows + rows[0].label1_rows == rows[0].train_rows + rows[0].test_rows
    merged = S.balanced_sample(merged_rows_deduplicated(spark, sf_small))
    for base in (sf_small, str(tmp_path)):
        assert sorted(map(repr, S.deduplicated_sample(spark, base).collect())) == sorted(
            map(repr, merged.collect()))


def test_grouped_comparison_learns_from_training_accidents_alone(spark, sf_small, out_dir):
    rows = variants.grouped_split_model_comparison(spark, sf_small, out_dir).collect()
    _check_metrics(rows, out_dir, spark)
    sample = spark.read.parquet(f"{out_dir}/balanced_sample")
    assert rows[0].train_rows + rows[0].test_rows == sample.count()
    assert sample.groupBy(S.KEY).agg(F.count_distinct("is_train").alias("n")).where("n > 1").count() == 0
    modes = dict(map(tuple, spark.read.parquet(f"{out_dir}/modes").collect()))
    assert modes == variants.learned_modes(sample.where("is_train"))
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    assert cleaned.where(" OR ".join(f"{c} IS NULL OR {c} = -1" for c in S.FEATURES)).count() == 0


def test_tuning_keeps_accidents_in_one_fold_and_saves_its_choice(spark, sf_mid, out_dir, monkeypatch):
    monkeypatch.setattr(tuning, "CANDIDATES", {
        ("decision_tree", "depth=5"): {"depth": 5}, ("logistic_regression", "l2=0.1"): {"l2": 0.1}})
    rows = tuning.model_tuning_by_accident(spark, sf_mid, out_dir).collect()
    assert all(0.5 < r.mean_auc <= 1 for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_auc == max(r.mean_auc for r in rows)
    assert all((r.test_auc is not None) == r.chosen for r in rows)
    folds = [spark.read.parquet(f"{out_dir}/fold-{i}") for i in range(3)]
    held = [{r[0] for r in f.where("NOT is_train").select(S.KEY).collect()} for f in folds]
    assert not held[0] & held[1] and not held[1] & held[2] and not held[0] & held[2]
    test = {r[0] for r in spark.read.parquet(f"{out_dir}/cleaned").where("NOT is_train").select(S.KEY).collect()}
    assert test and not test & set.union(*held)
    assert spark.read.parquet(f"{out_dir}/model/data").count() > 0


def test_reloaded_model_gives_the_risks_of_the_fitted_one(spark, sf_mid, table, out_dir):
    sample = S.study_sample(spark, sf_mid)
    risk.save_risk_model(sample, out_dir)
    found = risk.with_risk(sample, out_dir)
    train, test = models.split_inputs(table)
    model = models.fit_model("logistic_regression", train)
    want = [1 - r.p for r in models.C.score(model, test).select(
        models.vector_to_array("probability")[1].alias("p")).collect()]
    tested = S.mark_split(found, S.ROW_KEYS, S.SPLIT_SEED, S.TRAIN_FRACTION).where("NOT is_train")
    assert sorted(r.sample_risk for r in tested.collect()) == pytest.approx(sorted(want))
    key = [*S.ROW_KEYS, "loaded_at"]
    got = {tuple(r)[:4]: r.risk for r in found.select(*key, "risk").collect()}
    few = risk.with_risk(sample.where("Vehicle_Reference = 1"), out_dir).select(*key, "risk").collect()
    assert few and all(got[tuple(r)[:4]] == r.risk for r in few)
    scored = risk.with_risk(merged_rows_deduplicated(spark, sf_mid).where("Accident_Severity IS NOT NULL"), out_dir)
    mean, share = scored.agg(F.avg("risk"), F.avg((F.col("Accident_Severity") == 1).cast("int"))).first()
    assert share / 2 <= mean <= 2 * share


def test_intervals_match_a_plain_bootstrap(spark):
    chance = np.random.default_rng(5)
    rows = []
    for accident in range(150):  # made-up scored rows, alike within an accident
        label, sure = int(chance.random() < 0.6), chance.random()
        for _ in range(chance.integers(1, 6)):
            rows += [(m, f"A{accident}", label, float(label if sure < right else 1 - label))
                     for m, right in (("good", 0.8), ("poor", 0.6))]
    found = {(r.model, r.metric): r for r in metric_intervals(spark.createDataFrame(
        rows, "model string, Accident_Index string, label int, prediction double")).collect()}
    assert len(found) == 8
    for name in ("good", "poor"):
        right, size = np.zeros(150), np.zeros(150)
        for m, key, label, prediction in rows:
            if m == name:
                right[int(key[1:])] += label == prediction
                size[int(key[1:])] += 1
        draws = chance.integers(0, 150, (20_000, 150))
        shares = right[draws].sum(1) / size[draws].sum(1)
        r = found[name, "accuracy"]
        assert r.value == pytest.approx(right.sum() / size.sum())
        assert np.quantile(shares, 0.005) <= r.lower <= np.quantile(shares, 0.045)
        assert np.quantile(shares, 0.955) <= r.upper <= np.quantile(shares, 0.995)
    for metric in ("accuracy", "auc", "weighted_f1", "weighted_precision"):
        assert found["good", metric].best_share > 0.9
        assert found["good", metric].best_share + found["poor", metric].best_share >= 1
