"""Results of jobs that have no reference SQL, against plain loops over their own input."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from math import sqrt

import pyarrow.parquet as pq
import pytest

from roadsift.plans import clusters, end_to_end, models, reports, study_queries
from roadsift.plans import study as S


def by_model(df) -> dict[str, dict]:
    return {r.model: r.asDict() for r in df.collect()}


def test_score_auc_equals_comparing_all_pairs(spark, sf_mid):
    scored: dict = {}
    for r in models.scored_test_rows(S.feature_table(spark, sf_mid)).collect():
        scored.setdefault(r.model, {0: [], 1: []})[r.label].append((r.score, r.prediction))
    found = by_model(models.score_auc_by_model(spark, sf_mid))
    assert set(found) == set(scored) == set(models.MODEL_NAMES)
    for model, rows in scored.items():
        for i, column in enumerate(("auc_score", "auc_hard")):
            wins = sum((x[i] > y[i]) + (x[i] == y[i]) / 2 for x in rows[1] for y in rows[0])
            assert found[model][column] == pytest.approx(wins / len(rows[0]) / len(rows[1])), (model, column)


def test_kmeans_rows_go_to_the_nearest_centre(spark, sf_mid):
    points = clusters.training_points(spark, sf_mid).collect()
    found = clusters.kmeans_cluster_assignments(spark, sf_mid).collect()
    assert Counter(tuple(r)[:3] for r in found) == Counter(tuple(r[k] for k in S.ROW_KEYS) for r in points)
    of_row = {tuple(r)[:3]: (r.cluster, r.distance) for r in found}
    members: dict = {}
    for r in points:
        members.setdefault(of_row[tuple(r[k] for k in S.ROW_KEYS)][0], []).append([r[f] for f in S.FEATURES])
    assert len(members) == 3
    # After the last step of k-means the centres are close to the means of their rows.
    centres = {c: [sum(x) / len(rows) for x in zip(*rows, strict=True)] for c, rows in members.items()}
    for r in points:
        cluster, distance = of_row[tuple(r[k] for k in S.ROW_KEYS)]
        away = {c: sqrt(sum((r[f] - x) ** 2 for f, x in zip(S.FEATURES, centre, strict=True)))
                for c, centre in centres.items()}
        assert distance == pytest.approx(away[cluster], abs=0.5)
        assert away[cluster] <= min(away.values()) + 0.5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_make_counts_equal_plain_counts(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    vehicles, spellings = Counter(), {}
    for make in pq.read_table(f"{base}/vehicles.parquet", columns=["make"])["make"].to_pylist():
        key = None if make is None else re.sub(r"\s+", " ", unicodedata.normalize("NFC", make)).strip().upper()
        vehicles[key] += 1
        spellings.setdefault(key, set()).update([make] if make is not None else [])
    found = {r.make_key: (r.vehicles, r.spellings) for r in reports.vehicle_make_counts(spark, base).collect()}
    assert found == {k: (n, len(spellings[k])) for k, n in vehicles.items()}


def test_unkeyed_sample_keeps_fatal_rows_and_two_percent(spark, sf_mid):
    rows = {r.label: r.rows for r in study_queries.class_distribution(spark, sf_mid).collect()}
    kept = {r.label: r.rows for r in study_queries.approx_rebalanced_class_counts(spark, sf_mid).collect()}
    assert set(kept) == {0, 1} and kept[0] == rows[0]
    assert abs(kept[1] - 0.02 * rows[1]) < 5 * sqrt(0.02 * 0.98 * rows[1])


def test_whole_study_agrees_with_its_steps(spark, sf_mid, out_dir):
    metrics = by_model(end_to_end.fatality_study_end_to_end(spark, sf_mid, out_dir))
    steps = by_model(models.fatality_classifier_comparison(spark, sf_mid))
    assert set(metrics) == set(steps)
    for model, want in steps.items():
        assert metrics[model].pop("model") == want.pop("model")
        assert metrics[model] == pytest.approx(want)

    def written(name: str):
        return spark.read.parquet(f"{out_dir}/{name}")

    assert written("merged_row_count").first()[0] == written("merged_rows").count()
    assert sorted(map(tuple, written("balanced_class_counts").collect())) == sorted(
        map(tuple, study_queries.balanced_class_counts(spark, sf_mid).collect()))
    assert written("cleaned").count() == written("balanced_sample").count()
    tests = written("cleaned").where("NOT is_train").count()
    assert written("scored_test_rows").count() == 5 * tests
    assert written("confusion_grids").groupBy().sum("rows").first()[0] == 5 * tests
