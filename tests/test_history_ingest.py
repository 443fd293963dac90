"""Current-table merges are idempotent; ingest keeps keys as text and quarantines bad rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadsift.operators.classify import fit_logistic_regression
from roadsift.operators.history import latest_per_key
from roadsift.operators.prepare import assemble_features
from roadsift.plans.history import ACCIDENT_COLUMNS, merge_deliveries
from roadsift.plans.ingest import ingest_accident_exports, ingest_exports, read_exports, written_table
from roadsift.plans.approx import approx_casualty_age_quantiles, \
    approx_distinct_accidents_by_authority
from roadsift.functions.columns import normalise_code_text
from roadsift.sources.tables import ACCIDENTS_SCHEMA, read_table, scan_csv


def _rows(df):
    return sorted(map(repr, df.select(*ACCIDENT_COLUMNS, "deliveries").collect()))


def test_merge_is_idempotent_and_order_free(spark, sf_small, tmp_path):
    acc = read_table(spark, sf_small, "accidents")
    expected = _rows(latest_per_key(acc))
    once = merge_deliveries(spark, str(tmp_path / "a"), acc)
    again = merge_deliveries(spark, str(tmp_path / "a"), acc)
    assert _rows(once) == _rows(again) == expected
    for _ in range(3):
        again = merge_deliveries(spark, str(tmp_path / "a"), acc)
    assert _rows(again) == expected
    late, early = acc.where("loaded_at >= '2018-01-01'"), acc.where("loaded_at < '2018-01-01'")
    merge_deliveries(spark, str(tmp_path / "b"), late)
    merge_deliveries(spark, str(tmp_path / "b"), early)
    final = merge_deliveries(spark, str(tmp_path / "b"), late)
    assert _rows(final) == expected


def test_csv_ingest_keeps_text_keys_and_quarantines(spark, tmp_path):
    # Made-up export rows: a key that reads like an exponent number, a blank key, a null key.
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "accidents.csv").write_text(
        "Accident_Index,Accident_Severity,loaded_at\n"
        "2005E12,1,2019-01-01 10:00:00\n2005010012345,2,2019-01-02 10:00:00\n"
        "   ,3,2019-01-03 10:00:00\n,3,2019-01-04 10:00:00\n")
    (exports / "vehicles.csv").write_text(
        "Accident_Index,Vehicle_Reference\n2005E12,1\n2005E12,\n")
    (exports / "casualties.csv").write_text(
        "Accident_Index,Vehicle_Reference,Casualty_Reference\n2005E12,1,1\n2005E12,1,1\n")
    tables = read_exports(spark, str(exports), "csv")
    out = str(tmp_path / "out")
    counts = {r.table_name: (r.rows_read, r.rows_written, r.rows_quarantined)
              for r in ingest_exports(spark, tables, out).collect()}
    assert counts == {"accidents": (4, 2, 2), "vehicles": (2, 1, 1), "casualties": (2, 2, 0)}
    acc = written_table(spark, out, "accidents")
    assert dict(acc.dtypes)["Accident_Index"] == "string"
    assert sorted(r.Accident_Index for r in acc.collect()) == ["2005010012345", "2005E12"]
    ingest_exports(spark, tables, out)
    assert written_table(spark, out, "accidents").count() == 2  # a second run replaces the first


def test_models_still_score_after_an_ingest(spark, sf_small, out_dir):
    assert ingest_accident_exports(spark, sf_small, out_dir).count() == 3
    rows = spark.createDataFrame([(x, int(x > 4)) for x in range(10)], "x int, label int")
    df = assemble_features(rows, ["x"])
    assert fit_logistic_regression(df, "label").transform(df).where("prediction = label").count() == 10


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    # Made-up export rows, in files that order their columns differently.
    (tmp_path / "a.csv").write_text(
        "Accident_Index,Accident_Severity,loaded_at,1st_Road_Class,Local_Authority_(Highway)\n"
        'k1,1,2019-01-01 10:00:00,3," E1, ""x""\ny"\n')
    (tmp_path / "b.csv").write_text(
        "Local_Authority_(Highway),Speed_limit,Accident_Severity,Accident_Index\nE2,30,n/a,k2\n,,2,k3\n")
    rows = {r.Accident_Index: r for r in scan_csv(spark, str(tmp_path), ACCIDENTS_SCHEMA).collect()}
    one, two, three = rows["k1"], rows["k2"], rows["k3"]
    assert (one.Accident_Severity, str(one.loaded_at), one.First_Road_Class, one.Longitude) == (
        1, "2019-01-01 10:00:00", 3, None)
    assert one.Local_Authority_Highway == ' E1, "x"\ny' and one.unreadable is None
    assert (two.Speed_limit, two.Accident_Severity, two.unreadable) == (
        30, None, {"Accident_Severity": "n/a"})
    assert (three.Accident_Severity, three.Local_Authority_Highway, three.unreadable) == (2, None, None)


def test_approximations_within_stated_error(spark, sf_mid):
    acc = read_table(spark, sf_mid, "accidents")
    exact = {r.a: r.n for r in acc.groupBy(normalise_code_text("Local_Authority_Highway")
                                           .alias("a")).agg(
        F.count_distinct("Accident_Index").alias("n")).collect()}
    approx = {r.authority: r.approx_accidents
              for r in approx_distinct_accidents_by_authority(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)
    cas = read_table(spark, sf_mid, "casualties").where("Age_of_Casualty != -1")
    for r in approx_casualty_age_quantiles(spark, sf_mid).collect():
        ages = sorted(x.Age_of_Casualty for x in cas.where(
            F.col("Casualty_Severity") == r.Casualty_Severity).collect())
        assert r.rows == len(ages)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-q * len(ages) // 1)
            ranks = [i + 1 for i, a in enumerate(ages) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(ages) + 1
