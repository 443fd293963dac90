"""Streaming jobs stopped and restarted between delivery files give the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadsift.functions.columns import accident_date
from roadsift.operators.history import latest_per_key
from roadsift.operators.versions import published, stored_rows
from roadsift.sources.tables import ACCIDENTS_SCHEMA, read_table
from roadsift.streaming import deliveries as D


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def delivery_files(spark, sf_small, tmp_path):
    """The accidents export cut into four delivery files, newest deliveries first."""
    acc = read_table(spark, sf_small, "accidents")
    ordered = acc.withColumn("_part", F.ntile(4).over(
        Window.orderBy(F.col("loaded_at").desc(), "Accident_Index")))
    paths = []
    for i in range(1, 5):
        path = str(tmp_path / "parts" / f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return acc, paths, str(tmp_path / "incoming")


def _deliver(paths, incoming, upto):
    os.makedirs(incoming, exist_ok=True)
    for i, src in enumerate(paths[:upto]):
        dst = os.path.join(incoming, f"delivery{i}")
        if not os.path.exists(dst):
            os.symlink(src, dst)


def test_current_table_survives_restarts(spark, delivery_files, tmp_path):
    acc, paths, incoming = delivery_files
    root = str(tmp_path / "job")
    source = incoming + "/*"
    for upto in (1, 3, 3, 4):
        _deliver(paths, incoming, upto)
        result = D.ingest_current_accidents(spark, source, root)
    expected = latest_per_key(acc).select(*[f.name for f in ACCIDENTS_SCHEMA.fields],
                                          "deliveries")
    assert _rows(result) == _rows(expected)


def test_dedup_and_revisions_after_restarts(spark, delivery_files, tmp_path):
    acc, paths, incoming = delivery_files
    source = incoming + "/*"
    for upto in (2, 4):
        _deliver(paths, incoming, upto)
        dedup = D.dedup_deliveries(spark, source, str(tmp_path / "dedup"))
        revisions = D.track_revisions(spark, source, str(tmp_path / "rev"))
    assert _rows(dedup) == _rows(acc.distinct())
    multi = acc.select("Accident_Index", "loaded_at").distinct().groupBy(
        "Accident_Index").count().where("count >= 2")
    assert revisions.count() == multi.count()


def test_each_fatal_accident_alerts_once_across_restarts(spark, delivery_files, tmp_path):
    acc, paths, incoming = delivery_files
    root = str(tmp_path / "alerts")
    for upto in (1, 2, 4):
        _deliver(paths, incoming, upto)
        found = D.new_fatal_alerts(spark, incoming + "/*", root)
    fatal = acc.where("Accident_Severity = 1").groupBy("Accident_Index").agg(F.min("loaded_at"))
    assert _rows(found.select("Accident_Index", F.col("fatal_loaded_at").alias("min(loaded_at)"))
                 ) == _rows(fatal)
    # An accident's alert stays in the batch that first reported it as fatal.
    before = stored_rows(spark, f"{root}/reports", D._REPORTS).select("Accident_Index", "alerted_in").collect()
    D.merge_reports(spark, f"{root}/reports", acc, 99)
    after = stored_rows(spark, f"{root}/reports", D._REPORTS).select("Accident_Index", "alerted_in")
    assert sorted(map(repr, before)) == _rows(after)
    assert {r.alerted_in for r in before} == {None, 0, 1, 2}


def _counted(acc):
    """Daily counts of on-time deliveries, from all of them at once."""
    on_time = acc.withColumn("accident_date", accident_date("Date")).where(
        "loaded_at <= cast(accident_date AS timestamp_ntz) + INTERVAL 30 DAYS")
    return latest_per_key(on_time).groupBy("accident_date", "Accident_Severity").count()


def test_daily_counts_are_right_after_every_batch(spark, delivery_files, tmp_path):
    acc, paths, _ = delivery_files
    root, so_far = str(tmp_path / "daily"), acc.limit(0)
    for n, path in enumerate([paths[2], paths[0], paths[3], paths[1]]):
        batch = spark.read.schema(acc.schema).parquet(path)
        so_far = so_far.union(batch)
        D.merge_daily_counts(spark, root, batch, n)
        assert _rows(D.daily_counts(spark, root)) == _rows(_counted(so_far).withColumnRenamed("count", "accidents"))
    version = published(spark, root)
    D.merge_daily_counts(spark, root, batch, n)  # replayed: its number is known
    assert published(spark, root) == version
    D.merge_daily_counts(spark, root, so_far)  # delivered again
    assert _rows(D.daily_counts(spark, root)) == _rows(_counted(acc).withColumnRenamed("count", "accidents"))


def test_daily_counts_and_casualties_over_restarts(spark, sf_small, delivery_files, tmp_path):
    acc, paths, incoming = delivery_files
    for upto in (1, 1, 4):
        _deliver(paths, incoming, upto)
        counts = D.daily_severity_counts(spark, incoming + "/*", str(tmp_path / "counts"), 1)
    assert _rows(counts) == _rows(_counted(acc).withColumnRenamed("count", "accidents"))
    casualties = read_table(spark, sf_small, "casualties")
    half = F.pmod(F.xxhash64("Casualty_Reference", "Accident_Index"), F.lit(2))
    current = latest_per_key(acc)
    for side in (0, 1):
        casualties.where(half == side).write.parquet(str(tmp_path / "casualties" / f"part{side}"))
        enriched = D.enrich_casualties(spark, str(tmp_path / "casualties" / "*"), current, str(tmp_path / "job"))
    want = casualties.join(current, "Accident_Index").select(*enriched.columns)
    assert _rows(enriched) == _rows(want)
