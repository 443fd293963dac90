"""Streaming jobs run over the accident and casualty exports as delivery streams.

Each job streams the export file under ``base_path``, keeps its checkpoint and output in a new
folder under the session's shared checkpoint folder, runs until it has caught up, and returns
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsift.operators.persist import materialize
from roadsift.plans.reports import current_accidents
from roadsift.settings import scratch_path
from roadsift.streaming import deliveries as D


def accident_incremental_restart(spark: SparkSession, base_path: str) -> DataFrame:
    """The current accidents table kept by a restartable stream over accident deliveries."""
    return D.ingest_current_accidents(spark, D.export_source(base_path, "accidents"),
                                      scratch_path(spark, "stream_current_accidents"))


def stream_accident_dedup(spark: SparkSession, base_path: str) -> DataFrame:
    """Each distinct accident delivery exactly once, from the delivery stream."""
    return D.dedup_deliveries(spark, D.export_source(base_path, "accidents"),
                              scratch_path(spark, "stream_dedup"))


def stream_revised_accidents(spark: SparkSession, base_path: str) -> DataFrame:
    """Accidents delivered more than once and how their severity changed."""
    return D.track_revisions(spark, D.export_source(base_path, "accidents"),
                             scratch_path(spark, "stream_revisions"))


def stream_daily_severity_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily accident counts by severity from on-time deliveries."""
    return D.daily_severity_counts(spark, D.export_source(base_path, "accidents"),
                                   scratch_path(spark, "stream_daily_counts"))


def stream_new_fatal_accidents(spark: SparkSession, base_path: str) -> DataFrame:
    """One alert per accident first reported as fatal."""
    return D.new_fatal_alerts(spark, D.export_source(base_path, "accidents"),
                              scratch_path(spark, "stream_fatal_alerts"))


def stream_casualty_enrichment(spark: SparkSession, base_path: str) -> DataFrame:
    """Casualty stream enriched with its current accident's severity, speed limit and area."""
    current = materialize(current_accidents(spark, base_path))
    return D.enrich_casualties(spark, D.export_source(base_path, "casualties"), current,
                               scratch_path(spark, "stream_casualties"))
