"""Every job with reference SQL equals it, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_matches

# (job module, SQL module, job names) under roadsift.plans
JOBS = [
    ("study_queries", "study_sql", [
        "merged_casualty_rows", "joined_row_count", "severity_label_recode",
        "class_distribution", "balanced_class_counts", "rebalanced_sample_rows",
        "severity_feature_screen", "label_correlations", "feature_modes", "sentinel_audit",
        "fatality_feature_table", "feature_vectors", "train_test_split_counts",
        "grouped_train_test_split", "train_only_imputation", "full_mode_imputation",
        "feature_means_by_label", "rule_confusion_grid", "rule_accuracy", "rule_error_rate",
        "rule_weighted_precision", "rule_weighted_recall", "rule_weighted_f1",
        "hard_prediction_auc", "merged_rows_deduplicated", "collapsed_vehicle_codes"]),
    ("reports", "reports_sql", [
        "fatality_rate_by_speed_limit", "fatality_rate_by_light_and_area",
        "fatality_rate_by_highway_authority", "monthly_severity_trend",
        "hourly_accident_profile", "driver_age_band_fatality", "vehicle_type_fatality",
        "coded_class_distribution", "casualty_severity_by_class"]),
    ("quality", "quality_sql", [
        "orphan_vehicle_rows", "orphan_casualty_rows", "repeated_row_report",
        "declared_count_mismatch", "severity_casualty_mismatch", "accident_key_format_check",
        "hot_accident_keys", "sentinel_rate_by_force", "accident_timestamp_normalization",
        "late_delivery_report"]),
    ("history", "history_sql", ["accident_current_upsert", "accident_state_as_of"]),
    ("ingest", "ingest_sql", ["ingest_accident_exports"]),
    ("streams", "streams_sql", [
        "accident_incremental_restart", "stream_accident_dedup", "stream_revised_accidents",
        "stream_daily_severity_counts", "stream_new_fatal_accidents",
        "stream_casualty_enrichment"]),
    ("trends", "trends_sql", ["monthly_accidents_nowcast", "feature_drift_by_month"]),
    ("outliers", "outliers_sql", ["authority_excess_fatalities", "unusual_accident_records"]),
]

CASES = [(mod, sql, name) for mod, sql, names in JOBS for name in names]


def _run(spark, mod, sql, name, base):
    job = getattr(importlib.import_module(f"roadsift.plans.{mod}"), name)
    text = getattr(importlib.import_module(f"roadsift.plans.{sql}"), f"{name.upper()}_SQL")
    return assert_matches(job(spark, base), text, base)


@pytest.mark.parametrize("mod,sql,name", CASES, ids=[c[2] for c in CASES])
def test_small_tables(spark, sf_small, mod, sql, name):
    _run(spark, mod, sql, name, sf_small)


@pytest.mark.parametrize("mod,sql,name", CASES, ids=[c[2] for c in CASES])
def test_odd_rows(spark, odd_dir, mod, sql, name):
    _run(spark, mod, sql, name, odd_dir)
