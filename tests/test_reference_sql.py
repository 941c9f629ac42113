"""Every job that has reference SQL returns exactly the rows DuckDB computes from the same
tables (floats compared to six decimals), on the smallest scale and on the odd tables."""

from __future__ import annotations

import pytest

from flowsni.plans import datasets, flow_reports, log_jobs, model_reports
from flowsni.testing import diff, duckdb_rows

CASES = [
    (flow_reports.label_counts, flow_reports.LABEL_COUNTS_SQL),
    (flow_reports.encode_labels, flow_reports.ENCODE_LABELS_SQL),
    (flow_reports.apply_stored_profile, flow_reports.APPLY_STORED_PROFILE_SQL),
    (flow_reports.class_sizes, flow_reports.CLASS_SIZES_SQL),
    (flow_reports.profile_flows, flow_reports.PROFILE_FLOWS_SQL),
    (flow_reports.profile_train_only, flow_reports.PROFILE_TRAIN_ONLY_SQL),
    (flow_reports.profile_feature_scales, flow_reports.PROFILE_FEATURE_SCALES_SQL),
    (flow_reports.print_profile, flow_reports.PRINT_PROFILE_SQL),
    (flow_reports.validate_stored_profile, flow_reports.VALIDATE_STORED_PROFILE_SQL),
    (flow_reports.label_coverage, flow_reports.LABEL_COVERAGE_SQL),
    (flow_reports.top_labels_per_capture, flow_reports.TOP_LABELS_PER_CAPTURE_SQL),
    (flow_reports.label_spelling_variants, flow_reports.LABEL_SPELLING_VARIANTS_SQL),
    (flow_reports.vocabulary_drift, flow_reports.VOCABULARY_DRIFT_SQL),
    (flow_reports.profile_scales_drift, flow_reports.PROFILE_SCALES_DRIFT_SQL),
    (flow_reports.per_site_vocabulary_drift, flow_reports.PER_SITE_VOCABULARY_DRIFT_SQL),
    (flow_reports.dedupe_tcp_flows, flow_reports.DEDUPE_TCP_FLOWS_SQL),
    (flow_reports.audit_missing_features, flow_reports.AUDIT_MISSING_FEATURES_SQL),
    (flow_reports.scale_overflow, flow_reports.SCALE_OVERFLOW_SQL),
    (flow_reports.one_hot_targets, flow_reports.ONE_HOT_TARGETS_SQL),
    (flow_reports.train_test_split, flow_reports.TRAIN_TEST_SPLIT_SQL),
    (flow_reports.balanced_sample_bernoulli, flow_reports.BALANCED_SAMPLE_BERNOULLI_SQL),
    (flow_reports.balance_exact_sample, flow_reports.BALANCE_EXACT_SAMPLE_SQL),
    (datasets.prepare_dataset, datasets.PREPARE_DATASET_SQL),
    (datasets.split_class_balance, datasets.SPLIT_CLASS_BALANCE_SQL),
    (log_jobs.ingest_flow_logs, log_jobs.INGEST_FLOW_LOGS_SQL),
    (log_jobs.ingest_flow_logs_restart, log_jobs.INGEST_FLOW_LOGS_RESTART_SQL),
    (log_jobs.quarantine_flow_lines, log_jobs.QUARANTINE_FLOW_LINES_SQL),
    (log_jobs.flow_log_headers, log_jobs.FLOW_LOG_HEADERS_SQL),
    (log_jobs.header_drift, log_jobs.HEADER_DRIFT_SQL),
    (log_jobs.apply_stored_profile_to_logs, log_jobs.APPLY_STORED_PROFILE_TO_LOGS_SQL),
    (log_jobs.profile_flow_logs, log_jobs.PROFILE_FLOW_LOGS_SQL),
    (log_jobs.prepare_dataset_from_logs, log_jobs.PREPARE_DATASET_FROM_LOGS_SQL),
    (log_jobs.capture_quality_summary, log_jobs.CAPTURE_QUALITY_SUMMARY_SQL),
    (model_reports.score_flows, model_reports.SCORE_FLOWS_SQL),
    (model_reports.evaluate_stored_model_real_traffic, model_reports.EVALUATE_STORED_MODEL_REAL_TRAFFIC_SQL),
    (model_reports.confusion_matrix, model_reports.CONFUSION_MATRIX_SQL),
    (model_reports.class_precision_recall, model_reports.CLASS_PRECISION_RECALL_SQL),
    (model_reports.cross_entropy_stored_model, model_reports.CROSS_ENTROPY_STORED_MODEL_SQL),
    (model_reports.accuracy_per_capture, model_reports.ACCURACY_PER_CAPTURE_SQL),
    (model_reports.vantage_accuracy, model_reports.VANTAGE_ACCURACY_SQL),
    (model_reports.name_unlabelled_flows, model_reports.NAME_UNLABELLED_FLOWS_SQL),
    (model_reports.low_confidence_flows, model_reports.LOW_CONFIDENCE_FLOWS_SQL),
    (model_reports.evaluate_stored_model_on_logs, model_reports.EVALUATE_STORED_MODEL_ON_LOGS_SQL),
    (model_reports.validate_stored_model, model_reports.VALIDATE_STORED_MODEL_SQL),
    (model_reports.score_flow_logs, model_reports.SCORE_FLOW_LOGS_SQL),
    (model_reports.calibration_report, model_reports.CALIBRATION_REPORT_SQL),
]


def _check(spark, folder, job, sql):
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, small, job, sql):
    _check(spark, small, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    _check(spark, odd, job, sql)
