"""Tests that each query with an exact result matches its independent SQL implementation."""

from functools import partial

import pytest

from staygauge.queries import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    history,
    history_sql,
    logs,
    logs_sql,
    quality,
    quality_sql,
    sampling,
    sampling_sql,
    serving,
    serving_sql,
)
from staygauge.session import run_concurrently
from tests.support import (
    TINY_LIMITS,
    assert_tables_equal,
    assert_scalable_plan,
    run_sql,
)

SQL_BY_QUERY = {
    exports.check_export_headers: exports_sql.CHECK_EXPORT_HEADERS,
    exports.infer_column_types: exports_sql.INFER_COLUMN_TYPES,
    exports.type_conformance: exports_sql.TYPE_CONFORMANCE,
    exports.ingest_exports: exports_sql.INGEST_EXPORTS,
    exports.quarantine_bad_rows: exports_sql.QUARANTINE_BAD_ROWS,
    exports.validate_each_export: exports_sql.VALIDATE_EACH_EXPORT,
    exports.upsert_customer_master: exports_sql.UPSERT_CUSTOMER_MASTER,
    quality.validate_train_test: quality_sql.VALIDATE_TRAIN_TEST,
    quality.validate_by_schema_file: quality_sql.VALIDATE_BY_SCHEMA_FILE,
    quality.missing_value_ratios: quality_sql.MISSING_VALUE_RATIOS,
    quality.allowed_value_violations: quality_sql.ALLOWED_VALUE_VIOLATIONS,
    quality.class_distribution: quality_sql.CLASS_DISTRIBUTION,
    quality.request_range_checks: quality_sql.REQUEST_RANGE_CHECKS,
    drift.drift_report: drift_sql.DRIFT_REPORT,
    drift.drift_by_geography: drift_sql.DRIFT_BY_GEOGRAPHY,
    drift.drift_by_export: drift_sql.DRIFT_BY_EXPORT,
    drift.serving_drift_by_month: drift_sql.SERVING_DRIFT_BY_MONTH,
    drift.score_drift_by_month: drift_sql.SCORE_DRIFT_BY_MONTH,
    drift.category_skew: drift_sql.CATEGORY_SKEW,
    features.transform_features: features_sql.TRANSFORM_FEATURES,
    features.fit_preprocessor: features_sql.FIT_PREPROCESSOR,
    features.impute_missing_values: features_sql.IMPUTE_MISSING_VALUES,
    features.apply_saved_preprocessor: features_sql.APPLY_SAVED_PREPROCESSOR,
    sampling.stable_hash_split: sampling_sql.STABLE_HASH_SPLIT,
    sampling.exact_size_split: sampling_sql.EXACT_SIZE_SPLIT,
    sampling.stratified_folds: sampling_sql.STRATIFIED_FOLDS,
    sampling.sample_for_attribution: sampling_sql.SAMPLE_FOR_ATTRIBUTION,
    sampling.tomek_links: sampling_sql.TOMEK_LINKS,
    evaluation.evaluate_models: evaluation_sql.EVALUATE_MODELS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLD,
    evaluation.cost_optimal_threshold: evaluation_sql.COST_OPTIMAL_THRESHOLD,
    evaluation.lift_gain_table: evaluation_sql.LIFT_GAIN_TABLE,
    evaluation.assign_score_deciles: evaluation_sql.ASSIGN_SCORE_DECILES,
    evaluation.metrics_by_segment: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.probability_table: evaluation_sql.PROBABILITY_TABLE,
    evaluation.baseline_vs_tuned: evaluation_sql.BASELINE_VS_TUNED,
    history.compare_training_runs: history_sql.COMPARE_TRAINING_RUNS,
    history.log_run_metrics: history_sql.LOG_RUN_METRICS,
    history.record_session_metadata: history_sql.RECORD_SESSION_METADATA,
    history.run_verdicts: history_sql.RUN_VERDICTS,
    history.run_summaries: history_sql.RUN_SUMMARIES,
    history.top_features_by_run: history_sql.TOP_FEATURES_BY_RUN,
    history.model_leaderboard: history_sql.MODEL_LEADERBOARD,
    explanations.linear_attribution: explanations_sql.LINEAR_ATTRIBUTION,
    serving.score_uploads: serving_sql.SCORE_UPLOADS,
    serving.upload_receipts: serving_sql.UPLOAD_RECEIPTS,
    serving.score_api_requests: serving_sql.SCORE_API_REQUESTS,
    serving.score_form_posts: serving_sql.SCORE_FORM_POSTS,
    serving.retune_serving_threshold: serving_sql.RETUNE_SERVING_THRESHOLD,
    serving.prediction_outcomes_by_month: serving_sql.PREDICTION_OUTCOMES_BY_MONTH,
    serving.upsert_latest_scores: serving_sql.UPSERT_LATEST_SCORES,
    serving.score_with_all_models: serving_sql.SCORE_WITH_ALL_MODELS,
    serving.risk_tier_outcomes: serving_sql.RISK_TIER_OUTCOMES,
    serving.retention_outreach_list: serving_sql.RETENTION_OUTREACH_LIST,
    logs.load_prediction_log: logs_sql.LOAD_PREDICTION_LOG,
    logs.load_feedback_log: logs_sql.LOAD_FEEDBACK_LOG,
    logs.daily_prediction_summary: logs_sql.DAILY_PREDICTION_SUMMARY,
    logs.readable_predictions: logs_sql.READABLE_PREDICTIONS,
    logs.replay_prediction_log: logs_sql.REPLAY_PREDICTION_LOG,
}


@pytest.fixture(scope="module")
def strained(spark):
    """Return a session in another time zone that forces large-table code paths on small data."""
    session = spark.newSession()
    for key, value in (
        TINY_LIMITS | {"spark.sql.session.timeZone": "America/St_Johns"}
    ).items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, strained, small_dir, odd_dir, empty_dir, query):
    def assert_matches_sql(case: str, session, data_dir: str) -> None:
        try:
            result_df = query(session, data_dir)
            assert_scalable_plan(result_df)
            assert_tables_equal(result_df, run_sql(SQL_BY_QUERY[query], data_dir))
        except Exception as error:
            error.add_note(f"Case: {case}")
            raise

    cases = [
        ("odd rows", spark, odd_dir),
        ("empty tables", spark, empty_dir),
        ("tiny limits", strained, small_dir),
    ]
    run_concurrently(spark, [partial(assert_matches_sql, *case) for case in cases])
