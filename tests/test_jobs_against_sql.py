"""Tests comparing each SQL-expressible job with its reference query on typical and edge-case data."""

import pytest

from tests.support import assert_same_rows, query_arrow
from uptake.plans import (
    audits,
    audits_sql,
    backtest,
    backtest_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    saved_models,
    saved_models_sql,
    scoring,
    scoring_sql,
    splits,
    splits_sql,
)
from uptake.streaming import feed, feed_sql, score_log, score_log_sql

REFERENCE_QUERIES = {
    audits.label_audit: audits_sql.LABEL_AUDIT,
    audits.repeated_subscriber_audit: audits_sql.REPEATED_SUBSCRIBER_AUDIT,
    audits.brand_mapping_report: audits_sql.BRAND_MAPPING_REPORT,
    audits.brand_keep_list_refresh: audits_sql.BRAND_KEEP_LIST_REFRESH,
    audits.feature_profile: audits_sql.FEATURE_PROFILE,
    audits.sparse_app_drop_list: audits_sql.SPARSE_APP_DROP_LIST,
    audits.single_feature_auc: audits_sql.SINGLE_FEATURE_AUC,
    audits.redundant_feature_pairs: audits_sql.REDUNDANT_FEATURE_PAIRS,
    audits.feature_drift: audits_sql.FEATURE_DRIFT,
    features.label_model_table: features_sql.LABEL_MODEL_TABLE,
    features.flag_model_table: features_sql.FLAG_MODEL_TABLE,
    features.brand_index_dictionary: features_sql.BRAND_INDEX_DICTIONARY,
    features.declared_category_dictionaries: features_sql.DECLARED_CATEGORY_DICTIONARIES,
    features.declared_category_encoding: features_sql.DECLARED_CATEGORY_ENCODING,
    features.low_cardinality_maps: features_sql.LOW_CARDINALITY_MAPS,
    features.label_feature_vectors: features_sql.LABEL_FEATURE_VECTORS,
    features.flag_sparse_vectors: features_sql.FLAG_SPARSE_VECTORS,
    features.feed_encoding_unseen: features_sql.FEED_ENCODING_UNSEEN,
    splits.keyed_split: splits_sql.KEYED_SPLIT,
    splits.class_balance_by_stage: splits_sql.CLASS_BALANCE_BY_STAGE,
    splits.training_set_export: splits_sql.TRAINING_SET_EXPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.precision_recall: evaluation_sql.PRECISION_AND_RECALL,
    evaluation.auc_by_model: evaluation_sql.AUC_BY_MODEL,
    evaluation.roc_pr_curve: evaluation_sql.ROC_PR_CURVE,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.decile_lift: evaluation_sql.DECILE_LIFT,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.city_model_quality: evaluation_sql.CITY_MODEL_QUALITY,
    evaluation.rolling_auc: evaluation_sql.ROLLING_AUC,
    evaluation.score_drift: evaluation_sql.SCORE_DRIFT,
    evaluation.champion_challenger_comparison: evaluation_sql.CHAMPION_CHALLENGER_COMPARISON,
    evaluation.submission_evaluation: evaluation_sql.SUBMISSION_EVALUATION,
    saved_models.saved_flag_model_report: saved_models_sql.SAVED_FLAG_MODEL_REPORT,
    saved_models.saved_model_importance: saved_models_sql.SAVED_MODEL_IMPORTANCE,
    saved_models.staged_auc: saved_models_sql.STAGED_AUC,
    saved_models.early_stopping_round: saved_models_sql.EARLY_STOPPING_ROUND,
    saved_models.downsampling_correction: saved_models_sql.DOWNSAMPLING_CORRECTION,
    saved_models.score_reasons: saved_models_sql.SCORE_REASONS,
    saved_models.partial_dependence: saved_models_sql.PARTIAL_DEPENDENCE,
    scoring.scored_rows_export: scoring_sql.SCORED_ROWS_EXPORT,
    scoring.submission_extract: scoring_sql.SUBMISSION_EXTRACT,
    scoring.top_prospects_per_city: scoring_sql.TOP_PROSPECTS_PER_CITY,
    scoring.subscriber_score_ranking: scoring_sql.SUBSCRIBER_SCORE_RANKING,
    scoring.current_score_upsert: scoring_sql.CURRENT_SCORE_UPSERT,
    scoring.monthly_score_backfill: scoring_sql.MONTHLY_SCORE_BACKFILL,
    backtest.saved_model_backtest: backtest_sql.SAVED_MODEL_BACKTEST,
    feed.stream_feed_scoring: feed_sql.FEED_SCORING,
    feed.stream_feed_health: feed_sql.FEED_HEALTH,
    score_log.stream_daily_confusion: score_log_sql.DAILY_CONFUSION,
    score_log.stream_prospect_state: score_log_sql.PROSPECT_STATE,
    score_log.stream_model_disagreement: score_log_sql.MODEL_DISAGREEMENT,
}


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(spark, request, job, folder):
    input_dir = request.getfixturevalue(folder)
    expected = query_arrow(input_dir, REFERENCE_QUERIES[job])
    assert expected.num_rows > 0
    assert_same_rows(job(spark, input_dir), expected)
