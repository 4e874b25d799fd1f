"""Check that every query with an exact result matches its reference SQL."""

import pytest

from panelgrade.plans import (
    files,
    files_sql,
    preparation,
    preparation_sql,
    runs,
    runs_sql,
    saved_models,
    saved_models_sql,
    searches,
    searches_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

STATEMENTS = {
    files.csv_header_names: files_sql.HEADER_NAMES,
    files.csv_infer_types: files_sql.INFERRED_TYPES,
    files.csv_schema_check: files_sql.FILE_STATUSES,
    files.csv_load_typed_table: files_sql.TYPED_RECORDS,
    files.csv_quarantine_lines: files_sql.QUARANTINED_LINES,
    files.csv_line_counts: files_sql.LINE_COUNTS,
    preparation.strict_input_check: preparation_sql.INPUT_VIOLATIONS,
    preparation.class_balance: preparation_sql.CLASS_BALANCE,
    preparation.label_index_fit: preparation_sql.CLASS_INDEX,
    preparation.label_index_text_classes: preparation_sql.TEXT_CLASS_INDEX,
    preparation.label_index_apply: preparation_sql.INDEXED_VALIDATION,
    preparation.label_index_skip_unseen: preparation_sql.INDEXED_KNOWN_VALIDATION,
    preparation.feature_vectors_keep_invalid: preparation_sql.VECTOR_ELEMENTS,
    preparation.feature_vectors_skip_invalid: preparation_sql.COMPLETE_VECTOR_ELEMENTS,
    preparation.prepared_sets_write: preparation_sql.PREPARED_SETS,
    preparation.one_vs_rest_targets: preparation_sql.BINARY_TARGETS,
    preparation.feature_profile: preparation_sql.FEATURE_PROFILE,
    preparation.feature_shift_by_lab: preparation_sql.LAB_SHIFTS,
    saved_models.score_saved_logistic: saved_models_sql.LOGISTIC_PROBABILITIES,
    saved_models.score_saved_forest: saved_models_sql.FOREST_PROBABILITIES,
    saved_models.score_saved_boosted: saved_models_sql.BOOSTED_MARGINS,
    saved_models.boosted_f1_by_round: saved_models_sql.F1_BY_ITERATION,
    saved_models.saved_model_leaderboard: saved_models_sql.LEADERBOARD,
    saved_models.saved_model_class_metrics: saved_models_sql.CLASS_METRICS,
    saved_models.saved_model_confusion: saved_models_sql.CONFUSION_COUNTS,
    saved_models.model_save_reload: saved_models_sql.PREDICTIONS_PER_CLASS,
    saved_models.model_swap_changes: saved_models_sql.MODEL_SWAP_CHANGES,
    saved_models.f1_by_lab: saved_models_sql.F1_BY_LAB,
    saved_models.predictions_upsert: saved_models_sql.CURRENT_PREDICTIONS,
    saved_models.predict_f1_job: saved_models_sql.F1_BY_TEST_FILE,
    saved_models.predict_to_folder_job: saved_models_sql.TEST_PREDICTIONS,
    saved_models.label_refit_audit: saved_models_sql.REFIT_AUDIT,
    searches.search_grid_results: searches_sql.POINT_SCORES,
    searches.search_pick_best: searches_sql.BEST_POINTS,
    searches.search_pending_fits: searches_sql.PENDING_FITS,
    searches.search_parameter_effects: searches_sql.PARAMETER_EFFECTS,
    runs.run_confusion_counts: runs_sql.CONFUSION_COUNTS,
    runs.run_class_metrics: runs_sql.CLASS_METRICS,
    runs.run_weighted_f1: runs_sql.RUN_METRICS,
    runs.run_predictions_to_classes: runs_sql.DECODED_GRADES,
    runs.holdout_leaderboard: runs_sql.HOLDOUT_RANKS,
    runs.run_paired_comparison: runs_sql.PAIRED_OUTCOMES,
    runs.run_log_loss: runs_sql.LOG_LOSS,
    runs.run_class_auc: runs_sql.CLASS_AUC,
    streams.stream_csv_ingest: streams_sql.INGESTED_LINE_COUNTS,
    streams.stream_score_samples: streams_sql.LATEST_MODEL_PREDICTIONS,
    streams.stream_score_model_swap: streams_sql.PREDICTIONS_AS_OF_ARRIVAL,
    streams.stream_daily_f1: streams_sql.DAILY_F1,
    streams.stream_label_index: streams_sql.FEED_CLASS_INDEX,
    streams.stream_run_f1: streams_sql.CUMULATIVE_RUN_F1,
    streams.stream_search_progress: streams_sql.SEARCH_PROGRESS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_generated_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), STATEMENTS[query], empty_dir, may_be_empty=True
    )
