"""DuckDB SQL batch queries equivalent to the final results of ``plans.streams``."""

from panelgrade.plans.shared_sql import (
    ALL_MODELS,
    CLASS_ORDER,
    COMPLETE,
    CURRENT_SAMPLES,
    HAS_SCORE,
    LATEST_LOGISTIC_MODEL,
    LATEST_MODEL,
    OUTCOMES,
    GRID_POINTS,
    PREDICTIONS,
    RECORDS,
    weighted_f1,
)

_COMPLETE_REVISIONS = (
    f"samples AS (SELECT DISTINCT * FROM incoming_samples WHERE {COMPLETE})"
)

INGESTED_LINE_COUNTS = f"""
WITH {RECORDS}
SELECT file_id, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (NOT is_blank AND records.file_role IS NULL) AS n_rejected,
       count(records.file_role) FILTER (NOT {COMPLETE}) AS n_incomplete,
       count(*) FILTER ({COMPLETE} AND quality IS NULL) AS n_ungraded,
       count(quality) FILTER ({COMPLETE}) AS n_graded
FROM lines LEFT JOIN records USING (file_id, line_no) GROUP BY file_id"""

LATEST_MODEL_PREDICTIONS = f"""
WITH RECURSIVE {_COMPLETE_REVISIONS}, {LATEST_MODEL}, {PREDICTIONS}
SELECT sample_id, revision, model_id, quality, predicted_quality FROM predictions"""

PREDICTIONS_AS_OF_ARRIVAL = f"""
WITH RECURSIVE {_COMPLETE_REVISIONS}, {ALL_MODELS}, {PREDICTIONS},
served AS (
    SELECT sample_id, revision, first(model_id ORDER BY saved_at DESC, model_id DESC) AS model_id
    FROM samples LEFT JOIN models ON saved_at <= received_at GROUP BY ALL)
SELECT sample_id, revision, model_id, predicted_quality
FROM served LEFT JOIN predictions USING (sample_id, revision, model_id)"""

DAILY_F1 = f"""
WITH RECURSIVE {CURRENT_SAMPLES},
samples AS (
    SELECT *, CAST(measured_at AS DATE) AS measured_day
    FROM current_samples WHERE measured_at IS NOT NULL AND {COMPLETE}),
{LATEST_LOGISTIC_MODEL}, {PREDICTIONS}
SELECT measured_day, count(*) AS n_scored, count(quality) AS n_graded, f1
FROM predictions LEFT JOIN {weighted_f1("predictions", "measured_day")} USING (measured_day)
GROUP BY ALL"""

FEED_CLASS_INDEX = f"""
WITH {CURRENT_SAMPLES}, {LATEST_MODEL}
SELECT quality, count(*) AS n_samples,
       CAST(row_number() OVER (ORDER BY {CLASS_ORDER}) - 1 AS INTEGER) AS label_index,
       list_position((SELECT class_values FROM models), quality) - 1 AS model_index
FROM current_samples WHERE quality IS NOT NULL GROUP BY quality"""

CUMULATIVE_RUN_F1 = f"""
WITH {OUTCOMES},
days AS (
    SELECT run_id, CAST(scored_at AS DATE) AS scored_day, count(*) AS n_rows
    FROM outcomes GROUP BY ALL),
so_far AS (
    SELECT * FROM days JOIN outcomes USING (run_id) WHERE CAST(scored_at AS DATE) <= scored_day)
SELECT run_id, scored_day, n_rows, count(*) AS n_so_far, f1 AS f1_so_far
FROM so_far
JOIN {weighted_f1("so_far", "run_id, scored_day", "label_index", "predicted_index")}
    USING (run_id, scored_day)
GROUP BY ALL"""

SEARCH_PROGRESS = f"""
WITH {GRID_POINTS},
attempts AS (
    SELECT search_id, count(*) AS n_attempts,
           count(*) FILTER ({HAS_SCORE} IS NOT TRUE) AS n_failed
    FROM (SELECT DISTINCT * FROM search_trials) GROUP BY ALL)
SELECT attempts.*, CAST(coalesce(sum(n_folds), 0) AS BIGINT) AS n_scored,
       count(*) FILTER (is_complete) AS n_complete,
       max(mean_f1) FILTER (is_complete) AS best_mean_f1
FROM attempts LEFT JOIN points USING (search_id) GROUP BY ALL"""
