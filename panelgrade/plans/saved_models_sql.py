"""DuckDB reference queries for the exact results of ``plans.saved_models``."""

from panelgrade.plans.shared_sql import (
    ALL_MODELS,
    CLASS_ORDER,
    COMPLETE,
    CURRENT_SAMPLES,
    LATEST_LOGISTIC_MODEL,
    LATEST_MODEL,
    PREDICTIONS,
    RECORDS,
    USABLE,
    weighted_f1,
)

_COMPLETE_VALIDATION = f"samples AS (SELECT * FROM validation_samples WHERE {COMPLETE})"
_USABLE_VALIDATION = f"samples AS (SELECT * FROM validation_samples WHERE {USABLE})"
_COMPLETE_FEED = (
    f"{CURRENT_SAMPLES}, samples AS (SELECT * FROM current_samples WHERE {COMPLETE})"
)
_TEST_LINES = f"""{RECORDS},
samples AS (SELECT * FROM records WHERE file_role = 'test' AND {COMPLETE})"""

_PROBABILITIES = """
weights AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY model_id, row_id)) AS weight
    FROM class_scores),
probabilities AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY model_id, row_id) AS probability
    FROM weights)"""


def _models_of_kind(kind: str) -> str:
    return f"models AS (SELECT * FROM saved_models WHERE model_kind = '{kind}')"


def _scores_by_class(kind: str, score_expr: str) -> str:
    return f"""
    WITH RECURSIVE {_COMPLETE_VALIDATION}, {_models_of_kind(kind)}, {PREDICTIONS}, {_PROBABILITIES}
    SELECT model_id, sample_id, class_values[class_index + 1] AS class_quality, {score_expr},
           class_index = predicted_index AS is_predicted
    FROM probabilities JOIN predictions USING (model_id, row_id)"""


LOGISTIC_PROBABILITIES = _scores_by_class("logistic", "probability")
FOREST_PROBABILITIES = _scores_by_class("forest", "score AS probability")
BOOSTED_MARGINS = _scores_by_class("boosted", "score AS margin")

F1_BY_ITERATION = f"""
WITH RECURSIVE {_USABLE_VALIDATION}, {_models_of_kind("boosted")}, {PREDICTIONS},
margins AS (
    SELECT model_id, row_id, class_index, tree_no + 1 AS n_rounds,
           sum(tree_weight * leaf_values[1])
               OVER (PARTITION BY model_id, row_id, class_index ORDER BY tree_no) AS margin
    FROM walk JOIN tree_nodes USING (model_id, class_index, tree_no, node_no)
    WHERE feature_index < 0),
staged AS (
    SELECT model_id, n_rounds, row_id, quality,
           first(class_values[class_index + 1] ORDER BY margin DESC, class_index)
               AS predicted_quality
    FROM margins JOIN numbered USING (row_id) JOIN models USING (model_id) GROUP BY ALL)
SELECT model_id, n_rounds, count(*) AS n_rows,
       count(*) FILTER (quality = predicted_quality) AS n_correct, f1
FROM staged JOIN {weighted_f1("staged", "model_id, n_rounds")} USING (model_id, n_rounds)
GROUP BY ALL"""

LEADERBOARD = f"""
WITH RECURSIVE {_USABLE_VALIDATION}, {ALL_MODELS}, {PREDICTIONS}
SELECT *, CAST(rank() OVER (ORDER BY round(f1, 9) DESC) AS INTEGER) AS f1_rank
FROM (SELECT model_id, model_kind, count(*) AS n_rows,
             count(*) FILTER (quality = predicted_quality) / count(*) AS accuracy, f1
      FROM predictions JOIN {weighted_f1("predictions", "model_id")} USING (model_id)
      GROUP BY ALL)"""

CLASS_METRICS = f"""
WITH RECURSIVE {_USABLE_VALIDATION}, {ALL_MODELS}, {PREDICTIONS},
totals AS (
    SELECT model_id, class, count(*) FILTER (quality = class) AS n_actual,
           count(*) FILTER (predicted_quality = class) AS n_predicted,
           count(*) FILTER (quality = predicted_quality) AS n_hits
    FROM (SELECT *, unnest(list_distinct([quality, predicted_quality])) AS class FROM predictions)
    GROUP BY ALL)
SELECT * RENAME (class AS quality),
       coalesce(n_hits / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_hits / nullif(n_actual, 0), 0) AS class_recall,
       2 * n_hits / (n_actual + n_predicted) AS class_f1
FROM totals"""

CONFUSION_COUNTS = f"""
WITH RECURSIVE {_USABLE_VALIDATION}, {ALL_MODELS}, {PREDICTIONS}
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY model_id, quality) AS label_share
FROM (SELECT model_id, quality, predicted_quality, count(*) AS n_rows
      FROM predictions GROUP BY ALL)"""

PREDICTIONS_PER_CLASS = f"""
WITH RECURSIVE {_COMPLETE_VALIDATION}, {ALL_MODELS}, {PREDICTIONS},
classes AS (
    SELECT model_id, CAST(generate_subscripts(class_values, 1) - 1 AS INTEGER) AS class_index,
           model_kind, unnest(class_values) AS class_quality
    FROM models)
SELECT classes.*, count(row_id) AS n_predicted, CAST(0 AS BIGINT) AS n_changed
FROM classes
LEFT JOIN predictions ON predictions.model_id = classes.model_id AND predicted_index = class_index
GROUP BY ALL"""

MODEL_SWAP_CHANGES = f"""
WITH RECURSIVE {_COMPLETE_FEED}, {ALL_MODELS}, {PREDICTIONS},
ages AS (
    SELECT model_id,
           row_number() OVER (PARTITION BY model_kind ORDER BY saved_at DESC, model_id DESC) AS age
    FROM models),
pairs AS (
    SELECT model_kind, row_id, quality, max(predicted_quality) FILTER (age = 2) AS old_quality,
           max(predicted_quality) FILTER (age = 1) AS new_quality
    FROM predictions JOIN ages USING (model_id) GROUP BY ALL)
SELECT model_kind, old_quality, new_quality, count(*) AS n_samples, count(quality) AS n_graded,
       count(*) FILTER (quality = old_quality) AS n_old_right,
       count(*) FILTER (quality = new_quality) AS n_new_right
FROM pairs WHERE old_quality IS NOT NULL GROUP BY ALL"""

F1_BY_LAB = f"""
WITH RECURSIVE {_COMPLETE_FEED}, {LATEST_MODEL}, {PREDICTIONS},
labs AS (
    SELECT feed.lab_id, count(*) AS n_samples, count(predicted_quality) AS n_scored,
           count(predictions.quality) AS n_graded,
           avg(CAST(predictions.quality = predicted_quality AS INTEGER)) AS accuracy
    FROM current_samples AS feed LEFT JOIN predictions USING (sample_id) GROUP BY ALL)
SELECT labs.*, f1
FROM labs LEFT JOIN {weighted_f1("predictions", "lab_id")} AS scores
    ON scores.lab_id IS NOT DISTINCT FROM labs.lab_id"""

CURRENT_PREDICTIONS = f"""
WITH RECURSIVE {_COMPLETE_FEED}, {LATEST_LOGISTIC_MODEL}, {PREDICTIONS}
SELECT sample_id, feed.revision, feed.lab_id, feed.quality, predicted_quality
FROM current_samples AS feed LEFT JOIN predictions USING (sample_id)"""

F1_BY_TEST_FILE = f"""
WITH RECURSIVE {_TEST_LINES}, {ALL_MODELS}, {PREDICTIONS}
SELECT model_id, file_id, count(row_id) AS n_scored, count(quality) AS n_graded, f1
FROM (SELECT model_id, file_id FROM models, files WHERE is_standard AND file_role = 'test')
LEFT JOIN predictions USING (model_id, file_id)
LEFT JOIN {weighted_f1("predictions", "model_id, file_id")} USING (model_id, file_id)
GROUP BY ALL"""

TEST_PREDICTIONS = f"""
WITH RECURSIVE {_TEST_LINES}, {LATEST_LOGISTIC_MODEL}, {PREDICTIONS}, {_PROBABILITIES}
SELECT file_id, line_no, quality, predicted_quality, probability
FROM predictions JOIN probabilities USING (model_id, row_id) WHERE class_index = predicted_index"""

REFIT_AUDIT = f"""
WITH RECURSIVE {_TEST_LINES}, {_models_of_kind("logistic")}, {PREDICTIONS},
own AS (
    SELECT file_id, quality,
           row_number() OVER (PARTITION BY file_id ORDER BY {CLASS_ORDER}) - 1 AS own_index
    FROM samples WHERE quality IS NOT NULL GROUP BY file_id, quality),
graded AS (SELECT * FROM predictions JOIN own USING (file_id, quality))
SELECT model_id, file_id, count(*) AS n_rows,
       count(*) FILTER (own_index IS DISTINCT FROM list_position(class_values, quality) - 1)
           AS n_shifted,
       refit.f1 AS refit_f1, truth.f1 AS true_f1
FROM graded
JOIN {weighted_f1("graded", "model_id, file_id", "own_index", "predicted_index")} AS refit
    USING (model_id, file_id)
JOIN {weighted_f1("graded", "model_id, file_id")} AS truth USING (model_id, file_id)
GROUP BY ALL"""
