"""DuckDB reference queries for the exact results of ``plans.runs``."""

from panelgrade.plans.shared_sql import OUTCOMES, weighted_f1

_RUN_F1 = weighted_f1("outcomes", "run_id", "label_index", "predicted_index")

CONFUSION_COUNTS = f"""
WITH {OUTCOMES}
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY run_id, label_index) AS label_share
FROM (SELECT run_id, label_index, predicted_index, count(*) AS n_rows FROM outcomes GROUP BY ALL)"""

CLASS_METRICS = f"""
WITH {OUTCOMES},
totals AS (
    SELECT run_id, class_index, count(*) FILTER (label_index = class_index) AS n_actual,
           count(*) FILTER (predicted_index = class_index) AS n_predicted,
           count(*) FILTER (label_index = predicted_index) AS n_hits
    FROM (SELECT *, unnest(list_distinct([label_index, predicted_index])) AS class_index
          FROM outcomes)
    GROUP BY ALL)
SELECT *, coalesce(n_hits / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_hits / nullif(n_actual, 0), 0) AS class_recall,
       2 * n_hits / (n_actual + n_predicted) AS class_f1
FROM totals"""

RUN_METRICS = f"""
SELECT run_id, CAST(coalesce(sum(n_actual), 0) AS BIGINT) AS n_rows,
       sum(n_hits) / sum(n_actual) AS accuracy,
       sum(n_actual * class_precision) / sum(n_actual) AS weighted_precision,
       sum(n_actual * class_f1) / sum(n_actual) AS f1
FROM scoring_runs LEFT JOIN ({CLASS_METRICS}) USING (run_id)
GROUP BY run_id"""

DECODED_GRADES = """
SELECT DISTINCT run_id, row_no,
       CASE WHEN label_index >= 0 THEN class_values[label_index + 1] END AS quality,
       CASE WHEN predicted_index >= 0 THEN class_values[predicted_index + 1] END
           AS predicted_quality,
       predicted_quality - quality AS grade_error
FROM scored_rows LEFT JOIN scoring_runs USING (run_id)"""

HOLDOUT_RANKS = f"""
WITH {OUTCOMES}
SELECT run_id, holdout_id, model_kind, n_rows, f1,
       CAST(rank() OVER (PARTITION BY holdout_id ORDER BY round(f1, 9) DESC) AS INTEGER) AS f1_rank,
       max(f1) FILTER (model_kind = 'logistic') OVER (PARTITION BY holdout_id) AS baseline_f1
FROM scoring_runs
JOIN (SELECT run_id, count(*) AS n_rows FROM outcomes GROUP BY ALL) USING (run_id)
JOIN {_RUN_F1} USING (run_id)"""

PAIRED_OUTCOMES = f"""
WITH {OUTCOMES},
judged AS (
    SELECT run_id, holdout_id, row_no, label_index = predicted_index AS hit
    FROM outcomes JOIN scoring_runs USING (run_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, holdout_id, count(*) AS n_shared,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM judged AS a JOIN judged AS b USING (holdout_id, row_no)
WHERE a.run_id < b.run_id GROUP BY ALL"""

LOG_LOSS = """
SELECT run_id, count(*) AS n_rows, avg(-ln(greatest(p, 1e-15))) AS log_loss,
       avg(p) AS mean_probability
FROM (SELECT DISTINCT run_id, row_no, class_scores[label_index + 1] AS p
      FROM scored_rows WHERE label_index >= 0)
JOIN scoring_runs USING (run_id)
WHERE p BETWEEN 0 AND 1 AND model_kind IN ('logistic', 'forest')
GROUP BY run_id"""

# Rank-sum (Mann-Whitney U) formulation: tied scores get their average rank.
CLASS_AUC = """
WITH scores AS (
    SELECT run_id, CAST(generate_subscripts(class_scores, 1) - 1 AS INTEGER) AS class_index,
           unnest(class_scores) AS score, label_index
    FROM (SELECT DISTINCT * FROM scored_rows WHERE label_index IS NOT NULL)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, class_index ORDER BY score)
        + (count(*) OVER (PARTITION BY run_id, class_index, score) - 1) / 2 AS mean_rank
    FROM scores WHERE isfinite(score))
SELECT run_id, class_index, count(*) FILTER (label_index = class_index) AS n_positive,
       count(*) FILTER (label_index <> class_index) AS n_negative,
       (sum(mean_rank) FILTER (label_index = class_index) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_id, class_index"""
