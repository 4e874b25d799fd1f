"""DuckDB reference queries for ``plans.searches``."""

from panelgrade.plans.shared_sql import HAS_SCORE, GRID_POINTS

POINT_SCORES = f"WITH {GRID_POINTS} SELECT * FROM points"

BEST_POINTS = f"""
WITH {GRID_POINTS}
SELECT search_id, max_depth, max_iter, step_size, mean_f1,
       CAST(count(*) OVER (PARTITION BY search_id) AS INTEGER) AS n_complete,
       CAST(count(*) OVER (PARTITION BY search_id, round(mean_f1, 8)) AS INTEGER) AS n_tied
FROM points WHERE is_complete
QUALIFY row_number() OVER (
    PARTITION BY search_id ORDER BY round(mean_f1, 8) DESC, max_depth, max_iter, step_size) = 1"""

PENDING_FITS = f"""
WITH grid AS (
    SELECT *, CAST(row_number() OVER (ORDER BY max_depth, max_iter, step_size) - 1 AS INTEGER)
        AS grid_no
    FROM (SELECT unnest([3, 5, 7]) AS max_depth), (SELECT unnest([20, 50, 100]) AS max_iter),
         (SELECT unnest(CAST([0.05, 0.1, 0.2] AS DOUBLE[])) AS step_size)),
owed AS (
    SELECT *
    FROM (SELECT DISTINCT search_id FROM search_trials), grid,
         (SELECT unnest([0, 1, 2]) AS fold_no))
SELECT search_id, grid_no, fold_no, max_depth, max_iter, step_size,
       coalesce(max(attempt) + 1, 1) AS next_attempt
FROM owed LEFT JOIN search_trials USING (search_id, max_depth, max_iter, step_size, fold_no)
GROUP BY ALL HAVING count(*) FILTER {HAS_SCORE} = 0"""

PARAMETER_EFFECTS = f"""
WITH {GRID_POINTS},
gaps AS (SELECT *, max(f1) OVER (PARTITION BY search_id, fold_no) - f1 AS gap FROM fits)
SELECT parameter_name, parameter_value, count(*) AS n_fits,
       count(DISTINCT search_id) AS n_searches, avg(f1) AS mean_f1, avg(gap) AS mean_gap
FROM (SELECT *, unnest(['max_depth', 'max_iter', 'step_size']) AS parameter_name,
             unnest([max_depth, max_iter, step_size]) AS parameter_value
      FROM gaps)
GROUP BY ALL"""
