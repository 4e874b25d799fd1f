"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They favor simplicity over scalability, giving the tests an independent reference implementation
to compare the Spark code against.
"""

from panelgrade.schema import FEATURE_HEADERS, FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_HEADER_LIST = str(list(FEATURE_HEADERS.values()))
COMPLETE = (
    "coalesce(" + " AND ".join(f"isfinite({name})" for name in FEATURES) + ", false)"
)
USABLE = f"quality IS NOT NULL AND {COMPLETE}"
CLASS_ORDER = "count(*) DESC, CAST(quality AS VARCHAR)"

# Check for NaN explicitly: DuckDB optimizes away the range filter when the Parquet min/max
# statistics, which ignore NaN, fall within the range.
HAS_SCORE = "(f1 BETWEEN 0 AND 1 AND NOT isnan(f1))"

IS_NUMBER = r"""(
    regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false))"""

# Defines the `files` CTE, with cleaned header names and an is_standard flag.
FILES = rf"""
named_files AS (
    SELECT *, [trim(regexp_replace(piece, '["\r\x{{FEFF}}]', '', 'g'), ' ')
               FOR piece IN string_split(header_line, sep)] AS names
    FROM csv_files),
files AS (
    SELECT *, coalesce(list_sort(names) IN (
        list_sort({FEATURE_HEADER_LIST}), list_sort({FEATURE_HEADER_LIST} || ['quality'])
    ), false) AS is_standard
    FROM named_files)"""

# Extends FILES with the `lines` CTE, which adds the is_blank and cells columns.
LINES = rf"""{FILES},
lines AS MATERIALIZED (
    SELECT *, regexp_replace(line_text, '\r$', '') AS text, trim(text, ' ') = '' AS is_blank,
        [regexp_replace(trim(piece[2:], ' '), '^"(.*)"$', '\1', 's')
         FOR piece IN regexp_extract_all(sep || text, sep || '(?:"[^"]*"?|[^"' || sep || '])*')
        ] AS cells
    FROM csv_lines LEFT JOIN files USING (file_id))"""

_FEATURE_CASTS = ", ".join(
    f"TRY_CAST(nullif(cells[list_position(names, '{header}')], 'NaN') AS DOUBLE) AS {name}"
    for name, header in {**FEATURE_HEADERS, "grade": "quality"}.items()
)

# Extends LINES with the `records` CTE: well-formed lines parsed into typed columns.
RECORDS = f"""{LINES},
numeric_lines AS MATERIALIZED (
    SELECT file_id, line_no, file_role, sep, {_FEATURE_CASTS}
    FROM lines
    WHERE is_standard AND len(cells) = len(names)
      AND list_bool_and([cell IN ('', 'NaN') OR {IS_NUMBER} FOR cell IN cells])),
records AS (
    SELECT * EXCLUDE (grade), TRY_CAST(grade AS INTEGER) AS quality
    FROM numeric_lines
    WHERE grade IS NULL OR (grade = floor(grade) AND grade BETWEEN -2147483648 AND 2147483647))"""

CURRENT_SAMPLES = """
current_samples AS (
    SELECT * FROM incoming_samples
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY revision DESC) = 1)"""

_FEATURE_MAP = "MAP {" + ", ".join(f"'{name}': {name}" for name in FEATURES) + "}"

# Defines the `class_scores` and `predictions` CTEs.
# Requires `samples` (complete rows only) and `models`.
PREDICTIONS = f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM samples),
inputs AS MATERIALIZED (
    SELECT model_id, row_id, [({_FEATURE_MAP})[name] FOR name IN feature_names] AS x
    FROM numbered, models),
walk AS (
    SELECT model_id, row_id, class_index, tree_no, node_no
    FROM inputs JOIN tree_nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT model_id, row_id, class_index, tree_no,
           CASE WHEN x[feature_index + 1] <= threshold THEN left_node ELSE right_node END
    FROM walk
    JOIN tree_nodes USING (model_id, class_index, tree_no, node_no)
    JOIN inputs USING (model_id, row_id)
    WHERE feature_index >= 0),
leaves AS MATERIALIZED (
    SELECT model_id, model_kind, row_id, class_index, tree_weight, leaf_values
    FROM walk
    JOIN tree_nodes USING (model_id, class_index, tree_no, node_no)
    JOIN models USING (model_id)
    WHERE feature_index < 0),
class_scores AS MATERIALIZED (
    SELECT model_id, row_id, class_index, intercept + list_dot_product(coefficients, x) AS score
    FROM inputs JOIN linear_weights USING (model_id)
    UNION ALL
    SELECT model_id, row_id, class_index, avg(share)
    FROM (SELECT model_id, row_id, generate_subscripts(leaf_values, 1) - 1 AS class_index,
                 unnest(leaf_values) / list_sum(leaf_values) AS share
          FROM leaves WHERE model_kind = 'forest')
    GROUP BY ALL
    UNION ALL
    SELECT model_id, row_id, class_index, sum(tree_weight * leaf_values[1])
    FROM leaves WHERE model_kind = 'boosted' GROUP BY ALL),
predictions AS MATERIALIZED (
    SELECT numbered.*, model_id, model_kind, class_values, predicted_index,
           class_values[predicted_index + 1] AS predicted_quality
    FROM (SELECT model_id, row_id,
                 first(class_index ORDER BY score DESC, class_index) AS predicted_index
          FROM class_scores GROUP BY ALL)
    JOIN numbered USING (row_id) JOIN models USING (model_id))"""

ALL_MODELS = "models AS (SELECT * FROM saved_models)"
LATEST_MODEL = """
models AS (SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"""
LATEST_LOGISTIC_MODEL = """
models AS (
    SELECT * FROM saved_models WHERE model_kind = 'logistic'
    ORDER BY saved_at DESC, model_id DESC LIMIT 1)"""

OUTCOMES = """
outcomes AS (
    SELECT DISTINCT run_id, row_no, label_index, predicted_index, scored_at
    FROM scored_rows WHERE label_index IS NOT NULL AND predicted_index IS NOT NULL)"""

# Defines the `fits` (latest valid F1 per fit) and `points` (summary per grid point) CTEs.
GRID_POINTS = f"""
fits AS (
    SELECT search_id, max_depth, max_iter, step_size, fold_no, arg_max(f1, attempt) AS f1
    FROM search_trials WHERE {HAS_SCORE} AND fold_no BETWEEN 0 AND 2 GROUP BY ALL),
points AS (
    SELECT search_id, max_depth, max_iter, step_size, CAST(count(*) AS INTEGER) AS n_folds,
           avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1, count(*) = 3 AS is_complete
    FROM fits GROUP BY ALL)"""


def weighted_f1(
    source: str,
    group_by: str,
    actual: str = "quality",
    predicted: str = "predicted_quality",
) -> str:
    """Build a subquery for weighted F1 per group, ignoring rows with a null label or prediction."""
    return f"""(
    SELECT {group_by}, sum(n_actual * 2 * n_hits / (n_actual + n_predicted)) / sum(n_actual) AS f1
    FROM (
        SELECT {group_by}, class, count(*) FILTER ({actual} = class) AS n_actual,
               count(*) FILTER ({predicted} = class) AS n_predicted,
               count(*) FILTER ({actual} = {predicted}) AS n_hits
        FROM (SELECT *, unnest(list_distinct([{actual}, {predicted}])) AS class
              FROM {source} WHERE {actual} IS NOT NULL AND {predicted} IS NOT NULL)
        GROUP BY ALL)
    GROUP BY ALL)"""
