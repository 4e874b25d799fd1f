"""Schemas for lab samples, input tables and parsed files."""

# The measurements in feature order: table column -> name in the header of a delimited file.
FEATURE_HEADERS = {
    "fixed_acidity": "fixed acidity",
    "volatile_acidity": "volatile acidity",
    "citric_acid": "citric acid",
    "residual_sugar": "residual sugar",
    "chlorides": "chlorides",
    "free_sulfur_dioxide": "free sulfur dioxide",
    "total_sulfur_dioxide": "total sulfur dioxide",
    "density": "density",
    "ph": "pH",
    "sulphates": "sulphates",
    "alcohol": "alcohol",
}
FEATURES = tuple(FEATURE_HEADERS)

# Measurements are not unique, so rows are keyed by their source, never by their values.
SAMPLE_KEY = ("sample_id",)
LINE_KEY = ("file_id", "line_no")

SAMPLE_FIELDS = ", ".join(f"{name} double" for name in FEATURES) + ", quality int"
_PARAMS_TYPE = (
    "struct<max_iter: int, max_depth: int, step_size: double, num_trees: int>"
)

TABLE_SCHEMAS = {
    "csv_files": (
        "file_id bigint, file_path string, file_role string, sep string, header_line string"
    ),
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "incoming_samples": (
        "sample_id bigint, revision int, lab_id bigint, measured_at timestamp_ntz, "
        f"received_at timestamp_ntz, {SAMPLE_FIELDS}"
    ),
    "saved_models": (
        "model_id bigint, model_dir string, model_kind string, saved_at timestamp_ntz, "
        f"class_values array<int>, feature_names array<string>, params {_PARAMS_TYPE}"
    ),
    "linear_weights": (
        "model_id bigint, class_index int, intercept double, coefficients array<double>"
    ),
    "tree_nodes": (
        "model_id bigint, class_index int, tree_no int, node_no int, tree_weight double, "
        "feature_index int, threshold double, left_node int, right_node int, "
        "leaf_values array<double>"
    ),
    "scoring_runs": (
        "run_id bigint, holdout_id bigint, model_kind string, started_at timestamp_ntz, "
        f"class_values array<int>, params {_PARAMS_TYPE}, remark string"
    ),
    "scored_rows": (
        "run_id bigint, row_no bigint, label_index int, predicted_index int, "
        "class_scores array<double>, scored_at timestamp_ntz"
    ),
    "search_trials": (
        "search_id bigint, max_depth int, max_iter int, step_size double, fold_no int, "
        "attempt int, f1 double, finished_at timestamp_ntz, error_text string"
    ),
}

# Outputs of parsing delimited files: typed records, rejected lines, and a report per file.
RECORD_SCHEMA = f"file_id bigint, line_no bigint, file_role string, {SAMPLE_FIELDS}"
QUARANTINE_SCHEMA = "file_id bigint, line_no bigint, reason string, line_text string"
FILE_REPORT_SCHEMA = (
    "file_id bigint, file_path string, file_role string, status string, "
    "n_lines bigint, n_blank bigint, n_rejected bigint, n_usable bigint"
)
