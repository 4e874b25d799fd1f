"""Check queries on small datasets against hand-computed results, independent of the library's SQL."""

from datetime import date, datetime
from math import log, nan

import pytest

from panelgrade.plans import files, runs, saved_models, searches, streams
from panelgrade.schema import FEATURES
from tests.helpers import HEADERS, collect_sorted_rows, write_table
from tests.odd_tables import NO_PARAMS

MON = datetime(2025, 3, 3, 9)
TUE = datetime(2025, 3, 4, 9)

RUNS = [
    (1, 10, "logistic", MON, [5, 6], None, None),
    (2, 10, "boosted", MON, [6, 5], None, None),
    (3, 10, "forest", MON, [5, 6], None, None),
    (4, 11, "forest", MON, [5, 6], None, "logged nothing"),
]

# Run 1 has a duplicate, an unlabeled row, an unseen class and a tied score. Runs 2 and 3 tie.
SCORED = [
    (1, 2, 1, 1, [0.25, 0.75], TUE),
    (1, 3, 2, 0, [0.5, 0.5], TUE),
    (1, 0, 0, 0, [0.5, 0.5], MON),
    (1, 0, 0, 0, [0.5, 0.5], MON),
    (1, 1, 0, 1, [0.0, 1.0], MON),
    (1, 4, None, 0, [0.9, 0.1], MON),
    (2, 0, 1, 1, [-1.0, 2.0], MON),
    (2, 1, 1, 0, [3.0, 2.0], MON),
    (3, 1, 0, 0, None, MON),
    (3, 0, 0, 1, None, MON),
]

# In search 1, two grid points tie at 0.5 and a third is incomplete. Search 2 has only failed trials.
TRIALS = [
    (1, 5, 20, 0.1, 0, 1, 0.25),
    (1, 5, 20, 0.1, 0, 1, 0.25),
    (1, 5, 20, 0.1, 1, 2, 0.75),
    (1, 5, 20, 0.1, 1, 1, 0.0),
    (1, 5, 20, 0.1, 2, 1, 0.5),
    (1, 5, 20, 0.1, 2, 2, None),
    *((1, 4, 20, 0.1, fold_no, 1, 0.5) for fold_no in range(3)),
    (1, 7, 20, 0.1, 0, 1, 1.0),
    (2, 3, 20, 0.05, 0, 1, nan),
    (2, 3, 20, 0.05, 0, 3, None),
]

# Synthetic CSV files with intentional data quality issues.
FILES = [
    (
        1,
        "a.csv",
        "train",
        ";",
        "\ufeff" + ";".join(f'""{name}""' for name in HEADERS) + "\r",
    ),
    (2, "b.csv", "validate", ";", ";".join(HEADERS)),
    (3, "c.csv", "test", ",", " label ,note,count"),
    (4, "d.csv", "test", ",", ";".join(HEADERS)),
    (5, "e.csv", "train", ";", None),
]
ONES = "1;" * 11
LINES = {
    1: [
        ONES + "5",
        ONES + "5",
        ONES + '"5.0"\r',
        ONES + "5.5",
        ONES,
        "NaN" + ONES[1:] + "6",
        " ",
    ],
    2: [ONES + "5", ONES + "6", "1;5"],
    3: ['1,"a,b",3000000000', "2,,7", "too,short"],
}

# The model predicts 6 if alcohol > 10, else 5. An out-of-order revision moves sample 1 to another
# day; sample 2 is duplicated; revisions set sample 3's label and one of sample 4's features to null.
FEED = [
    (1, 2, TUE, 12.0, 6),
    (1, 1, MON, 9.0, 3),
    (2, 1, TUE, 10.0, 6),
    (2, 1, TUE, 10.0, 6),
    (3, 1, MON, 9.0, 5),
    (3, 2, MON, 9.0, None),
    (4, 1, MON, 9.0, 5),
    (4, 2, MON, None, 3),
    (5, 1, None, 11.0, 10),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    other_features = [1.0] * 10
    rows_by_table = {
        "scoring_runs": RUNS,
        "scored_rows": SCORED,
        "search_trials": [(*trial, MON, None) for trial in TRIALS],
        "csv_files": FILES,
        "csv_lines": [
            (file_id, *line)
            for file_id, lines in LINES.items()
            for line in enumerate(lines, 2)
        ],
        "incoming_samples": [
            (n, rev, 1, ts, TUE, *other_features, *rest) for n, rev, ts, *rest in FEED
        ],
        "saved_models": [(9, "m/9", "logistic", MON, [5, 6], FEATURES, NO_PARAMS)],
        "linear_weights": [(9, 0, 10.0, [0.0] * 11), (9, 1, 0.0, [0.0] * 10 + [1.0])],
        "tree_nodes": [],
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in rows_by_table.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


# Query -> (filter condition, expected rows after filtering).
EXPECTED = {
    runs.run_weighted_f1: (
        "true",
        [
            (1, 4, 0.5, 3 / 8, 5 / 12),
            (2, 2, 0.5, 1.0, 2 / 3),
            (3, 2, 0.5, 1.0, 2 / 3),
            (4, 0, None, None, None),
        ],
    ),
    runs.run_class_metrics: (
        "run_id < 3",
        [
            (1, 0, 2, 2, 1, 0.5, 0.5, 0.5),
            (1, 1, 1, 2, 1, 0.5, 1.0, 2 / 3),
            (1, 2, 1, 0, 0, 0.0, 0.0, 0.0),
            (2, 0, 0, 1, 0, 0.0, 0.0, 0.0),
            (2, 1, 2, 1, 1, 1.0, 0.5, 2 / 3),
        ],
    ),
    runs.run_confusion_counts: (
        "run_id = 1",
        [(1, 0, 0, 1, 0.5), (1, 0, 1, 1, 0.5), (1, 1, 1, 1, 1.0), (1, 2, 0, 1, 1.0)],
    ),
    runs.run_log_loss: ("true", [(1, 3, -log(0.5 * 1e-15 * 0.75) / 3, 1.25 / 3)]),
    runs.run_class_auc: (
        "true",
        [
            (1, 0, 2, 2, 1.5 / 4),
            (1, 1, 1, 3, 2 / 3),
            (2, 0, 0, 2, None),
            (2, 1, 2, 0, None),
        ],
    ),
    runs.run_paired_comparison: (
        "true",
        [
            (1, 2, 10, 2, 1, 0, 0, 1),
            (1, 3, 10, 2, 0, 1, 1, 0),
            (2, 3, 10, 2, 0, 1, 1, 0),
        ],
    ),
    runs.holdout_leaderboard: (
        "true",
        [
            (1, 10, "logistic", 4, 5 / 12, 3, 5 / 12),
            (2, 10, "boosted", 2, 2 / 3, 1, 5 / 12),
            (3, 10, "forest", 2, 2 / 3, 1, 5 / 12),
        ],
    ),
    runs.run_predictions_to_classes: (
        "run_id < 3 AND row_no IN (1, 3)",
        [(1, 1, 5, 6, 1), (1, 3, None, 5, None), (2, 1, 5, 6, 1)],
    ),
    searches.search_grid_results: (
        "true",
        [
            (1, 4, 20, 0.1, 3, 0.5, 0.0, True),
            (1, 5, 20, 0.1, 3, 0.5, (1 / 24) ** 0.5, True),
            (1, 7, 20, 0.1, 1, 1.0, 0.0, False),
        ],
    ),
    searches.search_pick_best: ("true", [(1, 4, 20, 0.1, 0.5, 2, 2)]),
    searches.search_pending_fits: (
        "search_id = 1 AND grid_no IN (10, 19) OR search_id = 2 AND next_attempt > 1",
        [
            (1, 19, 1, 7, 20, 0.1, 1),
            (1, 19, 2, 7, 20, 0.1, 1),
            (2, 0, 0, 3, 20, 0.05, 4),
        ],
    ),
    searches.search_parameter_effects: (
        "parameter_name = 'max_iter' OR parameter_value = 5",
        [("max_depth", 5.0, 3, 1, 0.5, 0.25), ("max_iter", 20.0, 7, 1, 4 / 7, 1.5 / 7)],
    ),
    files.csv_header_names: (
        "file_id = 3 OR file_id = 1 AND column_no IN (0, 11)",
        [
            (1, 0, "fixed acidity", 0),
            (1, 11, "quality", None),
            (3, 0, "label", None),
            (3, 1, "note", 0),
            (3, 2, "count", 1),
        ],
    ),
    files.csv_infer_types: (
        "file_id = 3 OR file_id = 1 AND column_no IN (0, 1, 11)",
        [
            (1, 0, "fixed acidity", 6, "double"),
            (1, 1, "volatile acidity", 6, "int"),
            (1, 11, "quality", 5, "double"),
            (3, 0, "label", 2, "int"),
            (3, 1, "note", 1, "string"),
            (3, 2, "count", 2, "bigint"),
        ],
    ),
    files.csv_schema_check: (
        "true",
        [
            (1, "train", 12, 6, "ok"),
            (2, "validate", 12, 3, "ok"),
            (3, "test", 3, 3, "missing_feature"),
            (4, "test", 1, 0, "wrong_separator"),
            (5, "train", 0, 0, "empty"),
        ],
    ),
    files.csv_quarantine_lines: (
        "file_id < 3 OR line_no = 3",
        [
            (1, 5, "malformed", LINES[1][3]),
            (1, 6, "missing_quality", LINES[1][4]),
            (1, 7, "missing_feature", LINES[1][5]),
            (2, 3, "unseen_class", LINES[2][1]),
            (2, 4, "malformed", "1;5"),
            (3, 3, "bad_file", "2,,7"),
        ],
    ),
    streams.stream_csv_ingest: (
        "true",
        [(1, 7, 1, 1, 1, 1, 3), (2, 3, 0, 1, 0, 0, 2), (3, 3, 0, 3, 0, 0, 0)],
    ),
    streams.stream_run_f1: (
        "run_id = 1",
        [(1, date(2025, 3, 3), 2, 2, 2 / 3), (1, date(2025, 3, 4), 2, 4, 5 / 12)],
    ),
    streams.stream_search_progress: (
        "true",
        [(1, 9, 1, 7, 2, 0.5), (2, 2, 2, 0, 0, None)],
    ),
    streams.stream_daily_f1: (
        "true",
        [(date(2025, 3, 3), 1, 0, None), (date(2025, 3, 4), 2, 2, 2 / 3)],
    ),
    streams.stream_label_index: (
        "true",
        [(3, 1, 2, None), (6, 2, 0, 1), (10, 1, 1, None)],
    ),
    streams.stream_score_samples: (
        "sample_id IN (1, 2, 4)",
        [(1, 1, 9, 3, 5), (1, 2, 9, 6, 6), (2, 1, 9, 6, 5), (4, 1, 9, 5, 5)],
    ),
    saved_models.predictions_upsert: (
        "sample_id < 5",
        [(1, 2, 1, 6, 6), (2, 1, 1, 6, 5), (3, 2, 1, None, 5), (4, 2, 1, 3, None)],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, tables, query):
    condition, expected = EXPECTED[query]
    assert collect_sorted_rows(query(spark, tables).filter(condition)) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
