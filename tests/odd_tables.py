"""Small input tables covering edge cases. All rows, including the corrupted ones, are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import count, product

from panelgrade.schema import FEATURES
from tests.helpers import HEADERS

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 1)
NO_PARAMS = dict.fromkeys(["max_iter", "max_depth", "step_size", "num_trees"])

# Low cardinality, so that features often equal split thresholds and scores often tie.
FEATURE_LEVELS = [0.0, 0.5, 1.0, 2.0]

EDGE_CASE_CELLS = [
    *[
        "",
        " ",
        "NaN",
        '"NaN"',
        '""',
        "nan",
        "Infinity",
        "n/a",
        "-",
        ".",
        "e5",
        "1e",
        "0x1F",
        "1d",
    ],
    *[
        "+.5",
        "5.",
        "-0",
        "007",
        "1E-2",
        " 2 ",
        ' "2" ',
        '" 2"',
        '""2""',
        '"2',
        '2"',
        '"',
        "1 2",
    ],
    *[
        '"1;2"',
        '"1,2"',
        "1,2",
        "1;2",
        "1e999",
        "-1e999",
        "9" * 400,
        "\uff17",
        "2\t",
        "2\r",
    ],
    *[
        "5.0",
        "5.5",
        "5e0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
    ],
]

EDGE_CASE_CLASSES = [
    "b",
    "B",
    "",
    " ",
    None,
    "\uffff",
    "\U0001f347",
    "\u00e9",
    "e\u0301",
]


def build():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        **_make_delimited_files(rng),
        **_make_sample_sets(rng),
        "incoming_samples": _make_feed(rng),
        **_models(rng),
        **_make_runs(rng),
        "search_trials": _make_trials(rng),
        "orders": list(enumerate(EDGE_CASE_CLASSES * 2)),
    }


def _make_delimited_files(rng):
    shuffled = rng.sample(HEADERS, len(HEADERS))
    layouts = [
        ("train", ";", '\ufeff"""' + '""";"""'.join(HEADERS) + '"""\r'),
        ("train", ",", " , ".join(shuffled)),
        ("validate", ";", ";".join(shuffled)),
        ("validate", ",", ",".join(HEADERS)),
        ("test", ";", ";".join(HEADERS)),
        ("test", ",", ",".join(HEADERS[:-1])),
        ("train", ";", ";".join(HEADERS[:-1])),
        ("test", ";", ",".join(HEADERS)),
        ("test", ";", ";".join(HEADERS).upper()),
        ("train", ";", ";".join([*HEADERS, "quality"])),
        ("validate", ";", ";".join(["label", *HEADERS, ""])),
        ("test", ";", ""),
        ("test", ";", None),
    ]
    files = [
        (file_id, f"in/{file_id}.csv", *layout)
        for file_id, layout in enumerate(layouts)
    ]
    lines = [(99, 2, "1;2"), (99, 3, " \r")]
    for file_id, _, role, sep, header in files:
        columns = (header or "").split(sep)
        grades = ["3", "10", "5"] + (["4"] if (role, sep) != ("train", ";") else [])

        def make_row():
            values = ["0", "0.5", "2"]
            return [
                rng.choice(grades if "quality" in column else values)
                for column in columns
            ]

        texts = [sep.join(make_row()) + rng.choice(["", "\r"]) for _ in range(30)]
        for edge_case_cell, column_index in product(EDGE_CASE_CELLS, [0, -1]):
            corrupted_row = make_row()
            corrupted_row[column_index] = edge_case_cell
            texts.append(sep.join(corrupted_row))
        texts += [
            "",
            "  ",
            "\r",
            "\r\r",
            "# note",
            header or "",
            sep * (len(columns) - 1),
        ]
        texts += [
            sep.join(make_row()[1:]),
            sep.join(make_row()) + sep,
            f"1{sep}" * 30_000,
            '""' * 30_000,
        ]
        lines += [(file_id, line_no, text) for line_no, text in enumerate(texts, 2)]

    files += [(50, "in/no lines.csv", "test", ";", ";".join(HEADERS))]
    files += [(51, "in/types.csv", "test", ";", "a;b;c;d;e;f;g")]
    lines += [
        (51, 2, '+2147483647;2147483648;9223372036854775808;NaN;;"x;y";1e999'),
        (51, 3, '"-0002147483648";-9223372036854775808;1;1;"";1;1\r'),
    ]
    return {"csv_files": files, "csv_lines": rng.sample(lines, len(lines))}


def _make_sample(rng, grades):
    values = [rng.choice(FEATURE_LEVELS) for _ in FEATURES]
    for _ in range(2):
        if rng.random() < 0.15:
            values[rng.randrange(len(values))] = rng.choice(
                [None, NAN, INF, -INF, -0.0, 1e6]
            )
    return (*values, rng.choice(grades))


def _make_sample_sets(rng):
    tied_grades = [3, 10, 5, -1, None] * 30
    train = [
        (i * 3, *_make_sample(rng, [grade])) for i, grade in enumerate(tied_grades)
    ]
    train.append((-5, *[None] * len(FEATURES), 8))
    validation = [
        (i * 2, *_make_sample(rng, [3, 10, 5, 5, 8, 99, None])) for i in range(150)
    ]
    return {"train_samples": train, "validation_samples": validation}


def _make_feed(rng):
    feed = []
    for sample_id in range(120):
        for revision in rng.sample([1, 2, 3, 9], rng.randint(1, 3)):
            received = START + timedelta(hours=12 * rng.randrange(10))
            measured = rng.choice(
                [None, received, received - timedelta(days=400, microseconds=1)]
            )
            lab_id = rng.choice([None, 1, 1, 2, sample_id + 10])
            row = (sample_id, revision, lab_id, measured, received)
            feed += [(*row, *_make_sample(rng, [3, 10, 5, 42, None]))] * rng.choice(
                [1, 1, 3]
            )
    # The only sample in its (day, grade) group; a later revision retracts it.
    feed.append(
        (500, 1, 3, START - timedelta(days=9), START, *[1.0] * len(FEATURES), 77)
    )
    shuffled = rng.sample(feed, len(feed))
    retraction = (
        500,
        2,
        3,
        None,
        START + timedelta(days=4),
        *[NAN] * len(FEATURES),
        None,
    )
    sentinel_date_rows = [
        (sample_id, 1, 3, measured, START, *[1.0] * len(FEATURES), 5)
        for sample_id, measured in enumerate([datetime.min, datetime.max], 501)
    ]
    return [*shuffled, retraction, *sentinel_date_rows]


def _models(rng):
    kinds = ["logistic", "forest", "boosted", "logistic", "logistic", "forest"]
    day_offsets = [1, 2, 2, 3, 3, 3.5]
    models, weights, nodes = [], [], []
    for model_id, kind, day_offset in zip([9, 8, 7, 3, 4, 1], kinds, day_offsets):
        classes = rng.sample([3, 10, 5, 4], rng.randint(2, 4))
        features = rng.sample(FEATURES, len(FEATURES))
        saved_at = START + timedelta(days=day_offset)
        models.append(
            (model_id, f"m/{model_id}", kind, saved_at, classes, features, NO_PARAMS)
        )
        if kind == "logistic":
            for class_index in range(len(classes)):
                coefficients = [rng.choice([-1.0, 0.0, 0.0, 1.0]) for _ in FEATURES]
                weights.append(
                    (model_id, class_index, rng.choice(FEATURE_LEVELS), coefficients)
                )
        elif kind == "forest":
            votes = [1.0, 1.0, 0.0, 2.0][: len(classes)]
            for tree_no in range(2):
                tree = _make_tree(
                    rng, 1.0, 7 * tree_no, lambda: rng.sample(votes, len(votes))
                )
                nodes += [(model_id, -1, tree_no, *node) for node in tree]
        else:
            for class_index, tree_no in product(range(len(classes)), range(3)):
                tree = _make_tree(
                    rng, 0.5**tree_no, 3, lambda: [rng.choice([-1.0, 0.0, 1.0])]
                )
                nodes += [(model_id, class_index, tree_no, *node) for node in tree]
    return {
        "saved_models": models,
        "linear_weights": weights[::-1],
        "tree_nodes": nodes,
    }


def _make_tree(rng, weight, depth, make_leaf_values):
    """Return the nodes of an unbalanced tree with non-contiguous node numbers."""
    node_numbers, nodes = count(0, 3), []

    def build_subtree(remaining_depth):
        node_no = next(node_numbers)
        if remaining_depth <= 0:
            nodes.append((node_no, weight, -1, 0.0, -1, -1, make_leaf_values()))
        else:
            right = build_subtree(remaining_depth - 1)
            left = build_subtree(remaining_depth - rng.randint(1, 3))
            split = (rng.randrange(len(FEATURES)), rng.choice(FEATURE_LEVELS[:-1]))
            nodes.append((node_no, weight, *split, left, right, []))
        return node_no

    build_subtree(depth)
    return nodes


def _make_runs(rng):
    """Generate 140 runs on one holdout set and a few on others, one empty and one orphaned."""
    runs, rows = [], []
    for run_id in range(-3, 150):
        holdout_id = 1 if 0 <= run_id < 140 else 2 + run_id % 3
        kind = rng.choice(
            ["forest", "boosted", "Logistic"] + ["logistic"] * (holdout_id < 4)
        )
        if run_id != 149:
            runs.append(
                (run_id, holdout_id, kind, START, rng.sample([3, 5, 10], 3), None, None)
            )
        row_numbers = {-3: [], -2: range(-70, 700)}.get(
            run_id, rng.sample(range(60, 70), 6)
        )
        for row_no in row_numbers:
            label, predicted = (
                rng.choice([0, 0, 0, 1, 1, 2, 3, -1, None]) for _ in range(2)
            )
            values = [
                0.0,
                -0.0,
                0.25,
                1.0,
                1.5,
                -2.0,
                NAN,
                INF,
                None,
                rng.random(),
                rng.random(),
            ]
            scores = rng.choice(
                [None, [], *[rng.choices(values, k=k) for k in (2, 3, 3, 3, 4)]]
            )
            scored_at = START + timedelta(hours=rng.randrange(96))
            rows += [
                (run_id, row_no, label, predicted, scores, scored_at)
            ] * rng.choice([1, 1, 2])
    return {"scoring_runs": runs, "scored_rows": rng.sample(rows, len(rows))}


def _make_trials(rng):
    grid = list(product([3, 5, 7], [20, 50, 100], [0.05, 0.1, 0.2]))
    trials = [
        (1, *params, fold_no, 1, 0.1, START, None)
        for params in grid
        for fold_no in range(3)
    ]
    trials += [(2, 4, 30, 0.3, 0, 1, None, START, "lost\nexecutor")]
    for search_id in range(3, 9):
        for params, fold_no in product(
            [*rng.sample(grid, 8), (2, 10, 0.5)], [-1, 0, 1, 2, 3]
        ):
            for attempt in rng.sample([1, 2, 5], rng.randint(1, 3)):
                f1 = rng.choice([0.0, 0.1, 0.2, 0.3, 0.3, 1.0, None, NAN, 1.5, -0.1])
                trial = (search_id, *params, fold_no, attempt, f1, START, None)
                trials += [trial] * rng.randint(1, 2)
    return rng.sample(trials, len(trials))
