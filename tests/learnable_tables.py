"""Small input tables with learnable grades. All rows and data quality issues are synthetic."""

import random
from bisect import bisect

from panelgrade.schema import FEATURES
from tests import odd_tables
from tests.helpers import HEADERS
from tests.odd_tables import INF, NAN, START


def build_tables():
    """Build the edge-case tables, replacing samples and searches with data suited to training."""
    rng = random.Random(11)
    return odd_tables.build() | {
        **_make_delimited_files(rng),
        "train_samples": _add_sample_ids(_samples(rng, 1200, rare_grade=10)),
        "validation_samples": _add_sample_ids(_samples(rng, 400, rare_grade=99)),
        "incoming_samples": _make_feed(rng),
        "search_trials": _make_trials(),
    }


def _samples(rng, n_rows, rare_grade):
    """Generate rows whose grade depends on three features.

    Also adds duplicates and rows with conflicting grades, null grades or invalid feature values.
    """
    rows = []
    for _ in range(n_rows):
        values = [rng.randrange(100) / 10 for _ in FEATURES]
        latent_score = values[-1] + (values[1] - values[4]) / 2 + rng.gauss(0, 1)
        rows.append((*values, [-1, 5, 6, 7][bisect([1, 5, 8], latent_score)]))
    rows += rows[:50]
    rows += [
        (*rows[i][:-1], grade) for i, grade in enumerate([rare_grade, 5, 6, None, None])
    ]
    rows += [
        (value, *rows[0][1:-1], grade)
        for value in (None, NAN, INF, -INF)
        for grade in (5, 8)
    ]
    return rng.sample(rows, len(rows))


def _add_sample_ids(samples):
    return [(3 * i - 30, *sample) for i, sample in enumerate(samples)]


def _make_delimited_files(rng):
    file_specs = [
        ("train", ";", HEADERS, 1200, 10),
        ("train", ",", HEADERS[::-1], 400, 3),
        ("train", ";", HEADERS[1:], 60, 2),
        ("validate", ";", HEADERS[::-1], 300, 3),
        ("validate", ",", HEADERS, 300, 3),
        ("test", ",", HEADERS, 300, 99),
        ("test", ";", HEADERS[:-1], 60, None),
    ]
    files = []
    lines = [(99, 2, "a line without a file")]
    for file_id, (role, sep, headers, n_rows, rare_grade) in enumerate(file_specs):
        header = sep.join(f'""{name}""' for name in headers)
        files.append((file_id, f"in/{file_id}.csv", role, sep, header))
        line_texts = ["", "# note", header]
        for sample in _samples(rng, n_rows, rare_grade):
            fields = (sample[HEADERS.index(name)] for name in headers)
            line_texts.append(
                sep.join("" if field is None else str(field) for field in fields)
            )
        lines += [
            (file_id, line_no, text) for line_no, text in enumerate(line_texts, 2)
        ]
    return {"csv_files": files, "csv_lines": lines}


def _make_feed(rng):
    """Generate two revisions per sample, each sent twice, with IDs overlapping the training set."""
    samples = enumerate(_samples(rng, 200, rare_grade=2))
    return [
        (i // 2, 2 - i % 2, None, None, START, *sample) for i, sample in samples
    ] * 2


def _make_trials():
    """Generate trials: two tied grid points, a better off-grid point and two unscored points."""
    scores = {
        (5, 20, 0.2): 0.7,
        (7, 20, 0.05): 0.7,
        (2, 10, 0.5): 0.9,
        (3, 20, 0.05): NAN,
        (3, 50, 0.05): None,
    }
    return [(1, *params, 0, 1, f1, START, None) for params, f1 in scores.items()] * 2
