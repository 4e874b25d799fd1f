"""Test helpers for writing tables and comparing results, plus pure-Python metrics and models."""

import math
import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from panelgrade.models.classifiers import LogisticModel
from panelgrade.schema import FEATURE_HEADERS, FEATURES, SAMPLE_FIELDS
from panelgrade.sources.documents import JsonDocument
from panelgrade.sources.inputs import create_small_df

_SAMPLE_FIELDS = [*((name, pa.float64()) for name in FEATURES), ("quality", pa.int32())]
_PARAMS = pa.struct(
    {
        "max_iter": "int32",
        "max_depth": "int32",
        "step_size": "double",
        "num_trees": "int32",
    }
)
_TIME = pa.timestamp("us")
_DOUBLES = pa.list_(pa.float64())
_INTS = pa.list_(pa.int32())

ARROW_SCHEMAS = {
    "csv_files": dict(
        file_id="int64",
        file_path="string",
        file_role="string",
        sep="string",
        header_line="string",
    ),
    "csv_lines": dict(file_id="int64", line_no="int64", line_text="string"),
    "train_samples": dict([("sample_id", "int64"), *_SAMPLE_FIELDS]),
    "validation_samples": dict([("sample_id", "int64"), *_SAMPLE_FIELDS]),
    "incoming_samples": dict(
        sample_id="int64",
        revision="int32",
        lab_id="int64",
        measured_at=_TIME,
        received_at=_TIME,
    )
    | dict(_SAMPLE_FIELDS),
    "saved_models": dict(
        model_id="int64",
        model_dir="string",
        model_kind="string",
        saved_at=_TIME,
        class_values=_INTS,
        feature_names=pa.list_(pa.string()),
        params=_PARAMS,
    ),
    "linear_weights": dict(
        model_id="int64", class_index="int32", intercept="double", coefficients=_DOUBLES
    ),
    "tree_nodes": dict(
        model_id="int64",
        class_index="int32",
        tree_no="int32",
        node_no="int32",
        tree_weight="double",
        feature_index="int32",
        threshold="double",
        left_node="int32",
        right_node="int32",
        leaf_values=_DOUBLES,
    ),
    "scoring_runs": dict(
        run_id="int64",
        holdout_id="int64",
        model_kind="string",
        started_at=_TIME,
        class_values=_INTS,
        params=_PARAMS,
        remark="string",
    ),
    "scored_rows": dict(
        run_id="int64",
        row_no="int64",
        label_index="int32",
        predicted_index="int32",
        class_scores=_DOUBLES,
        scored_at=_TIME,
    ),
    "search_trials": dict(
        search_id="int64",
        max_depth="int32",
        max_iter="int32",
        step_size="double",
        fold_no="int32",
        attempt="int32",
        f1="double",
        finished_at=_TIME,
        error_text="string",
    ),
    "orders": dict(o_orderkey="int64", o_orderpriority="string"),
}

HEADERS = [*FEATURE_HEADERS.values(), "quality"]


def write_table(folder, name, rows, part=None):
    """Write a table as one Parquet file, or add a part file to its folder if ``part`` is set."""
    schema = pa.schema(ARROW_SCHEMAS[name])
    path = Path(folder) / f"{name}.parquet"
    if part is not None:
        path /= f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a hidden file and rename it, so a running stream never sees a partial file.
    temp_path = path.with_name(f".{path.name}")
    # Disable statistics, because DuckDB would rely on min/max ranges that exclude NaN.
    pq.write_table(
        pa.Table.from_pylist(records, schema), temp_path, write_statistics=False
    )
    temp_path.rename(path)


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def _sorted_rows(table):
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def sort_key(row):
        return [(row[i] is None, 0 if row[i] is None else row[i]) for i in column_order]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df, query, data_dir, may_be_empty=False):
    """Assert that the DataFrame matches the query's schema and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    assert may_be_empty or actual.num_rows > 0
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df):
    """Collect the rows as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def reference_weighted_f1(pairs):
    """Compute the weighted F1 of (actual, predicted) pairs."""
    pairs = list(pairs)
    actual = Counter(label for label, _ in pairs)
    predicted = Counter(prediction for _, prediction in pairs)
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    terms = (
        n * 2 * true_positives[label] / (n + predicted[label])
        for label, n in actual.items()
    )
    return sum(terms) / len(pairs)


def f1_gain_over_baseline(pairs):
    """Return the weighted F1 improvement over the best constant-prediction baseline."""
    pairs = list(pairs)
    labels = [label for label, _ in pairs]
    baseline_scores = (
        reference_weighted_f1((label, prediction) for label in labels)
        for prediction in set(labels)
    )
    return reference_weighted_f1(pairs) - max(baseline_scores)


def write_delimited(path, samples, sep=";", headers=HEADERS):
    """Write rows of eleven features and a grade as a delimited file with the given columns."""
    indices = [HEADERS.index(header) for header in headers]
    lines = [sep.join(f'""""{header}""""' for header in headers)]
    lines += [
        sep.join("" if row[i] is None else str(row[i]) for i in indices)
        for row in samples
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def make_learnable_samples(n_rows, seed=0, noise=0.1):
    """Generate synthetic rows of eleven features and a noisy grade based on the last feature."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        values = [float(rng.randrange(6)) for _ in FEATURES]
        level = rng.randrange(6) if rng.random() < noise else int(values[-1])
        rows.append((*values, [5, 5, 5, 6, 6, 7][level]))
    return rows


def make_samples_df(spark, samples):
    """Create a typed samples DataFrame from rows of eleven features and a grade."""
    rows = [(sample_id, *sample) for sample_id, sample in enumerate(samples)]
    return create_small_df(spark, rows, f"sample_id bigint, {SAMPLE_FIELDS}")


def make_constant_model(quality):
    """Create a model that always predicts the given grade."""
    return LogisticModel([quality], list(FEATURES), {}, [0.0], [[0.0] * len(FEATURES)])


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(folder_name, after=0):
    """Allow ``after`` commits to the table or model in ``folder_name``, then crash on the next."""
    original_write, commits = JsonDocument.write, []

    def write_or_crash(document, content):
        if Path(document.path).parent.name == folder_name:
            if len(commits) >= after:
                raise SimulatedCrash(folder_name)
            commits.append(content)
        original_write(document, content)

    with mock.patch.object(JsonDocument, "write", write_or_crash):
        yield


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
