"""Tests for training on columns outside the declared schema, from arbitrary tables or files."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from panelgrade.cli import main
from panelgrade.errors import InputError
from panelgrade.jobs.any_table import score_table, train_on_tables
from panelgrade.models.trainers import LogisticTrainer
from panelgrade.sources.inputs import read_table, create_small_df
from tests.helpers import collect_sorted_rows, run_sql, write_table

EDGE_CASE_FEATURE_NAMES = ["a.b", "la`bel", "features"]


@pytest.fixture(scope="module")
def table(spark):
    """Build a DataFrame whose first feature determines the label.

    Labels differ only in case, whitespace or Unicode normalization form.
    """
    rng = random.Random(0)
    classes = ["", "red", "Red", "red ", "é", "e\u0301"]
    rows = [
        (float(class_index), rng.randrange(9), rng.random(), label)
        for class_index, label in enumerate(classes)
        for _ in range(60 - 5 * class_index)
    ]
    rows += [(None, 1, 0.5, "red"), (math.inf, 1, 0.5, "red"), (1.0, 1, 0.5, None)]
    return create_small_df(
        spark, rows, "`a.b` double, `la``bel` int, features float, label string"
    )


@pytest.mark.parametrize(
    "features, class_column, message",
    [
        (["absent"], "label", "lacks the feature column absent"),
        (["label"], "features", "label is string, but must be a number"),
        (["features"], "absent", "absent must be a column"),
    ],
)
def test_rejects_invalid_columns(table, tmp_path, features, class_column, message):
    with pytest.raises(InputError, match=message):
        train_on_tables(
            table, table, features, class_column, LogisticTrainer(), str(tmp_path)
        )


def parse_numeric_cells(line, sep):
    """Split a line on unquoted separators and parse each cell as a finite float or None."""
    cells, in_quotes = [""], False
    for character in line.removesuffix("\r"):
        in_quotes ^= character == '"'
        if character == sep and not in_quotes:
            cells.append("")
        else:
            cells[-1] += character
    number_pattern = (
        r' *("?)([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\1 *'
    )
    values = (
        float(m[2]) if (m := re.fullmatch(number_pattern, cell)) else math.nan
        for cell in cells
    )
    return [value if math.isfinite(value) else None for value in values]


def expected_rows_without_predictions(data_dir):
    """Yield the expected query rows, excluding the predictions."""
    files, records = {}, defaultdict(dict)
    for file in run_sql(
        "FROM csv_files WHERE header_line IS NOT NULL", data_dir
    ).to_pylist():
        header = re.sub('["\r\ufeff]', "", file["header_line"])
        names = [name.strip(" ") for name in header.split(file["sep"])]
        if len(set(names)) == len(names):
            files[file["file_id"]] = file | {"names": names}
    for file_id, line_no, text in zip(
        *run_sql("FROM csv_lines", data_dir).to_pydict().values()
    ):
        if file := files.get(file_id):
            if len(values := parse_numeric_cells(text, file["sep"])) == len(
                file["names"]
            ):
                fields = zip(file["names"], values)
                records[file_id][line_no] = {
                    name: x for name, x in fields if x is not None
                }

    file_ids_by_features = defaultdict(list)
    for file_id, file in files.items():
        features = frozenset().union(*records[file_id].values()) - {"quality", "label"}
        if file["file_role"] == "train" and "quality" in file["names"] and features:
            file_ids_by_features[features].append(file_id)
    for features, file_ids in file_ids_by_features.items():
        complete_rows = [
            (
                file_id,
                line_no,
                int(grade) if grade % 1 == 0 and -(2**31) <= grade < 2**31 else None,
            )
            for file_id, lines in records.items()
            for line_no, record in lines.items()
            if features <= record.keys()
            for grade in [record.get("quality", 0.5)]
        ]
        n_rows = sum(
            file_id in file_ids and grade is not None
            for file_id, _, grade in complete_rows
        )
        for file_id, line_no, grade in complete_rows if n_rows else ():
            yield min(file_ids), file_id, line_no, len(features), n_rows, grade


def test_cli_trains_and_scores_custom_columns_from_paths(
    spark, table, tmp_path, capsys
):
    def run_command(command):
        assert main(command.replace("~", str(tmp_path)).split()) == 0
        return capsys.readouterr().out

    table.write.parquet(f"{tmp_path}/t")
    options = "--features a.b --class-column label --kind forest"
    assert "1.0000" in run_command(
        f"train-table --train ~/t --validate ~/t --output ~/m {options}"
    )
    assert "predicted_class" in run_command("score-table --input ~/t --model ~/m")
    assert (
        main(
            [
                "publish-model",
                "--data",
                f"{tmp_path}/catalog",
                "--model",
                f"{tmp_path}/m",
            ]
        )
        == 1
    )
    assert "trained on other columns" in capsys.readouterr().err

    (tmp_path / "train.csv").write_text("sugar;note;quality\n1;a;5\n9;b;6\nn/a;c;5\n")
    (tmp_path / "new.csv").write_text("lab,sugar\nx,8\n")
    output = run_command(
        "train-own-columns --train ~/train.csv --output ~/own --reports ~/reports"
    )
    assert (
        "fitted on 2 lines of sugar" in output
        and "train.csv F1 score = 1.0000" in output
    )
    column_usage_df = spark.read.parquet(f"{tmp_path}/reports/*/columns").select(
        "column_name", "use"
    )
    assert collect_sorted_rows(column_usage_df) == [
        ("note", "no_number"),
        ("quality", "class"),
        ("sugar", "feature"),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/reports/*/*/quarantine").first().line_text
        == "n/a;c;5"
    )
    (model_dir,) = (tmp_path / "own").iterdir()
    run_command(
        f"score-own-columns --input ~/new.csv --model {model_dir} --output ~/out --sep auto"
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().predicted_quality == 6
