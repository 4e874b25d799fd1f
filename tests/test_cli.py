"""End-to-end CLI tests covering argument parsing, console output and written files."""

import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

import panelgrade
from panelgrade.cli import build_parser, main
from panelgrade.sources.outputs import OutputTable
from panelgrade.sources.per_file import PerFileOutput
from tests.helpers import (
    make_learnable_samples,
    collect_sorted_rows,
    write_delimited,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""

    def run_command(command):
        assert main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == 0
        return capsys.readouterr().out

    return run_command


def reported_f1(output, set_name):
    return float(re.fullmatch(rf"{set_name} F1 score = (\d\.\d{{4}})\n", output)[1])


def test_user_error_prints_message_and_exits_nonzero(spark, tmp_path, capsys):
    test_file = write_delimited(tmp_path / "test.csv", make_learnable_samples(1))
    assert main(["evaluate", test_file, f"{tmp_path}/absent"]) == 1
    assert "absent holds no whole model" in capsys.readouterr().err


def test_only_production_model_has_default_paths():
    assert build_parser().parse_args(["train-boosted"]).output
    for command in ("train-logistic", "train-forest", "tune-boosted"):
        with pytest.raises(SystemExit):
            build_parser().parse_args([command])


def test_watch_matches_batch_load(spark, run, tmp_path):
    for seed, name in enumerate(["a.csv", "hill cellar/b 1.csv"]):
        write_delimited(tmp_path / "landing" / name, make_learnable_samples(5, seed))
        run("watch --input ~/landing --output ~/watched --role train")
    (tmp_path / "landing/empty.csv").touch()
    run("watch --input ~/landing --output ~/watched --role train")
    run("load --input ~/landing --output ~/loaded --role train")
    streamed_rows = collect_sorted_rows(
        OutputTable.open(spark, f"{tmp_path}/watched/records").read()
    )
    assert len(streamed_rows) == 10
    assert "n_graded" in run("read ~/watched/counts")
    assert streamed_rows == collect_sorted_rows(
        PerFileOutput.open(spark, f"{tmp_path}/loaded").rows()
    )


def test_compare_ranks_models_on_prepared_sets(run, tiny_dir):
    run(f"prepare --data {tiny_dir} --output ~/prepared")
    ranking = re.findall(
        r"(\d)\. (\w+) F1", run("compare --prepared ~/prepared --output ~/ranks")
    )
    assert [rank for rank, _ in ranking] == ["1", "2", "3"]
    assert {kind for _, kind in ranking} == {"logistic", "forest", "boosted"}


def test_refit_reports_best_hyperparameters(run, learnable_dir):
    output = run(f"refit-winner --data {learnable_dir} --output ~/model")
    assert output.endswith("with {'max_depth': 5, 'max_iter': 20, 'step_size': 0.2}\n")


def test_named_query_prints_or_writes_result(spark, run, tiny_dir, tmp_path):
    assert "label_index" in run(f"query label_index_fit --data {tiny_dir}")
    run(f"query label_index_fit --data {tiny_dir} --output ~/index")
    assert (
        spark.read.parquet(f"{tmp_path}/index").filter("label_index = 0").count() == 1
    )
