"""Tests for batch job outputs, crash recovery and idempotency."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit
from panelgrade.jobs.merge_predictions import merge_predictions
from panelgrade.jobs.run_metrics import record_run_metrics
from panelgrade.operators.sample_sets import SampleSets
from panelgrade.plans import saved_models, saved_models_sql
from panelgrade.sources.delimited import read_file_set
from panelgrade.sources.inputs import read_table
from panelgrade.sources.model_catalog import ModelCatalog
from tests import odd_tables
from tests.helpers import (
    HEADERS,
    SimulatedCrash,
    assert_matches_sql,
    make_constant_model,
    make_learnable_samples,
    get_physical_plan,
    collect_sorted_rows,
    make_samples_df,
    stop_at_commit,
    write_delimited,
    write_table,
)


@pytest.fixture
def sets(spark):
    return SampleSets(
        *(make_samples_df(spark, make_learnable_samples(200, seed)) for seed in (1, 2))
    )


@pytest.fixture(scope="module")
def dirty_delivery(spark, tmp_path_factory):
    """Load files containing one synthetic data quality issue of each kind."""
    input_dir = tmp_path_factory.mktemp("dirty")
    samples = make_learnable_samples(200)
    features = samples[0][:-1]
    invalid_rows = [
        ("n/a", *features[1:], 5),
        (None, *features[1:], 5),
        (*features, None),
    ]
    write_delimited(input_dir / "train/good.csv", [*invalid_rows, *samples])
    write_delimited(input_dir / "train/short.csv", samples[:1], headers=HEADERS[1:])
    write_delimited(
        input_dir / "validate/good.csv",
        [(*features, 9), (*features, 5.0), *samples[:9]],
    )
    train_df, validation_df = (
        read_file_set(spark, f"{input_dir}/{role}", role, ";")
        for role in ("train", "validate")
    )
    return train_df.union(validation_df)


def test_merge_resumes_after_crash_and_is_idempotent(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "incoming_samples")
    model = ModelCatalog(spark, odd_dir).newest("logistic")
    output_dir = f"{tmp_path}/current"
    with stop_at_commit("current", after=1), pytest.raises(SimulatedCrash):
        merge_predictions(feed_df, model, output_dir)
    intraday_cutoff = lit(str(odd_tables.START + timedelta(days=2, hours=6)))
    merge_predictions(
        feed_df.filter(col("received_at") < intraday_cutoff), model, output_dir
    )
    for _ in range(2):
        table = merge_predictions(feed_df, model, output_dir)
        assert_matches_sql(table.read(), saved_models_sql.CURRENT_PREDICTIONS, odd_dir)


def test_predicate_pushdown_skips_merged_days(spark, odd_dir, tmp_path, monkeypatch):
    feed_df = read_table(spark, odd_dir, "incoming_samples")
    plans = []
    initial_df = feed_df.filter("received_at < '2025-03-05'")
    table = merge_predictions(initial_df, make_constant_model(5), str(tmp_path))

    def capture_plan(table, column, df):
        plans.append(get_physical_plan(df))
        return {}

    monkeypatch.setattr(type(table), "stage_by", capture_plan)
    merge_predictions(feed_df, make_constant_model(5), str(tmp_path))
    assert "GreaterThanOrEqual(received_at,2025-03-05T00:00)" in plans[0]


def test_merge_accepts_late_arriving_rows_for_any_day(spark, tmp_path):
    arrivals = [
        (2025, 3, 1, 8),
        (2035, 1, 1),
        (2025, 3, 1, 17),
        (9999, 12, 31),
        (2025, 2, 1),
    ]
    for sample_id, arrival in enumerate(arrivals):
        row = (
            sample_id,
            1,
            None,
            None,
            datetime(*arrival),
            *make_learnable_samples(1)[0],
        )
        write_table(tmp_path, "incoming_samples", [row], part=sample_id)
        feed_df = read_table(spark, str(tmp_path), "incoming_samples")
        table = merge_predictions(
            feed_df, make_constant_model(sample_id), f"{tmp_path}/current"
        )
    merged_rows = collect_sorted_rows(
        table.read().select("sample_id", "predicted_quality")
    )
    assert [sample_id for sample_id, _ in merged_rows] == [0, 1, 2, 3, 4]
    assert merged_rows[1:] == [(n, n) for n in range(1, 5)]


def test_reevaluating_run_upserts_its_metrics(spark, odd_dir, tmp_path):
    scored_df, runs_df = (
        read_table(spark, odd_dir, name) for name in ("scored_rows", "scoring_runs")
    )
    record_run_metrics(
        scored_df.filter("run_id <> -2 OR row_no < 0"), runs_df, f"{tmp_path}/twice"
    )
    upserted_df = record_run_metrics(
        scored_df, runs_df.filter("run_id = -2"), f"{tmp_path}/twice"
    ).read()
    expected_df = record_run_metrics(scored_df, runs_df, f"{tmp_path}/once").read()
    exact_cols = ("run_id", "n_rows", "reported_f1")
    assert collect_sorted_rows(upserted_df.select(*exact_cols)) == collect_sorted_rows(
        expected_df.select(*exact_cols)
    )
    assert upserted_df.filter("abs(f1 - reported_f1) > 0.000051").count() == 0


def test_queries_return_no_rows_when_required_model_is_missing(spark, tmp_path):
    for name, rows in odd_tables.build().items():
        filtered_rows = [
            row for row in rows if name != "saved_models" or "boosted" in row
        ]
        write_table(tmp_path, name, filtered_rows)
    assert saved_models.predict_to_folder_job(spark, str(tmp_path)).count() == 0
    for query, statement in [
        (saved_models.model_swap_changes, saved_models_sql.MODEL_SWAP_CHANGES),
        (saved_models.score_saved_logistic, saved_models_sql.LOGISTIC_PROBABILITIES),
        (saved_models.score_saved_forest, saved_models_sql.FOREST_PROBABILITIES),
        (saved_models.label_refit_audit, saved_models_sql.REFIT_AUDIT),
    ]:
        result_df = query(spark, str(tmp_path))
        assert result_df.count() == 0
        assert_matches_sql(result_df, statement, str(tmp_path), may_be_empty=True)

    write_table(tmp_path, "saved_models", [])
    for query in (
        saved_models.boosted_f1_by_round,
        saved_models.saved_model_leaderboard,
    ):
        assert query(spark, str(tmp_path)).select("model_id", "f1").count() == 0
