"""Tests that large model catalogs and high-cardinality labels are processed without truncation."""

import random
from datetime import datetime

import pytest
from panelgrade.models import node_tables
from panelgrade.plans import preparation, saved_models, streams
from panelgrade.schema import FEATURES
from panelgrade.sources import model_catalog
from panelgrade.sources.model_catalog import CATALOG_TABLES, ModelCatalog
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    write_table,
)
from tests.test_against_sql import STATEMENTS


@pytest.mark.parametrize(
    "query",
    [
        saved_models.saved_model_leaderboard,
        saved_models.score_saved_forest,
        saved_models.model_save_reload,
        saved_models.model_swap_changes,
        saved_models.predict_f1_job,
        streams.stream_score_model_swap,
    ],
)
def test_catalog_exceeding_max_nodes_is_fully_scored(
    spark, odd_dir, monkeypatch, query
):
    node_counts = run_sql("SELECT count(*) FROM tree_nodes GROUP BY model_id", odd_dir)[
        0
    ].to_pylist()
    for module in (model_catalog, node_tables):
        monkeypatch.setattr(module, "MAX_NODES", max(node_counts))
    catalog = ModelCatalog(spark, odd_dir)
    assert len(catalog.groups(catalog.entries())) > 1
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)


def test_indexes_high_cardinality_labels(spark, tmp_path):
    grades = [*range(10_500), 77]
    features = [1.0] * len(FEATURES)
    samples = [(n, *features, grade) for n, grade in enumerate(grades)]
    write_table(tmp_path, "train_samples", samples)
    arrival_metadata = (1, None, None, datetime(2025, 3, 1))
    write_table(
        tmp_path,
        "incoming_samples",
        [(n, *arrival_metadata, *rest) for n, *rest in samples],
    )
    for name in CATALOG_TABLES:
        write_table(tmp_path, name, odd_tables.build()[name])
    expected = list(enumerate([77, *sorted(set(grades) - {77}, key=str)]))
    for query in (preparation.label_index_fit, streams.stream_label_index):
        assert (
            collect_sorted_rows(
                query(spark, str(tmp_path)).select("label_index", "quality")
            )
            == expected
        )

    write_table(tmp_path, "validation_samples", [*samples[:-1], (-1, *features, -5)])
    seen_rows = sorted((grade, grade, label_index) for label_index, grade in expected)
    assert (
        collect_sorted_rows(preparation.label_index_skip_unseen(spark, str(tmp_path)))
        == seen_rows
    )
    decoded_rows = [
        (-1, -5, len(seen_rows), None),
        *((*row, row[1]) for row in seen_rows),
    ]
    assert (
        collect_sorted_rows(preparation.label_index_apply(spark, str(tmp_path)))
        == decoded_rows
    )
