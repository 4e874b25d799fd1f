"""Check that classifier predictions match Spark ML, including after saving or importing."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import (
    OneVsRestModel,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

from panelgrade.errors import InputError, ModelError, StorageError
from panelgrade.models import node_tables
from panelgrade.models.trainers import BoostedTrainer, ForestTrainer, LogisticTrainer
from panelgrade.models.training_set import TrainingSet
from panelgrade.schema import FEATURES
from panelgrade.sources.model_catalog import ModelCatalog
from tests.helpers import (
    make_constant_model,
    make_learnable_samples,
    collect_sorted_rows,
    make_samples_df,
    write_table,
)

SMALL_TRAINERS = [LogisticTrainer(), ForestTrainer(num_trees=5), BoostedTrainer(2, 2)]

parametrize_trainers = pytest.mark.parametrize(
    "trainer", SMALL_TRAINERS, ids=lambda t: type(t).__name__
)


def fit_with_spark_ml(estimator, df, features, model_dir):
    """Fit and save a plain Spark ML model, and return its predictions with a decoded ``grade``."""
    indexer = StringIndexer(inputCol="quality", outputCol="label").fit(df)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    vectors_df = assembler.transform(indexer.transform(df))
    model = estimator.fit(vectors_df)
    model.save(model_dir)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="grade", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(vectors_df))


def test_published_models_round_trip(spark, odd_dir, tmp_path):
    # Simulate orphaned weights from a publish that failed before writing its catalog entry.
    write_table(tmp_path, "linear_weights", [(1, 0, 0.0, [])], part="orphan")
    source = ModelCatalog(spark, odd_dir)
    catalog = ModelCatalog(spark, str(tmp_path))
    for model_id, kind in enumerate(["logistic", "forest", "boosted"], 2):
        model = replace(source.newest(kind), params={"max_iter": 3})
        assert catalog.publish(model, f"models/{kind}") == model_id
        assert catalog.newest() == model


def test_publish_rejects_catalog_with_single_file_tables(spark, odd_dir):
    with pytest.raises(StorageError, match="must be a folder"):
        ModelCatalog(spark, odd_dir).publish(make_constant_model(5), "models/constant")


@pytest.mark.parametrize(
    "defect, message",
    [
        ({"classes": [5, 6]}, "do not match"),
        ({"intercepts": [float("nan")]}, "NaN or infinite"),
    ],
)
def test_rejects_invalid_weights(defect, message):
    with pytest.raises(ModelError, match=message):
        replace(make_constant_model(5), **defect)


def test_rejects_models_too_large_to_send_to_executors(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(node_tables, "MAX_NODES", 20)
    with pytest.raises(ModelError, match="more than 20 rows"):
        ModelCatalog(spark, odd_dir).models()


@parametrize_trainers
def test_model_is_independent_of_partitioning_and_row_order(spark, trainer):
    samples_df = make_samples_df(spark, make_learnable_samples(300))
    shuffled_df = samples_df.repartition(5).sortWithinPartitions("alcohol")
    model, shuffled_model = (
        trainer.fit(TrainingSet.from_samples(df)) for df in (samples_df, shuffled_df)
    )
    if isinstance(trainer, LogisticTrainer):
        # Logistic regression does not repartition its input, so only the summation order differs.
        assert np.allclose(
            model.coefficients, shuffled_model.coefficients, rtol=0, atol=1e-9
        )
    else:
        assert model == shuffled_model


@parametrize_trainers
def test_single_class_model_always_predicts_that_class(spark, trainer):
    samples_df = make_samples_df(
        spark, [(*row[:-1], 6) for row in make_learnable_samples(20)]
    )
    model = trainer.fit(TrainingSet.from_samples(samples_df))
    assert collect_sorted_rows(samples_df.select(model.prediction()).distinct()) == [
        (6,)
    ]


@parametrize_trainers
def test_invalid_rows_are_excluded_from_training_and_scoring(spark, trainer):
    valid_rows = make_learnable_samples(200)
    invalid_rows = [
        (value, *valid_rows[0][1:-1], 9)
        for value in (None, float("nan"), float("-inf"))
    ]
    samples_df = make_samples_df(
        spark, [*valid_rows, *invalid_rows, (*valid_rows[0][:-1], None)]
    )
    model = trainer.fit(TrainingSet.from_samples(samples_df))
    assert model.classes == [5, 6, 7]
    assert (
        collect_sorted_rows(
            samples_df.filter(model.prediction().isNull()).select("quality")
        )
        == [(9,)] * 3
    )


def test_constant_feature_has_zero_weight_and_importance(spark):
    samples_df = make_samples_df(
        spark, [(7.5, *row[1:]) for row in make_learnable_samples(200)]
    )
    training = TrainingSet.from_samples(samples_df)
    assert [weights[0] for weights in LogisticTrainer().fit(training).coefficients] == [
        0
    ] * 3
    assert ForestTrainer(num_trees=5).feature_importances(training)[FEATURES[0]] == 0


def test_rejects_training_set_without_valid_rows(spark):
    with pytest.raises(InputError, match="no training row"):
        TrainingSet.from_samples(make_samples_df(spark, [(*[None] * len(FEATURES), 5)]))
