"""Tests for input validation and Spark ML parity of class indices, vectors and metrics."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, lit

from panelgrade.errors import InputError
from panelgrade.functions.scores import softmax
from panelgrade.jobs.prepare import PreparedSets, prepare_sets
from panelgrade.operators import labels
from panelgrade.operators.features import assemble_features
from panelgrade.operators.labels import ClassIndex
from panelgrade.operators.metrics import evaluate
from panelgrade.operators.sample_sets import SampleSets
from panelgrade.schema import FEATURES
from panelgrade.sources.inputs import create_small_df
from tests.helpers import make_learnable_samples, collect_sorted_rows, make_samples_df


def make_samples_with_grades(spark, grades):
    return make_samples_df(spark, [(*[1.0] * len(FEATURES), grade) for grade in grades])


def test_class_order_matches_string_indexer(spark, tmp_path):
    samples_df = make_samples_with_grades(spark, [3, 10, -1, 5, 5, None])
    index = ClassIndex.fit(samples_df)
    expected = (
        StringIndexer(inputCol="quality", outputCol="label").fit(samples_df).labels
    )
    assert index.classes == [int(label) for label in expected] == [5, -1, 10, 3]
    index.save(spark, f"{tmp_path}/classes.json")
    assert ClassIndex.load(spark, f"{tmp_path}/classes.json") == index


@pytest.mark.parametrize("grade", [99, None])
def test_unseen_grade_fails_by_default(spark, grade):
    with pytest.raises(
        SparkRuntimeException, match=f"{grade or 'null'} is not in training"
    ):
        ClassIndex([5], [1]).encode(
            make_samples_with_grades(spark, [5, grade])
        ).collect()


@pytest.mark.parametrize("value", [None, float("nan"), float("inf")])
def test_invalid_feature_fails_by_default(spark, value):
    samples_df = make_samples_with_grades(spark, [5]).withColumn(
        "ph", lit(value).cast("double")
    )
    with pytest.raises(SparkRuntimeException, match="null, NaN or infinite feature"):
        assemble_features(samples_df).collect()


def test_rejects_high_cardinality_class_column(spark, monkeypatch):
    monkeypatch.setattr(labels, "MAX_CLASSES", 3)
    with pytest.raises(InputError, match="more than 3 distinct values"):
        ClassIndex.fit(make_samples_with_grades(spark, range(4)))


def test_metrics_match_spark_ml_evaluator(spark):
    rng = random.Random(3)
    # Class 0 appears only in the labels, and class 4 only in the predictions.
    pairs = [(float(rng.randrange(4)), float(rng.randrange(1, 5))) for _ in range(300)]
    predictions_df = create_small_df(spark, pairs, "label double, prediction double")
    metrics = evaluate(predictions_df, actual="label", predicted="prediction").first()
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions_df)
        for name in ("f1", "accuracy", "weightedPrecision")
    ]
    assert [metrics.f1, metrics.accuracy, metrics.weighted_precision] == pytest.approx(
        expected, 1e-12
    )


def test_softmax_is_numerically_stable_for_extreme_scores(spark):
    scores = [([1e308, 1e308, -1e308],), ([float("inf"), 0.0, float("-inf")],)]
    probabilities_df = create_small_df(spark, scores, "scores array<double>").select(
        softmax(col("scores"), 3)
    )
    assert [row[0] for row in probabilities_df.collect()] == [
        [0.5, 0.5, 0.0],
        [1.0, 0.0, 0.0],
    ]


def test_rejects_sample_sets_with_schema_mismatch(spark):
    samples_df = make_samples_with_grades(spark, [5])
    with pytest.raises(InputError, match="only one of the two sets has the columns ph"):
        SampleSets.checked(samples_df, samples_df.drop("ph"))
    with pytest.raises(InputError, match="the train set lacks the column ph"):
        SampleSets.checked(samples_df.drop("ph"), samples_df.drop("ph"))
    with pytest.raises(InputError, match="ph is string in the validation set"):
        SampleSets.checked(samples_df, samples_df.withColumn("ph", lit("sour")))


def test_strict_validation_reports_column_and_violation(spark):
    train_df = make_samples_with_grades(spark, [5, 6])
    SampleSets(train_df, train_df).require_clean()
    validation_df = make_samples_with_grades(spark, [5, 9]).withColumn(
        "ph", lit(float("nan"))
    )
    with pytest.raises(
        InputError, match="ph is nan in 2 rows.*quality is unseen in 1 rows"
    ):
        SampleSets(train_df, validation_df).require_clean()


def test_prepare_sets_overwrites_output_and_reports_skipped_rows(spark, tmp_path):
    prepare_sets(
        SampleSets(
            make_samples_with_grades(spark, [1]), make_samples_with_grades(spark, [1])
        ),
        str(tmp_path),
    )
    valid_rows = make_learnable_samples(40)
    features = valid_rows[0][:-1]
    train_df = make_samples_df(spark, [*valid_rows, (*features, None)])
    validation_df = make_samples_df(
        spark, [*valid_rows[:5], (*features, 9), (None, *features[1:], 5)]
    )
    prepare_sets(SampleSets(train_df, validation_df), str(tmp_path))

    prepared = PreparedSets.read(spark, str(tmp_path))
    assert (prepared.index, prepared.features) == (
        ClassIndex.fit(train_df),
        list(FEATURES),
    )
    assert prepared.skipped == {
        ("train", "missing_quality"): 1,
        ("validation", "unseen_class"): 1,
        ("validation", "invalid_feature"): 1,
    }
    restored = prepared.as_samples()
    assert collect_sorted_rows(restored.train) == collect_sorted_rows(
        make_samples_df(spark, valid_rows)
    )
    assert collect_sorted_rows(restored.validation) == collect_sorted_rows(
        make_samples_df(spark, valid_rows[:5])
    )
