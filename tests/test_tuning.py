"""Tests for grid search: score parity with plain Spark ML fits, limits and restarts."""

import random
import threading

import pytest
from panelgrade.models.trainers import BoostedTrainer
from panelgrade.models.training_set import TrainingSet
from panelgrade.operators import scoring
from panelgrade.schema import FEATURES
from tests.helpers import (
    make_learnable_samples,
    collect_sorted_rows,
    make_samples_df,
)


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with continuous features to exercise binning, plus a one-row class."""
    rng = random.Random(0)
    samples = [
        (*(value + rng.gauss(0, 0.5) for value in row[:-1]), row[-1])
        for row in make_learnable_samples(1500, noise=0.5)
    ]
    return TrainingSet.from_samples(
        make_samples_df(spark, [*samples, (*[0.0] * len(FEATURES), 3)])
    )


def test_selected_iteration_scores_match_full_evaluation(training):
    models = {0: BoostedTrainer(2, 4, 0.5).fit(training)}
    full_df = scoring.evaluate_by_iteration(training.samples, models)
    selected_df = scoring.evaluate_by_iteration(training.samples, models, stops=[4, 1])
    assert set(collect_sorted_rows(selected_df)) == set(
        collect_sorted_rows(full_df.filter("n_iterations IN (1, 4)"))
    )
    assert selected_df.select("f1").distinct().count() == 2
