"""Check that fits respect total and per-task executor memory limits without changing the models."""

import threading

import pytest
from pyspark.ml.wrapper import JavaEstimator
from panelgrade.models import fit_memory, training_set
from panelgrade.models.fit_memory import room_to_cache, tree_row_bytes
from panelgrade.models.trainers import BoostedTrainer, ForestTrainer, LogisticTrainer
from panelgrade.models.training_set import (
    MAX_CACHED_BYTES_PER_TASK,
    TrainingSet,
    tree_partitions,
)
from panelgrade.schema import FEATURES
from panelgrade.session import map_concurrently
from tests.helpers import SimulatedCrash, make_learnable_samples, make_samples_df

N_ROWS = 300

BINARY_FIT_BYTES = N_ROWS * tree_row_bytes(len(FEATURES))

SMALL_TRAINERS = {
    "logistic": LogisticTrainer(max_iter=3),
    "forest": ForestTrainer(num_trees=3),
    "boosted": BoostedTrainer(2, 1),
}


@pytest.fixture(scope="module")
def samples(spark):
    return make_samples_df(spark, make_learnable_samples(N_ROWS))


@pytest.fixture(scope="module")
def training(samples):
    return TrainingSet.from_samples(samples)


@pytest.fixture
def fits_running(monkeypatch):
    """Record the number of concurrent fits as each Spark ML fit starts, including that fit."""
    original_fit = JavaEstimator._fit
    active_threads = set()
    counts = []

    def spy_fit(estimator, df):
        active_threads.add(threading.get_ident())
        counts.append(len(active_threads))
        try:
            return original_fit(estimator, df)
        finally:
            active_threads.remove(threading.get_ident())

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    return counts


@pytest.fixture
def fitted_partitions(monkeypatch):
    """Cap the per-task cache at a third of a binary fit and record each fit's partition count."""
    monkeypatch.setattr(training_set, "MAX_CACHED_BYTES_PER_TASK", BINARY_FIT_BYTES / 3)
    original_fit, counts = JavaEstimator._fit, []

    def spy_fit(estimator, df):
        counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    return counts


@pytest.fixture
def set_capacity(monkeypatch):
    return lambda n_bytes: monkeypatch.setattr(
        fit_memory, "cache_capacity", lambda _: n_bytes
    )


def test_cache_capacity_is_fraction_of_heap(spark):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 4 < fit_memory.cache_capacity(spark) < heap_bytes / 2


def test_fits_within_capacity_run_concurrently_after_failure(spark, set_capacity):
    set_capacity(30)
    with pytest.raises(SimulatedCrash), room_to_cache(spark, 10):
        raise SimulatedCrash
    barrier = threading.Barrier(3, timeout=30)

    def reserve_and_wait(n_bytes):
        with room_to_cache(spark, n_bytes):
            return barrier.wait()

    assert sorted(map_concurrently(spark, reserve_and_wait, [10, 10, 10], 3)) == [
        0,
        1,
        2,
    ]


def test_sequential_class_fits_match_concurrent_fits(
    training, set_capacity, fits_running
):
    concurrent_model = BoostedTrainer(2, 2).fit(training)
    set_capacity(1)
    assert BoostedTrainer(2, 2).fit(training) == concurrent_model
    assert fits_running[3:] == [1] * 3


def test_sequential_fit_uses_all_cores(spark, training, set_capacity, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    monkeypatch.setattr(training_set, "MIN_ROWS_PER_TASK", 1)
    assert training.pinned(n_fits=3).vectors.rdd.getNumPartitions() == 2
    set_capacity(BINARY_FIT_BYTES)
    assert training.pinned(n_fits=3).vectors.rdd.getNumPartitions() == 6


@pytest.mark.parametrize("n_rows", [10**6, 10**7, 10**10])
@pytest.mark.parametrize("n_features, n_trees", [(11, 1), (11, 100), (500, 1000)])
def test_tree_partitions_respect_per_task_cache_limit(n_rows, n_features, n_trees):
    n_tasks = tree_partitions(n_rows, n_features, n_cores=12, trees_per_pass=n_trees)
    assert (
        n_rows * tree_row_bytes(n_features, n_trees) / n_tasks
        <= MAX_CACHED_BYTES_PER_TASK
    )
    assert n_tasks % 12 == 0


def test_partition_count_grows_with_tree_count(spark, training, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    monkeypatch.setattr(training_set, "MAX_CACHED_BYTES_PER_TASK", BINARY_FIT_BYTES / 2)
    vector_dfs = [
        training.pinned(trees_per_pass=n_trees).vectors for n_trees in (1, 100)
    ]
    assert [df.rdd.getNumPartitions() for df in vector_dfs] == [2, 5]
    assert [df.count() for df in vector_dfs] == [N_ROWS] * 2


def test_feature_importances_use_bounded_partitions(training, fitted_partitions):
    importances = ForestTrainer(num_trees=20).feature_importances(training)
    assert min(fitted_partitions) >= 4
    assert max(importances, key=importances.get) == FEATURES[-1]


def test_binary_fit_uses_bounded_partitions(training, fitted_partitions):
    BoostedTrainer(1, 1).fit_binary(training, 5)
    assert min(fitted_partitions) >= 3
