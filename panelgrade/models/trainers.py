"""Spark ML trainers for the three model families, with their production hyperparameters."""

from dataclasses import dataclass, field
from functools import partial
from threading import Semaphore
from typing import Protocol

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    OneVsRestModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql.functions import col

from panelgrade.functions.samples import SEED
from panelgrade.models import spark_ml
from panelgrade.models.classifiers import (
    BoostedModel,
    Classifier,
    ForestModel,
    LogisticModel,
)
from panelgrade.models.fit_memory import logistic_row_bytes, room_to_cache
from panelgrade.models.training_set import TrainingSet
from panelgrade.session import map_concurrently, make_work_path

# With weak features, Spark ML's default tolerance stops early, leaving probabilities off by 1e-3.
TOLERANCE = 1e-10


class Trainer(Protocol):
    """Interface for fitting a classifier on a training set."""

    def fit(self, train_set: TrainingSet) -> Classifier: ...


@dataclass(frozen=True)
class LogisticTrainer:
    """Trainer for multinomial logistic regression with intercepts and no regularization."""

    max_iter: int = 20

    def fit(self, train_set: TrainingSet) -> LogisticModel:
        return self.fit_with_losses(train_set)[0]

    def fit_with_losses(
        self, train_set: TrainingSet
    ) -> tuple[LogisticModel, list[float]]:
        """Return the fitted model and its initial and per-iteration mean training log loss."""
        estimator = LogisticRegression(
            family="multinomial", maxIter=self.max_iter, tol=TOLERANCE
        )
        cache_bytes = train_set.n_rows * logistic_row_bytes(len(train_set.features))
        with room_to_cache(train_set.spark, cache_bytes):
            model = estimator.fit(train_set.spread())
        return _as_classifier(model, train_set), model.summary.objectiveHistory


@dataclass(frozen=True)
class ForestTrainer:
    """Trainer for a random forest classifier."""

    num_trees: int = 100
    max_depth: int = 5
    seed: int = SEED

    def fit(self, train_set: TrainingSet) -> ForestModel:
        return _as_classifier(self._grow(train_set), train_set)

    def feature_importances(self, train_set: TrainingSet) -> dict[str, float]:
        """Return each feature's normalized Gini impurity decrease, averaged over the trees."""
        importances = self._grow(train_set).featureImportances.toArray().tolist()
        return dict(zip(train_set.features, importances, strict=True))

    def _grow(self, train_set: TrainingSet) -> RandomForestClassificationModel:
        estimator = RandomForestClassifier(
            numTrees=self.num_trees, maxDepth=self.max_depth, seed=self.seed
        )
        train_df = train_set.pinned(trees_per_pass=self.num_trees).vectors
        with room_to_cache(train_set.spark, train_set.tree_bytes(self.num_trees)):
            return estimator.fit(train_df)


@dataclass(frozen=True)
class BoostedTrainer:
    """Trainer for one-vs-rest gradient-boosted trees, with one binary model per class.

    Spark's OneVsRest infers the classes from its input. Using the class index instead keeps a
    rare class in the model even when it is missing from a fold.

    Attributes:
        parallelism: maximum number of concurrent binary fits. Each caches its own binned rows, so
            fewer run when executor memory is insufficient.
        slots: enforces that limit across all threads using this trainer or a ``replace`` copy.
    """

    max_depth: int = 5
    max_iter: int = 20
    step_size: float = 0.1
    seed: int = SEED
    parallelism: int = 8
    slots: Semaphore | None = field(default=None, compare=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "slots", self.slots or Semaphore(self.parallelism))

    def fit(self, train_set: TrainingSet) -> BoostedModel:
        classes = train_set.index.classes
        fit_class = partial(
            self.fit_binary, train_set.pinned(min(len(classes), self.parallelism))
        )
        model = OneVsRestModel(
            map_concurrently(train_set.spark, fit_class, classes, self.parallelism)
        )
        model.set(model.classifier, self._estimator())
        return _as_classifier(model, train_set)

    def fit_binary(
        self, train_set: TrainingSet, quality: int | str
    ) -> GBTClassificationModel:
        """Fit a one-vs-rest binary model for the given grade, using logistic loss."""
        target = (train_set.index.decode(col("label")) == quality).cast("double")
        train_df = train_set.pinned().vectors.select(target.alias("label"), "features")
        with self.slots, room_to_cache(train_set.spark, train_set.tree_bytes()):
            return self._estimator().fit(train_df)

    def _estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxDepth=self.max_depth,
            maxIter=self.max_iter,
            stepSize=self.step_size,
            seed=self.seed,
        )


PRODUCTION_TRAINERS = {
    "logistic": LogisticTrainer(),
    "forest": ForestTrainer(),
    "boosted": BoostedTrainer(),
}


def _as_classifier(model: spark_ml.BareModel, train_set: TrainingSet) -> Classifier:
    model_path = make_work_path(train_set.spark, "fitted")
    model.save(model_path)
    classes_and_features = train_set.index.classes, train_set.features
    return spark_ml.from_bare_model(
        train_set.spark, model, model_path, *classes_and_features
    )
