"""Fitted classifiers, represented as plain dataclasses that score DataFrames.

A classifier stores its own class order and feature list, so it can score any DataFrame with the
feature columns, labeled or not. Newly trained, catalogued and imported models all use this
representation.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, arrow_udf, col, expr, lit, when

from panelgrade.errors import ModelError
from panelgrade.functions.samples import is_complete, quote_column_name
from panelgrade.functions.scores import best_index, class_at, softmax
from panelgrade.models import tree_walk
from panelgrade.models.tree_walk import Tree, TreeWalker
from panelgrade.schema import FEATURES

# Serialize tree_walk with the task closure so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_walk)

# Trees are sent to every executor. At under 100 bytes per node, this keeps a model below 200 MB.
MAX_NODES = 2_000_000


@dataclass(frozen=True)
class Classifier(ABC):
    """Predicts the class with the highest score, breaking ties by lowest class index.

    Attributes:
        classes: the label (grade or string) for each class index.
        features: the column name for each feature index.
        params: the training parameters.
        class_column: the label column used in training.
        spark_ml_folder: the path of a newly trained or imported model in Spark ML format.
    """

    kind: ClassVar[str]
    has_probabilities: ClassVar[bool] = True

    classes: list[int] | list[str]
    features: list[str]
    params: dict[str, Any]
    class_column: str = field(default="quality", kw_only=True)
    spark_ml_folder: str | None = field(default=None, kw_only=True, compare=False)

    @abstractmethod
    def scores(self) -> Column:
        """Return an array of scores by class index, for samples with finite features."""

    @abstractmethod
    def _best_index(self, should_score: Column) -> Column:
        """Return the index of the highest score; undefined where ``should_score`` is false."""

    @classmethod
    @abstractmethod
    def from_fields(cls, fields: dict[str, Any]) -> Self:
        """Rebuild a model from its ``dataclasses.asdict`` output."""

    def confidences(self, scores: Column) -> Column:
        """Convert ``scores`` to user-facing values: probabilities, or margins for boosted trees."""
        return scores

    def top_probability(self, scores: Column) -> Column:
        """Return the probability of the predicted class, or null if the model only has margins."""
        if not self.has_probabilities:
            return lit(None).cast("double")
        return array_max(self.confidences(scores))

    def predicted_index(self, where: Column | None = None) -> Column:
        """Return the predicted class index; null if a sample is incomplete or fails ``where``."""
        should_score = is_complete(self.features)
        if where is not None:
            should_score &= where.eqNullSafe(True)
        # Adding null instead of branching lets Spark codegen compute the scores once, in a separate
        # method. Inlining them into a branch makes the method too large for the JVM to compile.
        return self._best_index(should_score) + when(should_score, 0)

    def prediction(self, where: Column | None = None) -> Column:
        """Return the predicted grade; null if a sample is incomplete or fails ``where``."""
        return class_at(self.classes, self.predicted_index(where))

    def for_declared_samples(self) -> Self:
        """Validate that the model predicts grades from declared features only, and return it."""
        self._require(
            set(self.features) <= set(FEATURES) and isinstance(self.classes[0], int),
            "it was trained on other columns; score with score-table or score-own-columns",
        )
        return self

    def _require(self, condition: bool, reason: str) -> None:
        if not condition:
            raise ModelError(f"cannot use this {self.kind} model: {reason}")


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """Multinomial logistic regression, scored by generated code in the JVM."""

    kind = "logistic"

    intercepts: list[float]
    coefficients: list[list[float]]

    def __post_init__(self) -> None:
        self._require(
            0 < len(self.classes) == len(self.intercepts) == len(self.coefficients)
            and all(
                len(weights) == len(self.features) for weights in self.coefficients
            ),
            "its weights do not match its classes and features",
        )
        is_finite = (
            np.isfinite(self.intercepts).all() and np.isfinite(self.coefficients).all()
        )
        self._require(is_finite, "a weight is NaN or infinite")

    @classmethod
    def from_fields(cls, fields: dict[str, Any]) -> Self:
        return cls(**fields)

    def scores(self) -> Column:
        return array(*map(self._class_score, self.intercepts, self.coefficients))

    def confidences(self, scores: Column) -> Column:
        return softmax(scores, len(self.classes))

    def _class_score(self, intercept: float, weights: list[float]) -> Column:
        weighted_features = zip(weights, self.features, strict=True)
        terms = [
            f"{weight!r}D * {quote_column_name(name)}"
            for weight, name in weighted_features
        ]
        return expr(" + ".join([*terms, f"{intercept!r}D"]))

    def _best_index(self, should_score: Column) -> Column:
        return best_index(self.scores())


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """A tree ensemble classifier, scored in batches with an Arrow UDF."""

    @abstractmethod
    def _batch_scores(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping a (features, samples) matrix to (samples, classes) scores."""

    def scores(self) -> Column:
        return self._per_batch(self._batch_scores(), "array<double>", lit(True))

    def _best_index(self, should_score: Column) -> Column:
        score_fn = self._batch_scores()
        return self._per_batch(
            lambda features: score_fn(features).argmax(axis=1).astype(np.int32),
            "int",
            should_score,
        )

    def _per_batch(
        self,
        func: Callable[[np.ndarray], np.ndarray],
        return_type: str,
        should_score: Column,
    ) -> Column:
        """Apply ``func`` in batches to rows where ``should_score`` is true; zero-fill the rest.

        Spark evaluates a Python UDF on every row regardless of any enclosing conditional, so the
        condition must be passed as an argument.
        """

        def score_batch(*columns: pa.Array) -> pa.Array:
            mask, *features = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            outputs = func(np.stack([values[mask] for values in features]))
            result = np.zeros((len(mask), *outputs.shape[1:]), outputs.dtype)
            result[mask] = outputs
            if result.ndim == 1:
                return pa.array(result)
            offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, result.ravel())

        features = [
            col(quote_column_name(name)).cast("double") for name in self.features
        ]
        return arrow_udf(score_batch, return_type)(should_score, *features)

    def _require_small(self, trees: Sequence[Tree]) -> None:
        n_nodes = sum(len(tree.feature) for tree in trees)
        self._require(
            n_nodes <= MAX_NODES, f"it has {n_nodes} nodes, more than {MAX_NODES}"
        )


@dataclass(frozen=True)
class ForestModel(TreeEnsemble):
    """A random forest. Leaves store class counts; scores are probabilities averaged over trees."""

    kind = "forest"

    trees: list[Tree]

    def __post_init__(self) -> None:
        self._require(len(self.trees) > 0, "it has no trees")
        self._require_small(self.trees)

    @classmethod
    def from_fields(cls, fields: dict[str, Any]) -> Self:
        return cls(**{**fields, "trees": [Tree(**tree) for tree in fields["trees"]]})

    def _batch_scores(self) -> Callable[[np.ndarray], np.ndarray]:
        walkers = []
        for tree in self.trees:
            counts = np.array(
                [values or [1.0] * len(self.classes) for values in tree.values]
            )
            walkers.append(TreeWalker(tree, counts / counts.sum(axis=1, keepdims=True)))
        return partial(tree_walk.forest_scores, walkers)


@dataclass(frozen=True)
class BoostedModel(TreeEnsemble):
    """One-vs-rest gradient-boosted trees. Scores are margins."""

    kind = "boosted"
    has_probabilities = False

    trees_by_class: list[list[Tree]]

    def __post_init__(self) -> None:
        tree_counts = [len(trees) for trees in self.trees_by_class]
        self._require(
            0 < len(tree_counts) == len(self.classes)
            and 0 < min(tree_counts) == max(tree_counts),
            "its classes do not have equally many trees",
        )
        self._require_small([tree for trees in self.trees_by_class for tree in trees])

    @classmethod
    def from_fields(cls, fields: dict[str, Any]) -> Self:
        trees_by_class = [
            [Tree(**tree) for tree in trees] for trees in fields["trees_by_class"]
        ]
        return cls(**{**fields, "trees_by_class": trees_by_class})

    @property
    def n_iterations(self) -> int:
        """The number of trees per class."""
        return len(self.trees_by_class[0])

    def staged_indices(self, iterations: Sequence[int] | None = None) -> Column:
        """Return an array of the predicted class index after each boosting iteration.

        Boosting only appends trees, so entry n - 1 matches a model trained for n iterations.
        If ``iterations`` is given, the array has one entry per listed iteration count instead.
        """
        walkers = self._walkers()
        selected_stages = (
            range(1, self.n_iterations + 1) if iterations is None else list(iterations)
        )

        def predict_stages(features: np.ndarray) -> np.ndarray:
            stages = enumerate(tree_walk.staged_margins(walkers, features), 1)
            predictions = {
                stage: margins.argmax(axis=1)
                for stage, margins in stages
                if stage in selected_stages
            }
            return np.column_stack(
                [predictions[stage] for stage in selected_stages]
            ).astype(np.int32)

        return self._per_batch(predict_stages, "array<int>", lit(True))

    def _batch_scores(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(tree_walk.boosted_scores, self._walkers())

    def _walkers(self) -> list[list[TreeWalker]]:
        def build_walker(tree: Tree) -> TreeWalker:
            leaf_values = np.array(
                [values[0] if values else 0.0 for values in tree.values]
            )
            return TreeWalker(tree, tree.weight * leaf_values)

        return [[build_walker(tree) for tree in trees] for trees in self.trees_by_class]


MODEL_KINDS = {
    model.kind: model for model in (LogisticModel, ForestModel, BoostedModel)
}
