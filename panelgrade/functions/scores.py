"""Expressions over arrays of class labels and per-class scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    exp,
    get,
    lit,
    nanvl,
    nullifzero,
)


def _classes_array(classes: Sequence[int | str]) -> Column:
    return lit(list(classes)) if classes else array().cast("array<int>")


def class_at(classes: Sequence[int | str], index: Column) -> Column:
    """Return the label for a class index, or null if the index is out of range."""
    return get(_classes_array(classes), index.cast("int"))


def index_of(classes: Sequence[int | str], label: Column) -> Column:
    """Return the class index of a label, or null if the label is not in ``classes``."""
    return (nullifzero(array_position(_classes_array(classes), label)) - 1).cast("int")


def best_index(scores: Column) -> Column:
    """Return the argmax of the scores, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def softmax(scores: Column, num_classes: int) -> Column:
    """Convert logits to probabilities, subtracting the maximum to avoid overflow."""
    max_score = array_max(scores)
    # An infinite maximum minus itself is NaN; use 0, as for any other maximum.
    exp_scores = [
        exp(nanvl(scores[i] - max_score, lit(0.0))) for i in range(num_classes)
    ]
    total = sum(exp_scores[1:], exp_scores[0])
    return array(*(exp_score / total for exp_score in exp_scores))
