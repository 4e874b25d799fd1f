"""Vectorized decision tree traversal for batches of samples, run on the executors.

In SQL, an ensemble becomes thousands of nested CASE branches, which take longer to plan and compile
than to run. Here each tree processes a whole Arrow batch as an (n_features, n_samples) matrix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

LEAF = -1

# Up to this node count, evaluating every split on all samples is faster than top-down traversal.
MAX_SWEPT_NODES = 255


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel lists indexed by node. Node 0 is the root.

    Values at or below the threshold go left. Leaves use ``LEAF`` for their feature and children,
    and are the only nodes with ``values``.
    """

    weight: float
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    values: list[list[float]]

    def splits_by_level(self) -> list[list[int]]:
        """Return the internal nodes grouped by depth, starting at the root."""
        levels, nodes = [], {0}
        while splits := [node for node in nodes if self.feature[node] != LEAF]:
            if len(levels) == len(self.feature):
                raise ValueError("the nodes form a cycle")
            levels.append(splits)
            nodes = {
                child
                for node in splits
                for child in (self.left[node], self.right[node])
            }
        return levels


class TreeWalker:
    """Batch scorer for a single tree, given the score of each leaf."""

    def __init__(self, tree: Tree, leaf_scores: np.ndarray):
        is_leaf = np.array(tree.feature) == LEAF
        node_ids = np.arange(len(is_leaf))
        # Leaves point to themselves, so further steps are no-ops for samples already at a leaf.
        self.children = np.where(is_leaf, node_ids, [tree.left, tree.right]).T.copy()
        self.feature = np.where(is_leaf, 0, tree.feature)
        self.threshold = np.array(tree.threshold, dtype=np.float64)
        self.levels = tree.splits_by_level()
        self.leaf_scores = leaf_scores

    def scores(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf score for each sample."""
        find_leaves = (
            self._sweep if len(self.feature) <= MAX_SWEPT_NODES else self._descend
        )
        leaf_ids = np.broadcast_to(find_leaves(columns), columns.shape[1])
        return self.leaf_scores.take(leaf_ids, axis=0)

    def _sweep(self, columns: np.ndarray) -> np.ndarray:
        """Find each sample's leaf by resolving the leaf reached from every node, bottom-up."""
        leaves_by_node = list(np.arange(len(self.feature), dtype=np.uint8))
        children = self.children.tolist()
        for splits in reversed(self.levels):
            for node in splits:
                left, right = (leaves_by_node[child] for child in children[node])
                goes_right = columns[self.feature[node]] > self.threshold[node]
                # Branchless equivalent of np.where.
                leaves_by_node[node] = left ^ (left ^ right) * goes_right.view(np.uint8)
        return leaves_by_node[0]

    def _descend(self, columns: np.ndarray) -> np.ndarray:
        sample_indices = np.arange(columns.shape[1])
        nodes = np.zeros_like(sample_indices)
        for _ in self.levels:
            values = columns.take(
                self.feature[nodes] * len(sample_indices) + sample_indices
            )
            nodes = self.children.take(2 * nodes + (values > self.threshold[nodes]))
        return nodes


def forest_scores(walkers: Sequence[TreeWalker], columns: np.ndarray) -> np.ndarray:
    """Average leaf class probabilities over the trees into an (n_samples, n_classes) array."""
    return _total(walkers, columns) / len(walkers)


def boosted_scores(
    walkers_by_class: Sequence[Sequence[TreeWalker]], columns: np.ndarray
) -> np.ndarray:
    """Sum each class's tree scores into an (n_samples, n_classes) array."""
    return np.column_stack([_total(walkers, columns) for walkers in walkers_by_class])


def staged_margins(
    walkers_by_class: Sequence[Sequence[TreeWalker]], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the (n_samples, n_classes) margins after each boosting iteration."""
    margins = np.zeros((len(walkers_by_class), columns.shape[1]))
    for stage_walkers in zip(*walkers_by_class, strict=True):
        margins = margins + [walker.scores(columns) for walker in stage_walkers]
        yield margins.T


def _total(walkers: Sequence[TreeWalker], columns: np.ndarray) -> np.ndarray:
    total = walkers[0].scores(columns)
    for walker in walkers[1:]:
        total += walker.scores(columns)
    return total
