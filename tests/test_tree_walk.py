"""Check that both batch tree traversal strategies match per-sample traversal."""

import random

import numpy as np
import pytest

from panelgrade.models.tree_walk import LEAF, MAX_SWEPT_NODES, Tree, TreeWalker

N_FEATURES = 8
VALUES = [-1.0, 0.0, 0.5, 1.0, 2.0]


def make_random_tree(rng, n_nodes):
    """Build an unbalanced tree by splitting leaves at random."""
    feature, left, right = ([LEAF] * n_nodes for _ in range(3))
    leaves = [0]
    unused_nodes = rng.sample(range(1, n_nodes), n_nodes - 1)
    while unused_nodes:
        node = leaves.pop(rng.randrange(len(leaves)))
        feature[node] = rng.randrange(N_FEATURES)
        left[node], right[node] = unused_nodes.pop(), unused_nodes.pop()
        leaves += [left[node], right[node]]
    return Tree(1.0, feature, rng.choices(VALUES[1:3], k=n_nodes), left, right, [])


def find_leaf(tree, sample):
    node = 0
    while tree.feature[node] != LEAF:
        goes_left = sample[tree.feature[node]] <= tree.threshold[node]
        node = tree.left[node] if goes_left else tree.right[node]
    return node


@pytest.mark.parametrize(
    "n_nodes", [1, 3, 31, MAX_SWEPT_NODES, MAX_SWEPT_NODES + 2, 2001]
)
@pytest.mark.parametrize("n_samples", [0, 1, 500])
def test_batch_traversal_matches_per_sample_traversal(n_nodes, n_samples):
    rng = random.Random(n_nodes)
    tree = make_random_tree(rng, n_nodes)
    columns = np.array([rng.choices(VALUES, k=n_samples) for _ in range(N_FEATURES)])
    leaf_ids = TreeWalker(tree, np.arange(n_nodes)).scores(columns)
    assert list(leaf_ids) == [find_leaf(tree, sample) for sample in columns.T]


def test_rejects_tree_with_cycle():
    cyclic_tree = Tree(1.0, [0, 0, LEAF], [0.0] * 3, [1, 0, LEAF], [2, 2, LEAF], [])
    with pytest.raises(ValueError, match="cycle"):
        TreeWalker(cyclic_tree, np.zeros(3))
