"""Convert models to and from coefficient and tree node tables."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelgrade.errors import ModelError
from panelgrade.models.classifiers import MAX_NODES, BoostedModel, LogisticModel
from panelgrade.models.tree_walk import LEAF, Tree
from panelgrade.sources.inputs import create_small_df

type Record = dict[str, Any]

# Sentinel class index for trees that score all classes, as in a random forest.
ALL_CLASSES = -1


def collect_model_records(model_df: DataFrame) -> list[Record]:
    """Collect model rows to the driver, raising if there are too many to send to executors."""
    table = model_df.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise ModelError(
            f"more than {MAX_NODES} rows of weights cannot be served at once"
        )
    return table.to_pylist()


def trees_from_nodes(nodes: list[Record]) -> list[list[Tree]]:
    """Build one model's trees from tree_nodes-style rows, by class index and then tree number."""
    grouped = defaultdict(lambda: defaultdict(list))
    for node in sorted(nodes, key=itemgetter("class_index", "tree_no", "node_no")):
        grouped[node["class_index"]][node["tree_no"]].append(node)
    return [
        [_build_tree(tree_nodes) for tree_nodes in trees.values()]
        for trees in grouped.values()
    ]


def _build_tree(nodes: list[Record]) -> Tree:
    """Build a tree from nodes sorted by node number. The numbering may have gaps."""
    index_by_node_no = {node["node_no"]: i for i, node in enumerate(nodes)} | {
        LEAF: LEAF
    }
    return Tree(
        weight=nodes[0]["tree_weight"],
        feature=[node["feature_index"] for node in nodes],
        threshold=[node["threshold"] for node in nodes],
        left=[index_by_node_no[node["left_node"]] for node in nodes],
        right=[index_by_node_no[node["right_node"]] for node in nodes],
        values=[node["leaf_values"] for node in nodes],
    )


def nodes_from_trees(trees: Sequence[Tree], class_index: int) -> Iterator[tuple]:
    """Yield rows matching the tree_nodes schema, excluding model_id."""
    for tree_no, tree in enumerate(trees):
        nodes = zip(
            tree.feature,
            tree.threshold,
            tree.left,
            tree.right,
            tree.values,
            strict=True,
        )
        for node_no, node in enumerate(nodes):
            yield class_index, tree_no, node_no, tree.weight, *node


def coefficient_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return one row per quality and term, where a term is a feature name or 'intercept'."""
    terms = [*model.features, "intercept"]
    rows = [
        (quality, term, coefficient)
        for quality, weights, intercept in zip(
            model.classes, model.coefficients, model.intercepts, strict=True
        )
        for term, coefficient in zip(terms, [*weights, intercept], strict=True)
    ]
    return create_small_df(spark, rows, "quality int, term string, coefficient double")


def node_table(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Return one row per node, with grades and feature names in place of indices."""

    def get_node_fields(tree: Tree, node_no: int) -> tuple:
        if tree.feature[node_no] == LEAF:
            return None, None, None, None, tree.values[node_no][0]
        feature_name = model.features[tree.feature[node_no]]
        return (
            feature_name,
            tree.threshold[node_no],
            tree.left[node_no],
            tree.right[node_no],
            None,
        )

    rows = [
        (quality, tree_no, node_no, tree.weight, *get_node_fields(tree, node_no))
        for quality, trees in zip(model.classes, model.trees_by_class, strict=True)
        for tree_no, tree in enumerate(trees)
        for node_no in range(len(tree.feature))
    ]
    return create_small_df(
        spark,
        rows,
        "class_quality int, tree_no int, node_no int, tree_weight double, feature_name string, "
        "threshold double, left_node int, right_node int, leaf_value double",
    )
