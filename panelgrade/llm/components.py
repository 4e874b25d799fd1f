"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, pmod, xxhash64

from panelgrade.llm.texts import coalesce_batches
from panelgrade.operators.joins import join_lookup
from panelgrade.session import stage_table

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node except the minimum node of each component.

    ``edges`` has the long columns low and high, with low < high. Two steps alternate until the
    graph is a star forest, as in the small-star/large-star algorithm (Kiveris et al., SoCC 2014).
    Edges are partitioned by high and contracted within each partition; then each low endpoint is
    replaced with its minimum neighbour. The number of iterations is logarithmic in the length of
    the longest path, and the edges of a high-degree node are spread across all tasks.
    """
    edges = stage_table(edges.select("low", "high"))
    contract = partial(_contract_to_stars, max_links=2 * links_per_task)
    while True:
        n_tasks = max(math.ceil(edges.count() / links_per_task), 1)
        partitioned = edges.repartition(n_tasks, pmod(xxhash64("high"), lit(n_tasks)))
        stars = stage_table(partitioned.mapInArrow(contract, "low long, high long"))
        if n_tasks == 1 or _is_star_forest(stars):
            return stars.select(
                col("high").alias("node"), col("low").alias("component")
            )
        min_neighbours = stars.groupBy("high").agg(F.min("low")).toDF("low", "least")
        joined = join_lookup(stars, stage_table(min_neighbours), ["low"], "left")
        edges = stage_table(
            joined.selectExpr("coalesce(least, low) AS low", "high").distinct()
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as a high endpoint has exactly one edge."""
    endpoints = edges.select("high", lit(True)).union(edges.select("low", lit(False)))
    is_unresolved = bool_or("is_high") & (count("*") > 1)
    nodes = (
        endpoints.toDF("node", "is_high")
        .groupBy("node")
        .agg(is_unresolved.alias("is_tangled"))
    )
    return nodes.filter("is_tangled").isEmpty()


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into stars rooted at the minimum node of each component."""
    for batch in coalesce_batches(batches, max_links):
        edges = np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        nodes, edges = np.unique(edges, return_inverse=True)
        root = np.arange(len(nodes))
        while (edges := root[edges[:, root[edges[0]] != root[edges[1]]]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
        is_leaf = nodes[root] != nodes
        yield pa.record_batch({"low": nodes[root][is_leaf], "high": nodes[is_leaf]})
