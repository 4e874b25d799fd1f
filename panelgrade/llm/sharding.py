"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Documents are first assigned round-robin. In each pass, a linked document proposes a move to the
shard with most of its neighbours, and quotas limit the moves so that no shard exceeds its capacity
(based on Ugander and Backstrom, WSDM 2013). No two neighbours move in the same pass, so every pass
reduces the edge cut. Isolated documents then fill the remaining capacity. Only joins, aggregations
and bounded windows are used; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    struct,
    try_divide,
    unhex,
    xxhash64,
)

from panelgrade.functions.samples import SEED
from panelgrade.llm.rows import (
    ROW_KEY,
    apply_decisions,
    broadcast_if_small,
    stage_row_metadata,
)
from panelgrade.operators.joins import join_lookup
from panelgrade.operators.ordering import sum_before, with_prefix_sum
from panelgrade.session import stage_table

MAX_PASSES = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    links: DataFrame | None = None,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
    id_column: str = "doc_id",
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return the row key, id, shard, slot and a struct of the ``carried`` columns for every row.

    Shard row counts differ by at most one. Slots are numbered from 0 within a shard, in a seeded
    order. Rows with the same non-null ``group_key`` are linked, as are the two ids in each row of
    ``links``; links to null or unknown ids are ignored. A group that fits in no shard is split.
    Ties between shards and between neighbours are broken by a seeded hash.

    Every row gets a unique (shard, slot), regardless of duplicates, nulls or text length. The
    assignment is deterministic regardless of input partitioning. Empty input returns no rows, and
    other columns are dropped.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = lit(None).cast("int") if group_key is None else group_key
    metadata_columns = [
        group_key.alias("group"),
        *([struct(*carried).alias("carried")] if carried else []),
    ]
    rows = stage_row_metadata(docs, id_column, *metadata_columns).withColumn(
        "draw", xxhash64(lit(seed), ROW_KEY)
    )
    rows = stage_table(_with_rank(rows, "node", [], ["draw", ROW_KEY, "row_no"]))
    edges = _build_edges(rows, links)
    n_rows = rows.count()
    capacities = docs.sparkSession.range(0, n_shards, 1, 1).select(
        col("id").alias("shard"),
        (n_rows // n_shards + (col("id") < n_rows % n_shards).cast("long")).alias(
            "capacity"
        ),
    )

    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    labels = stage_table(degrees.withColumn("shard", col("node") % n_shards))
    free_capacity = _compute_remaining_capacity(labels, capacities)
    for pass_index in range(max_passes):
        tiebreaker = xxhash64(lit(seed), lit(pass_index), "node")
        proposals = _propose_moves(edges, labels, free_capacity, tiebreaker)
        if proposals.isEmpty():
            break
        moves = stage_table(
            _apply_move_quotas(_drop_conflicting_moves(proposals, edges, tiebreaker))
        )
        if moves.isEmpty():
            break
        with_moves = labels.join(broadcast_if_small(moves), "node", "left")
        labels = stage_table(
            with_moves.selectExpr("node", "degree", "coalesce(target, shard) AS shard")
        )
        free_capacity = _compute_remaining_capacity(labels, capacities)

    assignments = _assign_isolated_nodes(
        rows.select("node"), labels, free_capacity, n_rows // n_shards + 1
    )
    return rows.join(
        _with_rank(assignments, "slot", ["shard"], ["node"]), "node"
    ).select(
        ROW_KEY,
        col(ROW_KEY)["id"].alias(id_column),
        col("shard").cast("int"),
        "slot",
        *(["carried"] if carried else []),
    )


def with_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    links: DataFrame | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add the shard and slot from ``assign_shards``, replacing any columns with those names."""
    assignments = assign_shards(docs, n_shards, group_key, links, id_column=id_column)
    return apply_decisions(docs, id_column, assignments, lit(1), ["shard", "slot"])


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``with_shards`` output to a new directory, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def text_group_key(text_column: str = "text") -> Column:
    """Build a grouping key for rows with identical text. Null text is treated as empty."""
    return unhex(sha2(coalesce(col(text_column).cast("string"), lit("")), 256))


def _with_rank(
    rows: DataFrame,
    rank_column: str,
    partition_by: list[str],
    order: list[Column | str],
) -> DataFrame:
    return with_prefix_sum(rows, rank_column, lit(1), partition_by, order)


def _build_edges(rows: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build symmetric (node, other) edges. A group forms a star on its first node, not a clique."""
    hubs = (
        rows.filter(col("group").isNotNull())
        .groupBy("group")
        .agg(F.min("node").alias("other"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    pairs = join_lookup(rows, stage_table(hubs), ["group"]).select("node", "other")
    if links is not None:
        node_by_id = stage_table(
            rows.groupBy(f"{ROW_KEY}.id").agg(F.min("node").alias("node"))
        )
        resolved_links = join_lookup(links.toDF("id", "other_id"), node_by_id, ["id"])
        resolved_links = join_lookup(
            resolved_links, node_by_id.toDF("other_id", "other"), ["other_id"]
        )
        endpoints = greatest("node", "other").alias("node"), least(
            "node", "other"
        ).alias("other")
        pairs = pairs.union(resolved_links.select(*endpoints)).distinct()
    pairs = pairs.filter("node != other")
    return stage_table(pairs.union(pairs.select("other", "node")))


def _compute_remaining_capacity(labels: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return the number of additional documents each shard can hold."""
    loads = labels.groupBy("shard").count()
    remaining = col("capacity") - coalesce("count", lit(0))
    joined = capacities.join(broadcast(loads), "shard", "left")
    return stage_table(joined.select("shard", remaining.alias("room")))


def _propose_moves(
    edges: DataFrame, labels: DataFrame, free_capacity: DataFrame, tiebreaker: Column
) -> DataFrame:
    """Propose a move for each node with more neighbours in a ``target`` shard than in its own.

    ``crowd`` is the minimum degree of its neighbours in that shard, which is low for small groups.
    """
    neighbour_labels = labels.select("node", "shard", "degree").toDF(
        "other", "target", "crowd"
    )
    is_current_shard = col("target") == col("shard")
    best_target = F.max(
        struct("n_votes", xxhash64(tiebreaker, "target"), "target", "crowd")
    )
    return stage_table(
        join_lookup(edges, neighbour_labels, ["other"])
        .groupBy("node", "target")
        .agg(count("*").alias("n_votes"), F.min("crowd").alias("crowd"))
        .join(broadcast_if_small(labels), "node")
        .groupBy("node", "shard", "degree")
        .agg(
            best_target.alias("best"),
            F.sum(is_current_shard.cast("int") * col("n_votes")).alias("n_home"),
        )
        .withColumn("gain", col("best.n_votes") - col("n_home"))
        .filter("gain > 0")
        .select("node", "shard", "degree", "best.target", "best.crowd", "gain")
        .join(broadcast(free_capacity.toDF("target", "room")), "target")
    )


def _drop_conflicting_moves(
    proposals: DataFrame, edges: DataFrame, tiebreaker: Column
) -> DataFrame:
    """If two neighbours propose moves, defer the one with a full target, else the higher degree."""
    priority = struct((col("room") == 0).alias("is_full"), "degree", tiebreaker, "node")
    priorities = broadcast_if_small(proposals.select("node", priority))
    deferred = (
        edges.join(priorities.toDF("node", "own"), "node")
        .join(priorities.toDF("other", "rival"), "other")
        .filter("rival < own")
    )
    return proposals.join(deferred.select("node").distinct(), "node", "left_anti")


def _apply_move_quotas(proposals: DataFrame) -> DataFrame:
    """Return the (node, target) moves within each shard pair's quota, preferring higher gains.

    Opposite moves between two shards cancel out. A target's free capacity is allocated
    proportionally among its remaining inbound moves. The windows hold at most one row per shard.
    """
    shard_pair = ["shard", "target"]
    proposals = stage_table(
        _with_rank(proposals, "rank", shard_pair, [desc("gain"), "crowd", "node"])
    )
    pair_window = Window.partitionBy(least(*shard_pair), greatest(*shard_pair))
    n_swaps = F.min("count").over(pair_window) * (count("*").over(pair_window) - 1)
    total_unmet = F.sum("n_unmet").over(Window.partitionBy("target"))
    accept_rate = least(lit(1.0), try_divide("room", total_unmet))
    prior_unmet = sum_before("n_unmet", ["target"], ["shard"])
    n_accepted = F.round(accept_rate * (prior_unmet + col("n_unmet"))) - F.round(
        accept_rate * prior_unmet
    )
    quotas = (
        proposals.groupBy(*shard_pair, "room")
        .count()
        .withColumn("n_swaps", n_swaps)
        .withColumn("n_unmet", col("count") - col("n_swaps"))
        .select(*shard_pair, (col("n_swaps") + n_accepted).alias("quota"))
    )
    accepted_moves = join_lookup(proposals, stage_table(quotas), shard_pair).filter(
        "rank < quota"
    )
    return accepted_moves.select("node", "target")


def _assign_isolated_nodes(
    nodes: DataFrame, labels: DataFrame, free_capacity: DataFrame, max_capacity: int
) -> DataFrame:
    """Return (node, shard) for all nodes, filling free slots in order with isolated nodes.

    A shard's slot range spans at most two bins of ``max_capacity``, which allows an equi-join.
    """
    isolated_nodes = nodes.join(
        broadcast_if_small(labels.select("node")), "node", "left_anti"
    )
    bins = sequence(expr(f"first div {max_capacity}"), expr(f"last div {max_capacity}"))
    slot_ranges = (
        free_capacity.filter("room > 0")
        .withColumn("first", sum_before("room", [], ["shard"]))
        .withColumn("last", col("first") + col("room") - 1)
        .withColumn("stretch", explode(bins))
    )
    isolated_assignments = (
        _with_rank(isolated_nodes, "place", [], [xxhash64("node"), "node"])
        .withColumn("stretch", expr(f"place div {max_capacity}"))
        .join(broadcast(slot_ranges), "stretch")
        .filter(col("place").between(col("first"), col("last")))
    )
    return isolated_assignments.select("node", "shard").union(
        labels.select("node", "shard")
    )
