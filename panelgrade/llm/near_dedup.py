"""Near-duplicate detection: connected components of documents with similar word shingle sets.

1. Compute each document's LSH forest keys in one scan. Identical sets collapse into one node.
2. Sort the keys to find candidate pairs: nodes with long common prefixes (``minhash_forest``).
3. Verify each node's best candidate on the full sets. This connects most clusters with one
   comparison per member.
4. Verify the remaining candidates only if they are still in different components.

The forest does not emit every pair in a crowded region (an oversized LSH bucket), so those nodes
also go through an exact prefix-filter join: similar sets must share one of their rarest shingles.
The only false negatives are therefore pairs that share no region in any tree. The forest's
configuration sets that probability (one in a million at the threshold, and far less above it).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from panelgrade.llm.components import connected_components
from panelgrade.llm.minhash_forest import NEIGHBOURS_SCHEMA, MinHashForest
from panelgrade.llm.rows import (
    ROW_KEY,
    apply_decisions,
    broadcast_if_small,
    stage_row_metadata,
    row_key,
)
from panelgrade.llm.texts import (
    RaggedArray,
    TextBatch,
    mix64,
    map_text_batches,
    shingles,
)
from panelgrade.operators.joins import join_lookup
from panelgrade.session import stage_table

SKETCH_SCHEMA = "size long, digest struct<a: long, b: long>, keys array<struct<region: long, path: long>>"

# A set's parity bitmap has one bit for each of 1,024 shingle buckets, set if its count is odd.
PARITY_LONGS = 16

# Each shingle's posting list is split across tasks in blocks of about this many nodes.
HOLDERS_PER_BLOCK = 256


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if the Jaccard similarity of their shingle sets is at least ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        raw, offsets = TextBatch.from_arrow(texts)
        return shingles(
            TextBatch(raw.lower(), offsets).words().hashes(), self.shingle_words
        ).distinct()

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: MinHashForest | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row key, id, n_shingles, component_id and kept flag for every row.

    The component id is the smallest id in the connected component, with null ids ordered last.
    Texts are compared in full. Exactly one row with that id is kept per component, even if rows
    are duplicated. A text that is null or has no words matches nothing, so its row is kept. Empty
    input returns no rows, and other columns are dropped.
    """
    forest = forest or MinHashForest.for_similarity(similarity.percent / 100)
    sketch = map_text_batches(
        text_column,
        SKETCH_SCHEMA,
        lambda texts: _build_sketches(similarity.sets(texts), forest),
    )
    rows = stage_row_metadata(docs, id_column, sketch.alias("sketch")).select(
        ROW_KEY, "row_no", "sketch.*"
    )
    rows = rows.withColumn("place", struct(ROW_KEY, "row_no"))
    nodes = stage_table(
        rows.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("place").alias("first"), count("*").alias("n_rows"))
        .withColumn("node", col("first.row_no"))
    )
    candidates = _find_candidate_pairs(rows, nodes, forest)
    keyed_texts = docs.select(row_key(docs, id_column), col(text_column).alias("text"))
    sets = _build_shingle_sets(keyed_texts, nodes, candidates, similarity)
    components = _cluster_similar_pairs(
        candidates.filter("low < high"), sets, similarity
    )

    grouped = join_lookup(
        rows, _find_group_representatives(nodes, components), ["digest"], "left"
    )
    representative = coalesce("first", "place")
    return grouped.select(
        ROW_KEY,
        col(ROW_KEY)["id"].alias(id_column),
        col("size").alias("n_shingles"),
        representative[ROW_KEY]["id"].alias("component_id"),
        (representative["row_no"] == col("row_no")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: MinHashForest | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    decisions = find_near_duplicates(docs, similarity, forest, id_column, text_column)
    return apply_decisions(docs, id_column, decisions, col("kept"))


def _build_sketches(sets: RaggedArray, forest: MinHashForest) -> pa.StructArray:
    digest_halves = [sets.sums(), sets._replace(values=mix64(sets.values)).sums()]
    digests = pa.StructArray.from_arrays(
        [half.view(np.int64) for half in digest_halves], ["a", "b"]
    )
    fields = [sets.lengths, digests, forest.keys(sets)]
    return pa.StructArray.from_arrays(fields, ["size", "digest", "keys"])


def _find_candidate_pairs(
    rows: DataFrame, nodes: DataFrame, forest: MinHashForest
) -> DataFrame:
    """Return LSH pairs with depths summed across trees. Range partitioning splits large regions."""
    sort_columns = ("region", "path", "node")
    return stage_table(
        rows.withColumnRenamed("row_no", "node")
        .join(broadcast_if_small(nodes.select("node")), "node", "left_semi")
        .select(inline("keys"), "node")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(forest.neighbours, NEIGHBOURS_SCHEMA)
        .groupBy("low", "high")
        .agg(F.sum("depth").alias("depth"))
    )


def _build_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return (node, is_crowded, size, shingles, parity) for every node in ``candidates``."""

    def compute_set_features(texts: pa.Array) -> pa.StructArray:
        sets = similarity.sets(texts)
        parities = np.zeros((len(texts), PARITY_LONGS), np.uint64)
        long_indices = (sets.values >> 6).view(np.int64) % PARITY_LONGS
        np.bitwise_xor.at(
            parities, (sets.owners(), long_indices), 1 << (sets.values & 63)
        )
        parities = RaggedArray(
            parities.ravel(), np.arange(len(texts) + 1) * PARITY_LONGS
        )
        fields = [sets.lengths, sets.to_arrow(), parities.to_arrow()]
        return pa.StructArray.from_arrays(fields, ["size", "shingles", "parity"])

    candidate_nodes = stage_table(
        candidates.withColumn("node", explode(array("low", "high")))
        .groupBy("node")
        .agg(bool_or(col("low") == col("high")).alias("is_crowded"))
        .join(nodes.select("node", col("first")[ROW_KEY].alias(ROW_KEY)), "node")
    )
    set_features = map_text_batches(
        "text",
        "size long, shingles array<long>, parity array<long>",
        compute_set_features,
    )
    return stage_table(
        texts.join(broadcast_if_small(candidate_nodes), ROW_KEY)
        .dropDuplicates(["node"])
        .select("node", "is_crowded", set_features.alias("set"))
        .select("node", "is_crowded", "set.*")
    )


def _cluster_similar_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Cluster nodes by verifying the best candidates, then those that still span two components."""
    prefix_join = _PrefixFilterJoin.of(sets, similarity)
    nearest = pairs.groupBy("high").agg(max_by("low", struct("depth", -col("low"))))
    best_pairs = (
        nearest.toDF("high", "low").unionByName(prefix_join.central_pairs()).distinct()
    )
    components = connected_components(_confirmed(best_pairs, sets, similarity))

    labelled = _with_component(
        _with_component(pairs, components, "low"), components, "high"
    )
    cross_pairs = labelled.filter("low_component != high_component").select(
        "low", "high"
    )
    remaining_pairs = (
        prefix_join.not_within(cross_pairs)
        .unionByName(prefix_join.pairs_across(components))
        .distinct()
    )
    known_edges = components.select(
        col("component").alias("low"), col("node").alias("high")
    )
    return connected_components(
        _confirmed(remaining_pairs, sets, similarity).unionByName(known_edges)
    )


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    component_column = f"{node}_component"
    joined = rows.join(
        broadcast_if_small(components.toDF(node, component_column)), node, "left"
    )
    return joined.withColumn(component_column, coalesce(component_column, node))


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the (low, high) pairs whose full shingle sets meet the similarity threshold.

    The sets are too wide to broadcast. Adaptive query execution handles skew from hot nodes.
    """

    @arrow_udf("long")
    def intersection_size(left: pa.Array, right: pa.Array) -> pa.Array:
        set_pairs = zip(
            RaggedArray.from_arrow(left).each(),
            RaggedArray.from_arrow(right).each(),
            strict=True,
        )
        return pa.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs],
            pa.int64(),
        )

    shingle_sets = sets.select("node", "shingles")
    return (
        pairs.join(shingle_sets.toDF("low", "one"), "low")
        .join(shingle_sets.toDF("high", "other"), "high")
        .filter(
            similarity.is_reached(
                intersection_size("one", "other"), size("one") + size("other")
            )
        )
        .select("low", "high")
    )


def _find_group_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each digest with exact or near duplicates to the first row of its component."""
    roots = components.select(col("component").alias("node"), "component").distinct()
    members = (
        nodes.join(components.unionByName(roots), "node", "left")
        .filter(col("component").isNotNull() | (col("n_rows") > 1))
        .select("digest", "first", coalesce("component", "node").alias("component"))
    )
    members = stage_table(members)
    representatives = stage_table(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    return stage_table(
        join_lookup(members.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )


@dataclass(frozen=True)
class _PrefixFilterJoin:
    """Exact similarity join over crowded nodes, using prefix and positional filtering.

    Follows Xiao et al., WWW 2008. With shingles sorted by ascending document frequency, two sets'
    overlap is bounded by the number that ``remain`` in either, starting at the first shared one.
    Boilerplate sorts last, so it generates no candidates unless it makes up most of a document.

    Attributes:
        holders: inverted index of (shingle, node, size, remain), limited to prefix shingles:
            those that could be the first one shared with a similar set.
    """

    sets: DataFrame
    holders: DataFrame
    similarity: JaccardSimilarity

    @classmethod
    def of(cls, sets: DataFrame, similarity: JaccardSimilarity) -> Self:
        sets = sets.filter("is_crowded")
        postings = sets.select(explode("shingles").alias("shingle"), "node", "size")
        shared_shingles = postings.groupBy("shingle").count().filter(col("count") > 1)
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        prefix_postings = (
            postings.join(stage_table(shared_shingles), "shingle")
            .withColumn("remain", row_number().over(frequency_window).cast("long"))
            .filter(similarity.is_reached(col("remain"), col("remain") + col("size")))
            .drop("count")
        )
        return cls(sets, stage_table(prefix_postings), similarity)

    def central_pairs(self) -> DataFrame:
        """Pair each node with the most central node containing its most frequent prefix shingle.

        Among edited copies of one text, the most central is the copy closest to the original.
        """
        centrality = struct(2 * col("remain") - col("size"), "node")
        centres = self.holders.groupBy("shingle").agg(
            max_by("node", centrality).alias("centre"), count("*").alias("n_holders")
        )
        return (
            self.holders.join(stage_table(centres.filter("n_holders > 1")), "shingle")
            .filter("node != centre")
            .groupBy("node")
            .agg(max_by("centre", struct("n_holders", "centre")).alias("centre"))
            .selectExpr("least(node, centre) AS low", "greatest(node, centre) AS high")
        )

    def not_within(self, pairs: DataFrame) -> DataFrame:
        """Return pairs with at least one uncrowded node; ``pairs_across`` handles the rest."""
        crowded_nodes = broadcast_if_small(self.sets.select("node", "is_crowded"))
        return (
            pairs.join(crowded_nodes.toDF("low", "one"), "low", "left")
            .join(crowded_nodes.toDF("high", "other"), "high", "left")
            .filter(col("one").isNull() | col("other").isNull())
            .select("low", "high")
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all cross-component pairs of crowded nodes that exact bounds cannot prune.

        Only postings outside a shingle's most frequent component probe the index, so an already
        connected cluster generates no pairs, regardless of its size.
        """
        postings = self._unsettled_holders(components)
        probe_side = postings.filter(~col("is_main")).withColumn(
            "block", explode(sequence(lit(0).cast("long"), col("n_blocks") - 1))
        )
        salted_postings = postings.withColumn(
            "block", pmod(xxhash64("node"), "n_blocks")
        )
        size_sum = col("a.size") + col("b.size")
        # The parities' Hamming distance is a lower bound on the size of the symmetric difference.
        hamming_distance = sum(
            bit_count(col("a.parity")[i].bitwiseXOR(col("b.parity")[i]))
            for i in range(PARITY_LONGS)
        )
        return (
            probe_side.alias("a")
            .join(salted_postings.alias("b"), ["shingle", "block"])
            .filter(
                "a.node_component != b.node_component AND (b.is_main OR a.node < b.node)"
            )
            .filter(self.similarity.is_reached(least("a.remain", "b.remain"), size_sum))
            .filter(
                self.similarity.is_reached((size_sum - hamming_distance) / 2, size_sum)
            )
            .selectExpr(
                "least(a.node, b.node) AS low", "greatest(a.node, b.node) AS high"
            )
        )

    def _unsettled_holders(self, components: DataFrame) -> DataFrame:
        """Return the postings of shingles that occur in more than one component."""
        postings = _with_component(self.holders, components, "node")
        cross_component_shingles = (
            postings.groupBy("shingle", "node_component")
            .agg(count("*").alias("n_holders"), F.min("size").alias("least_size"))
            .groupBy("shingle")
            .agg(
                max_by("node_component", "n_holders").alias("main"),
                ceil(F.sum("n_holders") / HOLDERS_PER_BLOCK).alias("n_blocks"),
                F.min("least_size").alias("least_size"),
                count("*").alias("n_components"),
            )
            .filter("n_components > 1")
        )
        return stage_table(
            postings.join(stage_table(cross_component_shingles), "shingle")
            .filter(
                self.similarity.is_reached(
                    col("remain"), col("size") + col("least_size")
                )
            )
            .withColumn("is_main", col("node_component") == col("main"))
            .join(self.sets.select("node", "parity"), "node")
        )
