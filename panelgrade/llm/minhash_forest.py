"""An LSH forest over MinHash signatures (Bawa et al., WWW 2005), stored as sorted rows.

Each tree uses a different rotation of the signature as its key, and sorting by that key makes
documents with long common prefixes adjacent. Documents that share a tree's first levels form a
*region* (an LSH bucket). A region is split level by level, only until its leaves are small enough.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from panelgrade.llm.texts import GOLDEN_RATIO, RaggedArray, coalesce_batches, mix64

# A tree's key is two longs: a hash of the region's levels, and a path with one byte per extra level.
EXTRA_LEVELS = 8

NEIGHBOURS_SCHEMA = "low long, high long, depth long"

ENTRIES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class MinHashForest:
    """Parameters of a MinHash LSH forest.

    Attributes:
        region_depth: the number of MinHash values shared by all documents in a region.
        leaf_size: a region or subtree with more documents than this is split further.
    """

    n_trees: int
    region_depth: int = 5
    leaf_size: int = 6
    seed: int = 0

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-6) -> Self:
        """Size a forest so sets this similar share no region with probability <= ``miss_rate``."""
        tree_miss_rate = max(1 - similarity**cls.region_depth, miss_rate)
        return cls(math.ceil(math.log(miss_rate, tree_miss_rate)))

    def keys(self, sets: RaggedArray) -> pa.Array:
        """Return one (region, path) key per tree for each set of 64-bit hashes."""
        n_hashes = self.n_trees * self.region_depth
        multipliers = (
            mix64(np.arange(n_hashes, dtype=np.uint64) + (self.seed << 32) + 1) | 1
        )
        is_nonempty = sets.lengths > 0
        members = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][is_nonempty]
        signature = np.zeros((n_hashes, len(is_nonempty)), np.uint64)
        for values, multiplier in zip(
            signature, multipliers.astype(np.uint32), strict=True
        ):
            values[is_nonempty] = np.minimum.reduceat(members * multiplier, starts)
        signature = mix64(signature + multipliers[:, None])

        regions = paths = np.zeros((self.n_trees, len(is_nonempty)), np.uint64)
        for level in range(self.region_depth + EXTRA_LEVELS):
            values = np.roll(signature, -level, axis=0)[:: self.region_depth]
            if level < self.region_depth:
                regions = regions * GOLDEN_RATIO + values
            else:
                paths = paths << 8 | values & 0xFF
        fields = [part.T.ravel().view(np.int64) for part in (regions, paths)]
        keys = pa.StructArray.from_arrays(fields, ["region", "path"])
        return pa.ListArray.from_arrays(
            np.arange(len(is_nonempty) + 1) * self.n_trees, keys
        )

    def neighbours(self, entries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``NEIGHBOURS_SCHEMA`` candidate pairs from rows sorted by (region, path, node).

        Each node is paired with the others in its leaf, and with the next node in its region, which
        has the longest common prefix of any following node. This covers all pairs in a single-leaf
        region. Nodes in any other region are flagged as *crowded* by emitting a self-pair, as are
        nodes in a region that may cross a block boundary.
        """
        for block in coalesce_batches(entries, ENTRIES_PER_BLOCK):
            region, path, node = (
                block[name].to_numpy() for name in ("region", "path", "node")
            )
            changed_bits = (path[1:] ^ path[:-1]).view(np.uint64)
            next_prefix_len = sum(
                changed_bits >> 8 * level == 0 for level in range(EXTRA_LEVELS)
            )
            next_prefix_len[region[1:] != region[:-1]] = -1
            leaf_depth = np.zeros(len(node), np.int64)
            for level in range(EXTRA_LEVELS):
                subtree_ids = np.append(0, np.cumsum(next_prefix_len < level))
                leaf_depth += np.bincount(subtree_ids)[subtree_ids] > self.leaf_size

            crowded = np.unique(
                node[(leaf_depth > 0) | np.isin(region, region[[0, -1]])]
            )
            yield pa.record_batch(
                {"low": crowded, "high": crowded, "depth": crowded * 0}
            )
            prefix_len = next_prefix_len
            for offset in range(1, self.leaf_size):
                pair_idx = np.flatnonzero(
                    prefix_len >= (leaf_depth[:-offset] if offset > 1 else 0)
                )
                low, high = np.sort([node[pair_idx], node[pair_idx + offset]], axis=0)
                depth = self.region_depth + prefix_len[pair_idx]
                yield pa.record_batch({"low": low, "high": high, "depth": depth})
                prefix_len = np.minimum(prefix_len[:-1], next_prefix_len[offset:])
