"""Sliding-window SimHash fingerprints and exact Hamming distance search."""

from collections.abc import Iterator

import numpy as np

from panelgrade.llm.texts import counts_to_offsets, concat_ranges, split_index_ranges

N_BLOCKS = 4
BLOCK_VALUES = 1 << 16

# Sized so that the bit counters for one step fit in the CPU cache.
WINDOWS_PER_STEP = 4096

PAIRS_PER_STEP = 500_000


def window_fingerprints(
    word_hashes: np.ndarray, window_sizes: list[int]
) -> list[np.ndarray]:
    """Compute the SimHash (bitwise majority) of every word window, one array per window size.

    Each window's 64 bit counts are a difference of prefix sums. Several counters are packed into
    one uint64; carries between them cancel on subtraction, provided each count fits its counter.
    """
    max_size = max(window_sizes, default=1)
    counter_dtype = np.min_scalar_type(max_size)
    fingerprints = [
        np.empty(max(len(word_hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    ]
    step = max(WINDOWS_PER_STEP, max_size)
    for start in range(0, len(word_hashes), step):
        bits = np.unpackbits(
            word_hashes[start : start + step + max_size - 1].view(np.uint8)
        )
        packed = bits.astype(counter_dtype, copy=False).reshape(-1, 64).view(np.uint64)
        prefix_sums = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=prefix_sums[1:])
        for size, output in zip(window_sizes, fingerprints, strict=True):
            end_sums = prefix_sums[size : size + step]
            counts = (end_sums - prefix_sums[: len(end_sums)]).view(counter_dtype)
            output[start : start + step] = np.packbits(counts > size // 2).view(
                np.uint64
            )
    return fingerprints


class HammingIndex:
    """Multi-index hashing of 64-bit fingerprints (Norouzi et al., CVPR 2012).

    Fingerprints within ``radius`` of each other differ by at most ``radius // 4`` bits in at least
    one of their four blocks. Each block is indexed under every value within that distance, so
    exact lookups of a query's four blocks produce no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints, self.radius = fingerprints, radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // N_BLOCKS]
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=BLOCK_VALUES)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (
                    bucket_sizes > 0,
                    counts_to_offsets(bucket_sizes).astype(np.int32),
                    postings,
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, fingerprint) indices of all pairs within the radius. Pairs may repeat."""
        for block, (is_occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self.tables, strict=True
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.intp)
            starts, counts = offsets[keys], offsets[keys + 1] - offsets[keys]
            for batch in (
                slice(*bounds) for bounds in split_index_ranges(counts, PAIRS_PER_STEP)
            ):
                query_ids = np.repeat(hits[batch], counts[batch])
                candidate_ids = postings[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(queries[query_ids] ^ self.prints[candidate_ids])
                    <= self.radius
                )
                if is_match.any():
                    yield query_ids[is_match], candidate_ids[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T
