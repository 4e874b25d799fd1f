"""Shared utilities for slicing, tokenizing and hashing Arrow batches of text."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Intermediate arrays are several times larger than the text; this size keeps them in CPU cache.
SLICE_BYTES = 1 << 19

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def valid_text(column: Column | str) -> Column:
    """Cast to a valid UTF-8 string, replacing nulls with "" and invalid bytes with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def map_text_batches(
    column: Column | str, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of complete, non-null, valid UTF-8 texts."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slice_by_bytes(texts)])

    return process_batch(valid_text(column))


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield one or more slices of about ``n_bytes`` each, without splitting any text."""
    for start, end in split_index_ranges(pc.binary_length(texts).to_numpy(), n_bytes):
        yield texts[start:end]


def split_index_ranges(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges that exceed ``target_size`` by less than their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``n_rows``; the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= n_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


class _ByValue:
    """Serializes a value and its class code with cloudpickle; unpickles as the value itself."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size whose class is defined in this package."""
    return spark.sparkContext.broadcast(_ByValue(model))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


class RaggedArray(NamedTuple):
    """Variable-length lists, one per text. List i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        return cls(
            lists.flatten().to_numpy(),
            counts_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting 64-bit values as Spark's signed longs."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(is_nonempty), self.values.dtype)
        sums[is_nonempty] = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        return sums

    def distinct(self) -> Self:
        """Return a copy with each list deduplicated and sorted in ascending order."""
        sorted_lists = self._replace(values=self.values.copy())
        for values in sorted_lists.each():
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        indices = np.flatnonzero(is_first[:-1])
        return type(self)(
            sorted_lists.values[indices], np.searchsorted(indices, self.offsets)
        )


class TextBatch(NamedTuple):
    """Concatenated UTF-8 texts. Text i is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, texts: pa.Array) -> Self:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenize into maximal runs of bytes that the ``word_bytes`` lookup table maps to 1."""
        in_word = np.frombuffer(self.raw.translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(
            self.raw, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


class Words(NamedTuple):
    """Word spans in ``raw``. Spans ``offsets[i]:offsets[i + 1]`` belong to text i."""

    raw: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))
        hashes = mix64(chunks[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)])
        hashes += self.lengths.view(np.uint64) * GOLDEN_RATIO
        long_word_ids = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
        chunk_sizes = np.minimum(self.lengths[word_ids] - byte_offsets, 8)
        tail_hashes = mix64(
            chunks[self.starts[word_ids] + byte_offsets] & _LOW_BYTES[chunk_sizes]
        )
        hashes[long_word_ids] += RaggedArray(
            mix64(tail_hashes + byte_offsets.view(np.uint64)),
            counts_to_offsets(n_tail_chunks),
        ).sums()
        return RaggedArray(mix64(hashes), self.offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``size`` hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows]
    for shift in range(1, size):
        combined = combined * GOLDEN_RATIO + hashes[shift : shift + n_windows]
    return mix64(combined)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each text's ``size``-word shingles. Shorter texts yield one, or none if they lack words."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], size - 1), 0)
    counts = np.maximum(words.lengths - size + 1, np.minimum(words.lengths, 1))
    starts = words.offsets[:-1] + np.arange(len(counts)) * (size - 1)
    return RaggedArray(
        window_hashes(padded, size)[concat_ranges(starts, counts)],
        counts_to_offsets(counts),
    )
