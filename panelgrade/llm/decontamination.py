"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

For each item size, a window slides over the document one word at a time. Its SimHash fingerprint
is looked up block by block in an index of item fingerprints, which returns all matches within a
Hamming radius. Each candidate is then verified by computing the exact weighted fraction of the
item's shingles contained in the window. Documents are scanned in place and never shuffled.

Words are case-folded runs of letters and digits, so matching ignores punctuation and formatting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from panelgrade.llm.rows import ROW_KEY, broadcast_if_small, row_key
from panelgrade.llm.simhash import HammingIndex, window_fingerprints
from panelgrade.llm.texts import (
    RaggedArray,
    TextBatch,
    Words,
    mix64,
    counts_to_offsets,
    map_text_batches,
    concat_ranges,
    split_index_ranges,
    broadcast_model,
    valid_text,
    window_hashes,
)
from panelgrade.session import stage_table

LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)

# Indexing this much benchmark text takes tens of megabytes of memory.
MAX_INDEXED_BYTES = 8 << 20

SHINGLES_PER_STEP = 500_000

_WORD_BYTES = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    Attributes:
        shingle_words: the number of words per shingle. Shorter items are skipped because they
            would match by chance.
        min_similarity: the minimum fraction of an item's distinct shingles a window must contain.
            Shingles are weighted by byte length, so runs of short words count for less.
        radius: the maximum Hamming distance between the 64-bit fingerprints of a candidate pair.
        size_digits: window sizes are rounded down to this many significant bits to limit the
            number of distinct sizes.
        windows_per_item: the number of evenly spaced windows indexed per item. A full copy contains
            all of them, and a copy truncated at the start or end still contains one.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    size_digits: int = 3
    windows_per_item: int = 4

    def window_size(self, n_words: int) -> int:
        """Return the item length minus the words a truncated copy may omit, rounded down."""
        n_shingles = max(n_words - self.shingle_words + 1, 0)
        n_words -= n_shingles - math.ceil(self.min_similarity * n_shingles)
        n_dropped_bits = max(n_words.bit_length() - self.size_digits, 0)
        return n_words >> n_dropped_bits << n_dropped_bits


def _tokenize_words(texts: pa.Array) -> Words:
    casefolded = pa.array(
        [text.casefold() for text in texts.to_pylist()], pa.large_string()
    )
    normalized = pc.replace_substring_regex(
        casefolded, r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " "
    )
    return TextBatch.from_arrow(normalized).words(_WORD_BYTES)


class ItemIndex:
    """Index of benchmark items, storing window fingerprints by size and weighted shingles."""

    def __init__(self, ids: pa.Array, texts: pa.Array, config: MatchConfig):
        words = _tokenize_words(texts)
        hashes = words.hashes()
        self.ids = ids
        self.matching = config
        self.n_words = hashes.lengths

        n_shingles = np.maximum(self.n_words - config.shingle_words + 1, 0)
        positions = concat_ranges(hashes.offsets[:-1], n_shingles)
        item_idx = np.repeat(np.arange(len(ids)), n_shingles)
        shingle_hashes = window_hashes(hashes.values, config.shingle_words)[positions]
        self.shingles, unique_idx = np.unique(
            self._of_item(shingle_hashes, item_idx), return_index=True
        )
        byte_offsets = counts_to_offsets(words.lengths)
        weights = (
            byte_offsets[positions + config.shingle_words] - byte_offsets[positions]
        )
        self.weights = weights[unique_idx].astype(np.int32)
        self.total_weights = np.bincount(item_idx[unique_idx], self.weights, len(ids))

        self.windows: dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]] = {}
        sizes = np.array(list(map(config.window_size, self.n_words.tolist())), np.int64)
        for size in np.unique(sizes[n_shingles > 0]).tolist():
            items = np.flatnonzero((sizes == size) & (n_shingles > 0))
            word_hashes = hashes.values[
                concat_ranges(hashes.offsets[items], self.n_words[items])
            ]
            max_offsets = self.n_words[items] - size
            n_windows = np.minimum(max_offsets + 1, config.windows_per_item)
            window_item = np.repeat(np.arange(len(items)), n_windows)
            offsets = (
                concat_ranges(0, n_windows)
                * max_offsets[window_item]
                // np.maximum(n_windows[window_item] - 1, 1)
            )
            starts = counts_to_offsets(self.n_words[items])[window_item] + offsets
            (fingerprints,) = window_fingerprints(word_hashes, [size])
            index = HammingIndex(fingerprints[starts], config.radius)
            self.windows[size] = index, items[window_item], offsets

    @staticmethod
    def _of_item(shingle_hashes: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        return shingle_hashes + mix64(item_idx.view(np.uint64))

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's earliest best-matching window per item, as ``LEAKS_SCHEMA``."""
        words = _tokenize_words(texts).hashes()
        shingle_hashes = window_hashes(words.values, self.matching.shingle_words)
        best: list[dict[int, tuple[float, int, int]]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in self._candidates(words):
            similarity = self._similarities(shingle_hashes, item_idx, start, end)
            for i in np.flatnonzero(similarity >= self.matching.min_similarity):
                match = (
                    -similarity[i],
                    start[i] - words.offsets[text_idx[i]],
                    end[i] - start[i],
                )
                best[text_idx[i]][item_idx[i]] = min(
                    match, best[text_idx[i]].get(item_idx[i], match)
                )
        leaks = [
            (item_idx, *match)
            for by_item in best
            for item_idx, match in sorted(by_item.items())
        ]
        item_idx, neg_similarity, first_word, n_words = (
            np.array(leaks, np.float64).reshape(-1, 4).T
        )
        fields = {
            "item_id": self.ids.take(item_idx.astype(np.int64)),
            "first_word": first_word.astype(np.int64),
            "n_words": n_words.astype(np.int64),
            "similarity": -neg_similarity,
        }
        match = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(counts_to_offsets(list(map(len, best))), match)

    def _candidates(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield batches of text index, item index, and start and end word of the full item span."""
        all_fingerprints = window_fingerprints(words.values, list(self.windows))
        for (size, (index, items, offsets)), fingerprints in zip(
            self.windows.items(), all_fingerprints
        ):
            for window_start, window_idx in index.search(fingerprints):
                text_idx = (
                    np.searchsorted(words.offsets, window_start + size // 2, "right")
                    - 1
                )
                item_idx = items[window_idx]
                start = window_start - offsets[window_idx]
                text_span = words.offsets[text_idx], words.offsets[text_idx + 1]
                span = np.clip([start, start + self.n_words[item_idx]], *text_span)
                candidates = np.unique([text_idx, item_idx, *span], axis=1)
                for bounds in split_index_ranges(
                    candidates[3] - candidates[2], SHINGLES_PER_STEP
                ):
                    yield candidates[:, slice(*bounds)]

    def _similarities(
        self,
        shingle_hashes: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        n_shingles = np.maximum(end - start - self.matching.shingle_words + 1, 0)
        candidate = np.repeat(np.arange(len(item_idx)), n_shingles)
        keys = self._of_item(
            shingle_hashes[concat_ranges(start, n_shingles)], item_idx[candidate]
        )
        positions = np.minimum(
            np.searchsorted(self.shingles, keys), len(self.shingles) - 1
        )
        shared = (candidate * len(self.shingles) + positions)[
            self.shingles[positions] == keys
        ]
        candidate, positions = np.divmod(np.unique(shared), len(self.shingles))
        return (
            np.bincount(candidate, self.weights[positions], len(item_idx))
            / self.total_weights[item_idx]
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row key, id, item_id, first_word, n_words and similarity of each row-item match.

    ``benchmark`` has item_id and text. It is indexed in chunks of about ``max_indexed_bytes``,
    with one scan of the documents per chunk, so it can be of any size.

    Texts are searched in full. Null and empty texts never match. Null ids are preserved, and
    duplicate rows or items are reported once. The result is empty if either input is empty. Other
    columns are not returned.
    """
    items = benchmark.select(
        col("item_id").cast("long"), valid_text("text").alias("text")
    )
    items = stage_table(items.distinct())
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_chunks = math.ceil(n_bytes / max_indexed_bytes)

    def find_chunk_leaks(chunk_idx: int) -> DataFrame:
        chunk = items.filter(
            pmod(xxhash64(*items.columns), lit(n_chunks)) == chunk_idx
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in chunk.columns)
        index = broadcast_model(docs.sparkSession, ItemIndex(ids, texts, config))
        leaks = map_text_batches(
            text_column, LEAKS_SCHEMA, lambda texts: index.value.leaks(texts)
        )
        matches = stage_table(docs.select(row_key(docs, id_column), inline(leaks)))
        index.unpersist()
        return matches

    matches = reduce(DataFrame.union, map(find_chunk_leaks, range(n_chunks))).distinct()
    return matches.withColumn(id_column, col(ROW_KEY)["id"])


def summarize_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, contaminated flag, n_items and most similar leak, if any.

    Ties are broken by earliest position in the text. See ``find_leaks`` for other edge cases.
    """
    leaks = find_leaks(
        docs, benchmark, config, id_column=id_column, text_column=text_column
    )
    match_columns = ["first_word", "n_words", "item_id", "similarity"]
    best_match = F.min(struct(-col("similarity"), *match_columns))
    by_row = leaks.groupBy(ROW_KEY).agg(
        count("*").alias("n_items"), best_match.alias("closest")
    )
    return (
        docs.select(row_key(docs, id_column))
        .join(broadcast_if_small(stage_table(by_row)), ROW_KEY, "left")
        .select(
            col(ROW_KEY)["id"].alias(id_column),
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            *(f"closest.{name}" for name in match_columns),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with no ``find_leaks`` matches, preserving all columns and duplicates."""
    leaks = find_leaks(
        docs, benchmark, config, id_column=id_column, text_column=text_column
    )
    contaminated_keys = broadcast_if_small(
        stage_table(leaks.select(ROW_KEY).distinct())
    )
    keyed_docs = docs.select(row_key(docs, id_column), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, ROW_KEY, "left_anti").select("row.*")
