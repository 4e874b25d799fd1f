"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts, counted over all its training texts. A byte is encoded in
the longest context in which it was observed, plus an escape cost for each longer context (method C,
with exclusion). The model is static, so a text's code length is an exact sum over its bytes, and
the predicted language is the one that compresses it best.

A *gram* is a byte n-gram (a context plus the next byte), packed into one integer as a sentinel
1 bit followed by its bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from panelgrade.llm.rows import broadcast_if_small
from panelgrade.llm.texts import (
    SLICE_BYTES,
    RaggedArray,
    TextBatch,
    map_text_batches,
    broadcast_model,
    valid_text,
)
from panelgrade.session import stage_table

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, bits double"

# A packed n-gram of this order uses 57 bits.
MAX_ORDER = 6

# A task flushes its partial counts once it has buffered more n-grams than this.
MAX_GRAMS_PER_TASK = 2_000_000

GramCounts = tuple[np.ndarray, np.ndarray]


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    sentinel = 1 << 8 * n_bytes
    return grams & (sentinel - 1) | sentinel


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_keys``, and the indices of the matches."""
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    is_found = sorted_keys[indices] == queries
    return is_found, indices[is_found]


def _iter_longest_grams(texts: TextBatch, order: int) -> Iterator[RaggedArray]:
    """Yield, in slices, each byte with up to ``order`` preceding bytes from the same text."""
    byte_windows = np.ndarray(len(texts.raw), ">i8", bytes(7) + texts.raw, strides=(1,))
    for start in range(0, len(texts.raw), 2 * SLICE_BYTES):
        grams = _last_bytes(
            byte_windows[start : start + 2 * SLICE_BYTES].astype(np.int64), order + 1
        )
        offsets = texts.offsets - start
        for context_len in range(order):
            indices = offsets[:-1] + context_len
            indices = indices[
                (indices >= 0) & (indices < np.minimum(offsets[1:], len(grams)))
            ]
            grams[indices] = _last_bytes(grams[indices], context_len + 1)
        yield RaggedArray(grams, np.clip(offsets, 0, len(grams)))


@dataclass(frozen=True)
class ContextTree:
    """Static PPM statistics for one language, stored as code lengths in bits.

    Attributes:
        escape_bits: the escape cost of each context, minus the bits saved in the next shorter
            context by excluding the bytes that this one would have encoded.
    """

    order: int
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, order: int, grams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a tree from counts. ``grams`` must be ascending and include all their suffixes."""
        contexts, context_idx, n_successors = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + n_successors
        probs = counts / totals[context_idx]
        backoff_probs = np.full(len(grams), 1 / 256)
        for depth in range(1, order + 1):
            is_at_depth = grams >> 8 * (depth + 1) == 1
            suffix_idx = np.searchsorted(grams, _last_bytes(grams[is_at_depth], depth))
            backoff_probs[is_at_depth] = probs[suffix_idx]
        # No probability mass remains if all 256 bytes are excluded, but such a context never escapes.
        remaining_mass = np.maximum(1 - np.bincount(context_idx, backoff_probs), 1e-300)
        escape_bits = np.log2(totals / n_successors * remaining_mass)
        return cls(order, grams, -np.log2(probs), contexts, escape_bits)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        is_unmatched = np.ones(len(grams), bool)
        for depth in range(self.order, -1, -1):
            active_idx = np.flatnonzero(is_unmatched & (grams >> 8 * (depth + 1) > 0))
            suffixes = _last_bytes(grams[active_idx], depth + 1)
            is_seen, gram_idx = _search_sorted(self.grams, suffixes)
            bits[active_idx[is_seen]] += self.gram_bits[gram_idx]
            is_unmatched[active_idx[is_seen]] = False
            is_escape, context_idx = _search_sorted(
                self.contexts, suffixes[~is_seen] >> 8
            )
            bits[active_idx[~is_seen][is_escape]] += self.escape_bits[context_idx]
        return bits + 8 * is_unmatched


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams in _iter_longest_grams(TextBatch.from_arrow(texts), self.order):
            encoded = pa.array(grams.values).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            gram_idx = encoded.indices.to_numpy()
            # Lookups are several times faster when the n-grams are sorted.
            distinct, inverse = np.unique(distinct, return_inverse=True)
            gram_idx = inverse[gram_idx]
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += RaggedArray(
                    tree.code_lengths(distinct)[gram_idx], grams.offsets
                ).sums()
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``PREDICTION_SCHEMA`` struct for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.trees:
            bits = self.code_lengths(texts)[has_letter]
            labels[has_letter] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            min_bits[has_letter] = bits.min(axis=1)
            scores[has_letter] = 1 / np.exp2(min_bits[has_letter, None] - bits).sum(
                axis=1
            )
        fields = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(min_bits, mask=scores == 0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits"])


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on all texts with a language label.

    Rows with a null language, or a null or empty text, are ignored; duplicate rows count each time.
    The model is pruned to at most ``max_grams`` n-grams, not counting unigrams. That budget is
    split evenly across languages and depths, and enforced with a minimum frequency threshold.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    counts = stage_table(
        docs.select(
            col(language_column).cast("string").alias("lang"),
            valid_text(text_column).alias("text"),
        )
        .filter(col("lang").isNotNull())
        .mapInArrow(
            partial(_count_grams, order=order), "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    is_unigram = shiftright("gram", 8) == 1
    lang_sizes = stage_table(
        counts.filter(is_unigram).groupBy("lang").agg(F.sum("n").alias("size"))
    )
    min_frequency = lang_sizes.count() * order / max_grams
    pruned_counts = (
        counts.join(broadcast_if_small(lang_sizes), "lang")
        .filter(is_unigram | (col("n") >= col("size") * min_frequency))
        .drop("size")
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for language in sorted(pruned_counts["lang"].unique().to_pylist()):
        _, grams, totals = pruned_counts.filter(
            pc.equal(pruned_counts["lang"], language)
        ).columns
        trees[language] = ContextTree.from_counts(
            order, grams.to_numpy(), totals.to_numpy()
        )
    return LanguageModel(order, trees)


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` (uniform prior) and its code length in ``bits``.

    Texts are scored in full, without truncation. Ties go to the first language by name. A text that
    is null or has no letters gets ``und`` with score 0 and null bits, as does every text if the
    model has no languages. Rows are scored independently, so duplicates are preserved and empty
    input gives empty output. Existing columns with these three names are overwritten; no other
    column is changed, and only the text column is read.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction = map_text_batches(
        text_column, PREDICTION_SCHEMA, lambda texts: model_bc.value.predict(texts)
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits")}
    )


def _count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task before the shuffle."""
    buffer: dict[str, GramCounts] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = TextBatch.from_arrow(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for grams in _iter_longest_grams(texts, order):
                counts = np.unique(grams.values, return_counts=True)
                buffer[language] = (
                    _add_counts([buffer[language], counts])
                    if language in buffer
                    else counts
                )
                if (
                    sum(len(distinct) for distinct, _ in buffer.values())
                    > MAX_GRAMS_PER_TASK
                ):
                    yield from _with_suffixes(buffer, order)
                    buffer = {}
    yield from _with_suffixes(buffer, order)


def _add_counts(partial_counts: list[GramCounts]) -> GramCounts:
    grams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    distinct, gram_idx = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(gram_idx, counts).astype(np.int64)


def _with_suffixes(
    counts_by_lang: dict[str, GramCounts], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts for all orders, since each occurrence of an n-gram also counts for its suffixes."""
    for language, (longest_grams, counts) in counts_by_lang.items():
        by_length = []
        for n_bytes in range(1, order + 2):
            has_suffix = longest_grams >> 8 * n_bytes > 0
            by_length.append(
                (_last_bytes(longest_grams[has_suffix], n_bytes), counts[has_suffix])
            )
        grams, totals = _add_counts(by_length)
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(grams)), "gram": grams, "n": totals}
        )
