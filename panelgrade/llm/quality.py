"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each text is a sparse vector of n-grams over raw words, word shapes and repetition flags. The last
two generalise to unseen words, since all-caps text, symbol runs, repeated words and repeated
phrases look the same in any vocabulary. Each task runs follow-the-regularised-leader updates on
its partition of the examples, and Spark averages the resulting weights. Scoring takes one sparse
dot product.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, pmod, xxhash64

from panelgrade.functions.samples import SEED
from panelgrade.llm.texts import (
    RaggedArray,
    TextBatch,
    Words,
    mix64,
    map_text_batches,
    broadcast_model,
    shingles,
    slice_by_bytes,
    valid_text,
    window_hashes,
)
from panelgrade.session import stage_table

# A word is flagged if it ends an n-gram of this length that occurred earlier in the same text.
LOOP_WORDS = 4

# Byte classes for word shapes: lowercase, uppercase, digits and non-ASCII each share one class.
_BYTE_SHAPES = np.minimum(np.arange(256, dtype=np.uint64), 128)
for _first, _last in (b"az", b"AZ", b"09"):
    _BYTE_SHAPES[_first : _last + 1] = _first


class SparseRows(NamedTuple):
    """A sparse vector per text."""

    indices: RaggedArray
    values: RaggedArray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that maps n-grams of up to ``max_words`` words to 2 ** ``bits`` features.

    Each value is sqrt(feature count / word count), so that a vector's norm does not depend on
    the length of the text.
    """

    max_words: int = 2
    bits: int = 20

    def vectors(self, texts: pa.Array) -> SparseRows:
        words = TextBatch.from_arrow(texts).words()
        word_hashes = words.hashes()
        packed_keys = []
        for tokens in (
            word_hashes,
            _hash_word_shapes(words),
            _hash_repetition_flags(word_hashes),
        ):
            for n_words in range(1, self.max_words + 1):
                ngrams = shingles(tokens, n_words)
                feature_ids = (ngrams.values >> 64 - self.bits).view(np.int64)
                packed_keys.append(ngrams.owners() << self.bits | feature_ids)
        packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        text_indices = packed_keys >> self.bits
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        values = np.sqrt(counts / word_hashes.lengths[text_indices]).astype(np.float32)
        indices = (packed_keys & (1 << self.bits) - 1).astype(np.int32)
        return SparseRows(RaggedArray(indices, offsets), RaggedArray(values, offsets))


def _hash_word_shapes(words: Words) -> RaggedArray:
    """Hash each word's first and last byte classes and its bucketed length."""
    data = np.frombuffer(words.raw, np.uint8)
    shapes = _BYTE_SHAPES[data[words.starts]] << 8
    shapes |= _BYTE_SHAPES[data[words.starts + words.lengths - 1]] << 16
    shapes |= np.minimum(words.lengths >> 2, 7).view(np.uint64)
    return RaggedArray(mix64(shapes), words.offsets)


def _hash_repetition_flags(word_hashes: RaggedArray) -> RaggedArray:
    """Hash whether each word repeats the previous word and whether it ends a repeated n-gram."""
    flags = np.full(len(word_hashes.values), 1 << 24, np.uint64)
    salted_hashes = word_hashes.values + mix64(word_hashes.owners().view(np.uint64))
    flags[1:] |= salted_hashes[1:] == salted_hashes[:-1]
    ngram_ids = (
        pa.array(window_hashes(salted_hashes, LOOP_WORDS))
        .dictionary_encode()
        .indices.to_numpy()
    )
    flags[LOOP_WORDS:][ngram_ids[1:] <= np.maximum.accumulate(ngram_ids)[:-1]] |= 2
    return RaggedArray(mix64(flags), word_hashes.offsets)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature, followed by the intercept."""

    features: HashedNgrams
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        indices, values = self.features.vectors(texts)
        products = RaggedArray(
            self.weights[indices.values] * values.values, values.offsets
        )
        return pa.array(_sigmoid(products.sums() + self.weights[-1]))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with a learning rate per feature (McMahan et al., KDD 2013, algorithm 1)."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 1.0
    epochs: int = 4

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], n_weights: int
    ) -> np.ndarray:
        """Return the weights after ``epochs`` passes over (indices, values, label) examples."""
        z = np.zeros(n_weights)
        grad_sq_sums = np.zeros(n_weights)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                z_active = z[indices]
                grad_sq_sum = grad_sq_sums[indices]
                weights = self._leader(z_active, grad_sq_sum)
                gradient = (_sigmoid((weights * values).sum()) - label) * values
                new_grad_sq_sum = grad_sq_sum + gradient**2
                sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha
                z[indices], grad_sq_sums[indices] = (
                    z_active + gradient - sigma * weights,
                    new_grad_sq_sum,
                )
        return self._leader(z, grad_sq_sums)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityTrainer:
    """Trains a ``QualityModel``. The result is deterministic regardless of input partitioning.

    Attributes:
        max_examples: maximum number of labelled ids in the seeded training sample.
        bytes_per_task: approximate bytes of text that each task trains on.
    """

    features: HashedNgrams = HashedNgrams()
    optimizer: Ftrl = Ftrl()
    max_examples: int = 50_000
    bytes_per_task: int = 8 << 20
    seed: int = SEED

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Fit on the documents whose id has a label of 0 or 1.

        Null ids and other labels are ignored, and multiple labels for an id are averaged. Rows are
        deduplicated and null text is treated as empty. With no examples, every score is 0.5.
        """
        doc_id = col(id_column).alias("id")
        label = col(label_column).cast("double")
        texts = docs.select(doc_id, valid_text(text_column).alias("text"))
        sample = (
            labels.filter(label.isin(0, 1))
            .groupBy(doc_id)
            .agg(avg(label).alias("label"))
            .join(texts.select("id").distinct(), "id", "left_semi")
            .orderBy(xxhash64(lit(self.seed), "id"), "id")
            .limit(self.max_examples)
        )
        example_hash = xxhash64(lit(self.seed), "id", "text").alias("draw")
        examples = stage_table(
            texts.join(broadcast(sample), "id").select(example_hash, "text", "label")
        )
        n_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
        fit_partition = partial(_fit_partition, self.features, self.optimizer)
        totals = (
            examples.dropDuplicates(["draw"])
            .withColumn(
                "part", pmod("draw", lit(math.ceil(n_bytes / self.bytes_per_task)))
            )
            .groupBy("part")
            .applyInArrow(
                lambda part: fit_partition(part), "feature long, total double"
            )
            .groupBy("feature")
            .agg(
                F.sum(col("total").cast("decimal(28, 12)"))
                .cast("double")
                .alias("total")
            )
            .toArrow()
        )
        sums = np.zeros((1 << self.features.bits) + 2)
        sums[totals["feature"].to_numpy()] = totals["total"].to_numpy()
        return QualityModel(self.features, sums[:-1] / max(sums[-1], 1))


def _fit_partition(features: HashedNgrams, optimizer: Ftrl, part: pa.Table) -> pa.Table:
    """Fit one partition and return its weights times its example count, followed by the count."""
    part = part.sort_by("draw")
    intercept_index = np.int32(1 << features.bits)
    labels = iter(part["label"].to_pylist())
    examples = [
        (
            np.append(indices, intercept_index),
            np.append(values, np.float32(1)),
            next(labels),
        )
        for rows in map(features.vectors, slice_by_bytes(part["text"].combine_chunks()))
        for indices, values in zip(rows.indices.each(), rows.values.each(), strict=True)
    ]
    totals = np.append(optimizer.fit(examples, intercept_index + 1), 1) * len(examples)
    nonzero_indices = np.flatnonzero(totals)
    return pa.table({"feature": nonzero_indices, "total": totals[nonzero_indices]})


def with_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if score >= 0.5, else 0).

    Texts are never truncated. A text that is null or has no words is scored by the intercept alone.
    Rows are scored independently, so duplicates are preserved and empty input returns no rows.
    Existing columns with either name are replaced; no other non-text column is read or changed.
    """
    score = _score(docs, model, text_column)
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose ``with_quality`` score is at least ``min_score``."""
    return docs.filter(_score(docs, model, text_column) >= min_score)


def _score(docs: DataFrame, model: QualityModel, text_column: str) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_text_batches(
        text_column, "double", lambda texts: model_broadcast.value.scores(texts)
    )
