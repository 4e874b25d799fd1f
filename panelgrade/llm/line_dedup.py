"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum.
Boundaries depend only on nearby lines, so a passage is split the same way wherever it appears.
Local minima are never adjacent, so chunks have at least two lines. Only chunks with a duplicate
hash have their bytes shuffled and compared. The first occurrence of each chunk is kept.

The chunks at either end of a passage include surrounding lines, which vary between texts. To handle
this, the shortest passages starting and ending at each line are also treated as chunks. These cover
any longer passage, so a duplicate passage of whole lines is removed entirely, regardless of chunk
boundaries. Lines are never split: a passage that is only part of a line is kept.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from panelgrade.llm.rows import ROW_KEY, row_key
from panelgrade.llm.texts import map_text_batches, valid_text
from panelgrade.operators.joins import join_lookup
from panelgrade.session import stage_table

# A Mersenne prime and a base for the polynomial rolling hash.
MODULUS = (1 << 61) - 1
BASE = 1_000_003

CHUNKS_SCHEMA = "array<struct<start: int, end: int, hash: long>>"
_CHUNKS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "hash": pa.int64()})
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunking texts. Lines are split on line feeds, and blank lines are not counted.

    Attributes:
        window: the rolling hash window size, in lines.
        passage_words, passage_lines: a run of lines is a passage if it has more than
            ``passage_words`` words or at least ``passage_lines`` lines. Each line is in at most
            ``2 * passage_lines`` shortest passages, which bounds the number of bytes compared.
        hash_bits: the width of a chunk's hash. Affects performance but never the result.
    """

    window: int = 2
    passage_words: int = 50
    passage_lines: int = 8
    hash_bits: int = 63

    def spans(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the byte range of each chunk in a text, excluding its trailing line feed."""
        all_lines = text.split(b"\n")
        all_offsets = accumulate((len(line) + 1 for line in all_lines), initial=0)
        offsets = [
            offset for offset, line in zip(all_offsets, all_lines) if line.strip()
        ]
        lines = list(filter(bytes.strip, all_lines))
        for start, end in sorted(
            {*self.between_boundaries(lines), *self.shortest_passages(lines)}
        ):
            yield offsets[start], offsets[end - 1] + len(lines[end - 1])

    def between_boundaries(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the line ranges between rolling hash boundaries, or nothing for a single line."""
        if len(lines) > 1:
            hashes = self._rolling_hashes(list(map(xxh3_64_intdigest, lines)))
            candidates = range(1, len(lines) - 2)
            boundaries = [
                i + 1 for i in candidates if hashes[i - 1] > hashes[i] <= hashes[i + 1]
            ]
            yield from pairwise([0, *boundaries, len(lines)])

    def shortest_passages(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the line ranges of the shortest passages that start or end at each line."""
        word_counts = (len(line.split(maxsplit=self.passage_words)) for line in lines)
        word_offsets = list(accumulate(word_counts, initial=0))
        for i, word_offset in enumerate(word_offsets):
            start = bisect_left(word_offsets, word_offset - self.passage_words) - 1
            end = bisect_right(word_offsets, word_offset + self.passage_words)
            start = max(start, i - self.passage_lines)
            end = min(end, i + self.passage_lines)
            if start >= 0:
                yield start, i
            if end <= len(lines):
                yield i, end

    def _rolling_hashes(self, line_hashes: list[int]) -> list[int]:
        outgoing_factor = pow(BASE, self.window, MODULUS)
        hashes = [0]
        for incoming, outgoing in zip(line_hashes, [0] * self.window + line_hashes):
            hashes.append(
                (hashes[-1] * BASE + incoming - outgoing * outgoing_factor) % MODULUS
            )
        return hashes[1:]

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Return each text's chunks as a ``CHUNKS_SCHEMA`` array."""
        return pa.array(
            map(self._hashed, texts.cast(pa.large_binary()).to_pylist()),
            _CHUNKS_ARROW_TYPE,
        )

    def _hashed(self, text: bytes) -> list[tuple[int, int, int]]:
        return [
            (start, end, xxh3_64_intdigest(text[start:end]) >> 64 - self.hash_bits)
            for start, end in self.spans(text)
        ]


def find_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row key and byte range (start, end) of each exact duplicate of an earlier chunk.

    Occurrences are ordered by id, with nulls last, and then by their offset in the text.
    """
    key = row_key(docs, id_column)
    chunks = stage_table(
        docs.select(
            key, inline(map_text_batches(text_column, CHUNKS_SCHEMA, chunking.chunks))
        )
    )
    duplicate_hashes = stage_table(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = stage_table(
        join_lookup(chunks, duplicate_hashes, ["hash"], "left_semi")
    )

    # Extract the chunk bytes before exploding, to avoid copying a long text once per chunk.
    spans_with_bytes = transform(
        "spans",
        lambda span: span.withField(
            "bytes", substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    span_keys = [ROW_KEY, "start", "end"]
    first_occurrences = (
        _with_spans(docs, id_column, candidates, "inner")
        .withColumn("text", valid_text(col("row")[text_column]).cast("binary"))
        .select(ROW_KEY, inline(spans_with_bytes))
        .groupBy("hash", "bytes")
        .agg(F.min(struct(*span_keys)).alias("first"))
        .select("first.*")
    )
    return (
        candidates.select(*span_keys)
        .distinct()
        .join(first_occurrences, span_keys, "left_anti")
    )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove chunks found by ``find_repeated_chunks``, and add n_lines_removed and n_bytes_removed.

    Texts are chunked in full, and duplicates within a text are also removed. Every row is returned,
    with an empty text if all its content was removed; null and empty texts are unchanged. Rows that
    are identical in all columns count as one document and get the same result, while other rows
    sharing an id are ordered by a hash. Empty input gives empty output. Existing columns with the
    same names as the added ones are overwritten, and all others are preserved.
    """
    duplicate_spans = find_repeated_chunks(docs, chunking, id_column, text_column)
    text = col("row")[text_column]

    @arrow_udf("text string, n_lines long, n_bytes long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = map(
            _remove_spans, texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
        )
        fields = {"text": pa.string(), "n_lines": pa.int64(), "n_bytes": pa.int64()}
        return pa.array(results, pa.struct(fields))

    # Texts without duplicate chunks are not sent to the Python worker.
    deduplicated = remove_spans_udf(
        when(col("spans").isNotNull(), valid_text(text)), "spans"
    )
    metrics = {
        "n_lines_removed": coalesce("shortened.n_lines", lit(0)),
        "n_bytes_removed": coalesce("shortened.n_bytes", lit(0)),
    }
    columns = {
        name: col("row")[name] for name in docs.columns if name.lower() not in metrics
    }
    columns |= {text_column: coalesce("shortened.text", text)} | metrics
    return (
        _with_spans(docs, id_column, duplicate_spans, "left")
        .withColumn("shortened", deduplicated)
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def _with_spans(
    docs: DataFrame, id_column: str, chunks: DataFrame, how: str
) -> DataFrame:
    """Join each document, as its key and a ``row`` struct, with the ``spans`` of its chunks.

    The join key depends on every column, so all such joins in a plan need the same shuffle of the
    documents, which Spark runs once. An implicit cast in the join would trigger another shuffle.
    """
    key = row_key(docs, id_column).cast(chunks.schema[ROW_KEY].dataType).alias(ROW_KEY)
    rows = docs.repartition(key).select(key, struct("*").alias("row"))
    span = struct(*(name for name in chunks.columns if name != ROW_KEY))
    return rows.join(
        chunks.groupBy(ROW_KEY).agg(collect_set(span).alias("spans")), ROW_KEY, how
    )


def _remove_spans(
    text: bytes | None, spans: list[dict] | None
) -> tuple[str, int, int] | None:
    """Return the text without the lines in ``spans``, and the number of lines and bytes removed."""
    if text is None:
        return None
    terminated_text = text + b"\n"
    parts, offset = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        parts.append(terminated_text[offset:start])
        offset = max(offset, end + 1)
    remaining_text = b"".join(parts) + terminated_text[offset:]
    n_lines_removed = terminated_text.count(b"\n") - remaining_text.count(b"\n")
    return (
        remaining_text[:-1].decode(),
        n_lines_removed,
        len(text) - len(remaining_text[:-1]),
    )
