import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelgrade.llm.texts import (
    TextBatch,
    coalesce_batches,
    shingles,
    slice_by_bytes,
    valid_text,
)
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("ab é\0\t\n\x0b\xa0", max_size=60), max_size=8)


def assert_one_to_one(keys, hashes):
    assert (
        len(set(keys)) == len(set(hashes)) == len(set(zip(keys, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = TextBatch.from_arrow(pa.array(["skipped", *texts])[1:]).words().hashes()
    expected = [split_words(text) for text in texts]
    assert actual.lengths.tolist() == list(map(len, expected))
    assert_one_to_one(sum(expected, []), actual.values.tolist())


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, size):
    actual = shingles(
        TextBatch.from_arrow(pa.array(texts, pa.string())).words().hashes(), size
    )
    expected = [
        [
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(split_words, texts)
    ]
    assert_one_to_one(sum(expected, []), actual.values.tolist())
    assert actual.distinct().lengths.tolist() == [
        len(set(ngrams)) for ngrams in expected
    ]


def test_slice_by_bytes_never_splits_a_text():
    texts = ["a" * 3, "", "b" * 50, "c" * 9, "d", ""]
    parts = [part.to_pylist() for part in slice_by_bytes(pa.array(texts), 10)]
    assert len(parts) > 1 and sum(parts, []) == texts


def test_coalesce_batches_preserves_rows_and_order():
    batches = [pa.record_batch({"n": np.arange(n, n + 3)}) for n in range(0, 15, 3)]
    coalesced = [batch["n"].to_pylist() for batch in coalesce_batches(batches, 5)]
    assert list(map(len, coalesced)) == [6, 6, 3] and sum(coalesced, []) == list(
        range(15)
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert invalid_df.select(valid_text("text")).first()[0] == "a\ufffdb"
