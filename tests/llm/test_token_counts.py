import os
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelgrade.errors import ModelError
from panelgrade.llm import token_counts
from panelgrade.llm.token_counts import (
    BpeMerger,
    State,
    compile_tokenizer,
    with_token_counts,
)
from tests.llm import corpus

FRAGMENTS = [
    *"'''stremvldSa1!é中😀²\u0301\0   \n\t\xa0\x1c\x85",
    *("<|endoftext|>", "<|", "==", "aaaa", " the", "'ll"),
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def counter(folder):
    return compile_tokenizer(folder / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def by_library(folder):
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    return lambda texts: list(
        map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    )


def make_edge_case_texts(n_texts):
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(n_texts)
    ]


def test_counts_match_reference_for_contractions_whitespace_and_special_tokens(
    counter, by_library
):
    texts = [
        *make_edge_case_texts(20_000),
        "a" * 30_001,
        "=" * 3000,
        " " * 3000 + "x",
        "0123456789" * 500,
    ]
    assert counter.count(pa.array(texts)).to_pylist() == by_library(texts)


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text(), max_size=5))
def test_counts_match_reference_for_arbitrary_unicode(counter, by_library, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == by_library(texts)


def test_state_is_preserved_across_slices_and_cache_resets(
    counter, by_library, monkeypatch
):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 5)
    small_cache_merger = BpeMerger(
        counter.merger.ranks, counter.merger.unfinished, max_transitions=7
    )
    texts = make_edge_case_texts(300)
    actual = replace(counter, merger=small_cache_merger).count(pa.array(texts))
    assert actual.to_pylist() == by_library(texts)


@pytest.mark.parametrize("n_chunks", [1, 2, 3, 64, 1001])
def test_prefix_scan_matches_sequential_state_transitions(counter, n_chunks):
    splitter = counter.splitter
    chunks = np.random.default_rng(0).integers(
        0, len(splitter.maps), n_chunks, np.uint8
    )
    states = [State.QUOTE]
    for chunk in chunks[:-1]:
        states.append(splitter.maps[chunk, states[-1]])
    assert splitter.entry_states(chunks, State.QUOTE).tolist() == states


def test_preserves_columns_for_edge_case_rows(spark, counter, by_library):
    docs = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, corpus.EDGE_CASE_ROWS)
    )
    actual = with_token_counts(
        docs.selectExpr("*", "'old' AS n_tokens"), counter
    ).collect()
    assert len(actual) == len(corpus.EDGE_CASE_ROWS)
    assert [row.n_tokens for row in actual] == by_library(
        [row.text or "" for row in actual]
    )
    corpus.assert_clashing_columns_preserved(actual)
    assert with_token_counts(corpus.make_docs_df(spark, []), counter).collect() == []


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ModelError, match="byte-level"):
        compile_tokenizer(folder / "word_bpe_49k.json")
