"""Tests for the predefined queries against the generated tables."""

import os
import re
import zlib
from html import unescape

import pandas as pd
import pytest
from tokenizers import Tokenizer

from panelgrade.llm import queries, queries_sql, rows
from panelgrade.operators import joins
from tests.helpers import assert_matches_sql
from tests.llm.corpus import split_words
from tests.llm.test_line_dedup import brute_force_dedup
from tests.llm.test_mixing import reference_capped_targets


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def per_document(spark, data_dir, table):
    """Run a query, check its schema prefix, and join its rows one-to-one to the documents."""

    def run_query(query, schema_prefix):
        result = query(spark, data_dir)
        assert ", ".join(map(" ".join, result.dtypes)).startswith(schema_prefix)
        actual = result.toPandas()
        docs = table("documents")
        assert sorted(actual.doc_id) == sorted(docs.doc_id)
        return docs.merge(actual, on="doc_id", suffixes=("", "_found")).sort_values(
            "doc_id"
        )

    return run_query


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_near_duplicate_groups(spark, data_dir, monkeypatch, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    actual = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(actual, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)


def test_exact_duplicate_groups(spark, data_dir):
    actual = queries.exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(actual, queries_sql.EXACT_DUPLICATE_GROUPS, data_dir)


def test_source_mix(per_document):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual = per_document(queries.source_mix, schema)
    assert list(actual["size"]) == [len(split_words(text)) for text in actual.text]
    assert (actual.taken <= 3 * actual["size"]).all()
    sizes = dict(actual.groupby("source")["size"].sum())
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}
    targets = reference_capped_targets(sizes, weights)
    assert list(actual.target) == pytest.approx(list(actual.source.map(targets)))
    for name, group in actual.groupby("source"):
        full_copies, remainder = divmod(round(targets[name]), group["size"].sum())
        subset_sums = {0}
        for size in group["size"]:
            subset_sums |= {total + size for total in subset_sums}
        closest_sum = min(
            subset_sums, key=lambda total: (abs(total - remainder), total)
        )
        assert group.taken.sum() == full_copies * group["size"].sum() + closest_sum


def test_predicted_languages(per_document):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    actual = per_document(queries.predicted_languages, schema)
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.99


def test_shard_places(per_document):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint"
    actual = per_document(queries.shard_places, f"{schema}, grown_shard int")
    assert list(actual["size"]) == [len(text.encode()) + 16 for text in actual.text]
    assert list(actual.text_crc32) == [
        zlib.crc32(text.encode()) for text in actual.text
    ]
    assert sorted(zip(actual.slot, actual.shard)) == [
        divmod(n, 40) for n in range(len(actual))
    ]
    assert actual.groupby("text").shard.nunique().max() == 1


def test_benchmark_leaks(per_document, table):
    actual = per_document(
        queries.benchmark_leaks, "doc_id bigint, contaminated boolean"
    )
    items = [item.casefold() for item in table("benchmark").text]
    expected = [
        any(item in text for item in items) for text in map(str.casefold, actual.text)
    ]
    assert list(actual.contaminated) == expected and any(expected)


def test_page_texts(spark, data_dir, table):
    actual = table("pages").merge(
        queries.page_texts(spark, data_dir).toPandas(), how="left"
    )
    for page in actual.itertuples():
        article = page.html.partition("<article>")[2].rpartition("</article>")[0]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_token_counts(per_document):
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    actual = per_document(queries.token_counts, schema)
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encodings = tokenizer.encode_batch(list(actual.text), add_special_tokens=False)
    assert list(actual.n_tokens) == list(map(len, encodings))
    assert (actual.over_limit == (actual.n_tokens > 512)).all()


def test_quality_scores(per_document, table):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = per_document(queries.quality_scores, schema)
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in actual.doc_id
    ]
    held_out = actual[actual.held_out].merge(table("labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95


def test_texts_without_repeats(per_document):
    actual = per_document(queries.texts_without_repeats, "doc_id bigint, text string")
    results = zip(actual.text_found, actual.n_lines_removed, actual.n_bytes_removed)
    assert (
        list(results) == brute_force_dedup(actual.text) and actual.n_lines_removed.any()
    )
