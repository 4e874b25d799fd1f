import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelgrade.llm.mixing import MixConfig, fit_budget, mix_sources, plan_mix
from tests.llm import corpus


def reference_capped_targets(sizes, weights, max_copies=3):
    """Allocate the budget by weight, redistributing the excess until no target exceeds its cap."""
    targets, budget, uncapped = {}, sum(sizes.values()), set(sizes)
    while uncapped:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name
            for name in uncapped
            if per_weight * weights[name] > max_copies * sizes[name]
        }
        if not over_cap:
            return targets | {name: per_weight * weights[name] for name in uncapped}
        targets |= {name: max_copies * sizes[name] for name in over_cap}
        uncapped -= over_cap
    return targets


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum(histogram, data):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    sampled_counts = fit_budget(lengths, counts, budget, random.Random(0))
    sums = [
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    ]
    assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
    assert sampled_counts @ lengths == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(50, 5000)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) // 3
    sampled_counts = fit_budget(lengths, counts, budget, random.Random(0))
    assert sampled_counts @ lengths == budget
    assert sampled_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    n_docs = {"B": 2, "a": 200, "b": 60, "c": 9, "é": 40, "": 30, None: 50}
    sources = [name for name, count in n_docs.items() for _ in range(count)]
    lengths = [20 if n % 3 else rng.randint(1, 60) for n in range(len(sources))]
    rows = [
        (n, corpus.make_prose(n, lengths[n]), None, name)
        for n, name in enumerate(sources)
    ]
    docs = corpus.make_docs_df(spark, rows)
    plan = plan_mix(docs, MixConfig((5, 2, 1))).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.size == lengths[row.doc_id] and 0 <= row.copies <= 3
        sizes[sources[row.doc_id]] += row.size
        sampled_sizes[sources[row.doc_id]] += row.size * row.copies
    targets = reference_capped_targets(
        sizes, {"": 5, "B": 2, "a": 1, "b": 5, "c": 2, "é": 1, None: 5}
    )
    assert targets["B"] == 3 * sizes["B"]
    assert sampled_sizes == {name: round(target) for name, target in targets.items()}
    for row in plan:
        name = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[name],
            pytest.approx(targets[name]),
        )
    assert sorted(plan) == sorted(
        plan_mix(docs.repartition(3), MixConfig((5, 2, 1))).collect()
    )


def test_mixes_edge_case_rows_by_named_weights_and_preserves_columns(spark):
    docs = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, corpus.EDGE_CASE_ROWS)
    )
    mixed = mix_sources(docs, MixConfig({"a": 1, None: 1}, max_copies=2)).collect()
    expected = [row for row in corpus.EDGE_CASE_ROWS if row[3] in ("a", None)]
    assert corpus.to_multiset(mixed, "doc_id", "text", "lang", "source") == Counter(
        expected * 2
    )
    corpus.assert_clashing_columns_preserved(mixed)


def test_input_without_words_plans_zero_copies(spark):
    (row,) = plan_mix(
        corpus.make_docs_from_texts(spark, [None]), MixConfig((1,))
    ).collect()
    assert (row.size, row.source_size, row.target, row.copies) == (0, 0, 0.0, 0)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(corpus.make_docs_df(spark, []), MixConfig((1,))).collect() == []
