import math
import random

import numpy as np
import pyarrow as pa
import pytest

from panelgrade.llm.quality import Ftrl, QualityTrainer, drop_low_quality, with_quality
from panelgrade.sources.inputs import create_small_df
from tests.llm import corpus

TRAINER = QualityTrainer(max_examples=250, bytes_per_task=100_000)

# Synthetic corruptions that produce low-quality text for these tests.
JUNK_TRANSFORMS = (
    lambda words: [word for word in words[:4] for _ in range(20)],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [part for word in words for part in (word, "|")],
    lambda words: words[:7] * 12,
)


def make_example(n):
    """Generate the nth example text, corrupting every third one."""
    words = corpus.words(random.Random(n), 30 + n % 90)
    return " ".join(
        words if n % 3 else JUNK_TRANSFORMS[n // 3 % len(JUNK_TRANSFORMS)](words)
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    doc_rows = [(n, make_example(n)) for n in range(300)] + [
        (None, "no id"),
        (301, None),
        (1, make_example(1)),
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(302)] + [
        (None, 0),
        (2, None),
        (4, 1),
        (5, 7),
    ]
    return corpus.make_docs_df(spark, doc_rows), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(training):
    return TRAINER.fit(corpus.with_clashing_columns(training[0]), training[1])


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(0)
    ftrl = Ftrl(l1=0.8, epochs=2)
    examples = [
        (rng.sample(range(9), 3), [rng.random() for _ in range(3)], rng.randint(0, 1))
        for _ in range(40)
    ]
    z, n = [0.0] * 9, [0.0] * 9

    def get_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for indices, values, label in examples * 2:
        p = 1 / (1 + math.exp(-sum(get_weight(i) * x for i, x in zip(indices, values))))
        for i, x in zip(indices, values):
            g = (p - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / ftrl.alpha * get_weight(i)
            n[i] += g * g
    actual = ftrl.fit([(np.array(i), np.array(x), y) for i, x, y in examples], 9)
    assert actual == pytest.approx([get_weight(i) for i in range(9)])
    assert 0 < np.count_nonzero(actual) < 9


def test_classifies_unseen_texts(spark, model):
    docs = corpus.make_docs_df(spark, [(n, make_example(n)) for n in range(1000, 1200)])
    retained_ids = sorted(row.doc_id for row in drop_low_quality(docs, model).collect())
    assert retained_ids == [n for n in range(1000, 1200) if n % 3]


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = TRAINER.fit(
        training[0].repartition(5), training[1].repartition(2)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_score_uses_full_text_and_is_independent_of_batching(model):
    texts = [
        "ka",
        "ka",
        "ka ki ko ta",
        "ka ki ko ta",
        "",
        make_example(1) + " ka |" * 20_000,
    ]
    batch_scores = model.scores(pa.array(texts)).to_pylist()
    assert batch_scores == [model.scores(pa.array([text]))[0].as_py() for text in texts]
    assert batch_scores[-1] < 0.5


def test_preserves_columns_for_edge_case_rows(spark, model):
    docs = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, corpus.EDGE_CASE_ROWS)
    )
    actual = with_quality(docs.selectExpr("*", "'old' AS score"), model).collect()
    assert len(actual) == len(corpus.EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert len({row.score for row in actual if not corpus.split_words(row.text)}) == 1
    corpus.assert_clashing_columns_preserved(actual)


def test_empty_training_set_gives_neutral_score_and_positive_prediction(spark):
    model = TRAINER.fit(corpus.make_docs_df(spark, []), labels(spark, [(1, 0)]))
    actual = with_quality(
        corpus.make_docs_from_texts(spark, [make_example(0)]), model
    ).first()
    assert (actual.score, actual.predicted) == (0.5, 1)
    assert with_quality(corpus.make_docs_df(spark, []), model).collect() == []
