import random
from pathlib import Path

import pandas as pd

import corpus_pipeline
from panelgrade.session import ensure_shared_dir, stage_table
from panelgrade.sources.inputs import read_table
from tests.llm import corpus
from tests.llm.test_sharding import assert_balanced_and_contiguous


def run_stages(spark, docs_df, data_dir):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_table(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns + ["shard", "slot"] * (name == "sharding")
        outputs[name] = docs_df.collect()
    return outputs


def test_each_stage_removes_expected_injected_documents(spark, data_dir):
    documents, labels, items = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    rng = random.Random(0)
    vocabulary = " ".join(documents.merge(labels).query("quality == 1").text).split()
    clean_texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(3)]
    # Synthetic documents: a clean text, a deliberately corrupted text, an exact duplicate, a near
    # duplicate and a benchmark leak.
    injected = {
        1000: clean_texts[0],
        1001: clean_texts[1].upper().replace(" ", "!! "),
        1002: clean_texts[0],
        1003: corpus.replace_random_words(rng, clean_texts[0], 3),
        1004: f"{clean_texts[2]} {items.text[0]} The end.",
    }
    extra_df = corpus.make_docs_df(
        spark, [*injected.items(), (1000, clean_texts[0]), *corpus.EDGE_CASE_ROWS]
    )
    docs_df = read_table(spark, data_dir, "documents").unionByName(
        extra_df, allowMissingColumns=True
    )
    outputs = run_stages(spark, corpus.with_clashing_columns(docs_df), data_dir)

    remaining_ids = {
        name: sorted(row.doc_id for row in rows if row.doc_id in injected)
        for name, rows in outputs.items()
    }
    assert remaining_ids["quality_classifier"] == [1000, 1000, 1002, 1003, 1004]
    assert remaining_ids["near_dedup"] == [1000, 1004]
    assert remaining_ids["decontamination"] == [1000]
    decontaminated, mixed, sharded = (
        corpus.to_multiset(rows, "doc_id", "text", "source")
        for rows in list(outputs.values())[2:]
    )
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 3
    assert sharded == mixed
    assert_balanced_and_contiguous(outputs["sharding"], 40)
    corpus.assert_clashing_columns_preserved(outputs["sharding"])


def test_empty_tables_pass_through_all_stages(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.collect() == []


def test_job_writes_shards_and_cleans_up_scratch_tables(spark, tiny_dir, tmp_path):
    shared_dir = Path(ensure_shared_dir(spark))
    initial_paths = set(shared_dir.iterdir())
    corpus_pipeline.main([tiny_dir, f"{tmp_path}/shards"])
    assert_balanced_and_contiguous(
        spark.read.parquet(f"{tmp_path}/shards").collect(), 40
    )
    assert set(shared_dir.iterdir()) == initial_paths
