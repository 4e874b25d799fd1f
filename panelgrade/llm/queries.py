"""Queries that run each operator with its production settings on a full input table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length

from panelgrade.llm.decontamination import summarize_contamination
from panelgrade.llm.exact_dedup import find_exact_duplicates
from panelgrade.llm.html_extraction import with_main_text
from panelgrade.llm.language_id import fit_language_model, with_language
from panelgrade.llm.line_dedup import remove_repeated_chunks
from panelgrade.llm.mixing import MixConfig, plan_mix
from panelgrade.llm.near_dedup import JaccardSimilarity, find_near_duplicates
from panelgrade.llm.quality import QualityTrainer, with_quality
from panelgrade.llm.sharding import assign_shards, text_group_key
from panelgrade.llm.token_counts import compile_tokenizer, with_token_counts
from panelgrade.sources.inputs import read_table

NEAR_DUPLICATE_SIMILARITY = JaccardSimilarity(shingle_words=3, percent=85)
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _is_in_fold(fold_index: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of the id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def _n_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates."""
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return find_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).select("doc_id", "n_shingles", "component_id", is_representative.alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, across all its copies."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(_read_documents(spark, data_dir, "source"), MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating equal texts."""
    metadata_columns = [
        (_n_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    ]
    return assign_shards(
        _read_documents(spark, data_dir),
        N_SHARDS,
        text_group_key(),
        carried=metadata_columns,
    ).select(
        "doc_id",
        "carried.*",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and if so which one and where."""
    return summarize_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's tokens. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    counter = compile_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return with_token_counts(_read_documents(spark, data_dir), counter).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of them from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, 3)
    model = QualityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return with_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen chunks of lines removed."""
    return remove_repeated_chunks(_read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
