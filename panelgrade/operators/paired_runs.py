"""Pairwise, per-sample comparison of runs that share a holdout set.

A self-join of the log would produce a row per sample and pair of runs. Instead, each run is
assigned a bit and each sample is encoded as two bitsets: the runs that scored it and the runs that
predicted it correctly. Samples are counted by bit pattern, and only the distinct patterns are
exploded into pairs. With more than 64 runs on a holdout set, each bitset spans multiple words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    when,
)

from panelgrade.functions.bitsets import (
    bit_mask,
    has_bit,
    set_bit_positions,
    word_index,
)
from panelgrade.operators.joins import join_lookup
from panelgrade.operators.ordering import with_prefix_sum
from panelgrade.operators.runs import has_outcome
from panelgrade.session import materialize


def compare_runs(scored_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Count how often both, one or neither run was correct, for each pair with shared samples."""
    run_positions_df = materialize(
        with_prefix_sum(
            runs_df.select("holdout_id", "run_id"),
            "seat",
            lit(1),
            ["holdout_id"],
            ["run_id"],
        ).withColumn("word", word_index(col("seat")))
    )
    has_multiple_words = not run_positions_df.filter(col("word") > 0).isEmpty()
    pair_counts_df = _count_pair_outcomes(
        _count_patterns(
            _build_sample_bitsets(scored_df, run_positions_df), has_multiple_words
        )
    )
    runs_by_word_df = run_positions_df.groupBy("holdout_id", "word").agg(
        sort_array(collect_list("run_id")).alias("run_ids")
    )
    for side in ("a", "b"):
        pair_counts_df = pair_counts_df.join(
            runs_by_word_df.toDF("holdout_id", f"word_{side}", f"run_ids_{side}"),
            ["holdout_id", f"word_{side}"],
        ).withColumn(f"run_{side}", get(f"run_ids_{side}", col(f"bit_{side}")))
    return pair_counts_df.select(
        "run_a",
        "run_b",
        "holdout_id",
        "n_shared",
        "both_right",
        "only_a",
        "only_b",
        "both_wrong",
    )


def _build_sample_bitsets(
    scored_df: DataFrame, run_positions_df: DataFrame
) -> DataFrame:
    """Build the ``scored`` and ``hit`` (correct) run bitsets per holdout_id, row_no and word."""
    run_bit = bit_mask(col("seat"))
    correct_bit = when(col("label_index") == col("predicted_index"), run_bit).otherwise(
        0
    )
    return (
        join_lookup(scored_df.filter(has_outcome()), run_positions_df, ["run_id"])
        .groupBy("holdout_id", "row_no", "word")
        .agg(bit_or(run_bit).alias("scored"), bit_or(correct_bit).alias("hit"))
    )


def _count_patterns(bitsets_df: DataFrame, has_multiple_words: bool) -> DataFrame:
    """Count samples per bit pattern, pairing each word with itself and with every later word."""
    sample_key = ["holdout_id", "row_no"]

    def alias_columns(side: str) -> list[Column]:
        return [
            col(column).alias(f"{column}_{side}")
            for column in ("word", "scored", "hit")
        ]

    pairs_df = bitsets_df.select(*sample_key, *alias_columns("a"), *alias_columns("b"))
    if has_multiple_words:
        pairs_df = pairs_df.unionByName(
            bitsets_df.select(*sample_key, *alias_columns("a"))
            .join(
                bitsets_df.filter(col("word") > 0).select(
                    *sample_key, *alias_columns("b")
                ),
                sample_key,
            )
            .filter(col("word_a") < col("word_b"))
        )
    patterns_df = pairs_df.drop("row_no")
    return patterns_df.groupBy(*patterns_df.columns).agg(count("*").alias("n_samples"))


def _count_pair_outcomes(patterns_df: DataFrame) -> DataFrame:
    is_correct_a = has_bit(col("hit_a"), col("bit_a"))
    is_correct_b = has_bit(col("hit_b"), col("bit_b"))

    def count_samples_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_samples")).otherwise(0))

    return (
        patterns_df.withColumns(
            {f"bits_{s}": set_bit_positions(col(f"scored_{s}")) for s in "ab"}
        )
        .withColumn("bit_a", explode("bits_a"))
        .withColumn("bit_b", explode("bits_b"))
        .filter((col("word_a") < col("word_b")) | (col("bit_a") < col("bit_b")))
        .groupBy("holdout_id", "word_a", "bit_a", "word_b", "bit_b")
        .agg(
            F.sum("n_samples").alias("n_shared"),
            count_samples_if(is_correct_a & is_correct_b).alias("both_right"),
            count_samples_if(is_correct_a & ~is_correct_b).alias("only_a"),
            count_samples_if(~is_correct_a & is_correct_b).alias("only_b"),
            count_samples_if(~is_correct_a & ~is_correct_b).alias("both_wrong"),
        )
    )
