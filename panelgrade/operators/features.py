"""Feature vector assembly and feature distribution statistics."""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    get,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    raise_error,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from panelgrade.functions.samples import is_complete, is_finite
from panelgrade.operators.labels import OnInvalid
from panelgrade.schema import FEATURES
from panelgrade.sources.inputs import create_small_df

# Number of bins that Spark's tree models use to discretize a feature.
TREE_BINS = 32

# Maximum relative rank error of an approximate quantile.
QUANTILE_ERROR = 0.00025


def assemble_features(
    samples: DataFrame,
    on_invalid: OnInvalid = "error",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Assemble the given columns, in order, into a ``features`` vector column.

    ``on_invalid`` controls how null, NaN and infinite features are handled: 'error' fails the job,
    'skip' drops the row, and 'keep' retains it with nulls converted to NaN.
    """
    if on_invalid == "error":
        error_expr = raise_error("a sample has a null, NaN or infinite feature")
        samples = samples.filter(
            when(is_complete(features), True).otherwise(error_expr)
        )
    elif on_invalid == "skip":
        samples = samples.filter(is_complete(features))
    elif on_invalid != "keep":
        raise ValueError(f"on_invalid must be error, skip or keep, not {on_invalid!r}")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.setHandleInvalid("keep").transform(samples)


def explode_feature_vectors(vectors_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode each vector into rows of the key, feature_no, feature_name and feature_value."""
    elements = posexplode(vector_to_array("features")).alias(
        "feature_no", "feature_value"
    )
    name_col = get(lit(list(FEATURES)), F.col("feature_no")).alias("feature_name")
    return vectors_df.select(*key, elements).select(
        *key, "feature_no", name_col, "feature_value"
    )


def _nullify_non_finite(samples: DataFrame) -> DataFrame:
    finite_cols = {name: when(is_finite(F.col(name)), F.col(name)) for name in FEATURES}
    return samples.withColumns(finite_cols)


def _aggregate_per_feature(
    samples: DataFrame,
    agg_fn: Callable[[Column], list[Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the finite values of all features in one pass, per group and feature_name.

    Unpivoting runs after the aggregation, so it processes one row per group, not every sample.
    """
    structs = [
        struct(lit(name).alias("feature_name"), *agg_fn(F.col(name)))
        for name in FEATURES
    ]
    agg_df = (
        _nullify_non_finite(samples)
        .groupBy(*group_cols)
        .agg(array(*structs).alias("summaries"))
    )
    return agg_df.select(*group_cols, inline("summaries"))


def profile_features(samples: DataFrame) -> DataFrame:
    """Compute each feature's finite and invalid counts, min, max, mean and standard deviation."""
    return _aggregate_per_feature(
        samples,
        lambda col: [
            count(col).alias("n_finite"),
            (count("*") - count(col)).alias("n_invalid"),
            F.min(col).alias("min_value"),
            F.max(col).alias("max_value"),
            avg(col).alias("mean_value"),
            stddev_samp(col).alias("std_value"),
        ],
    )


def mean_shifts(
    samples: DataFrame, group_cols: Sequence[str], baseline_df: DataFrame
) -> DataFrame:
    """Compute n_finite, mean_value and the shift from the baseline mean per group and feature.

    The shift is measured in baseline standard deviations, and is null if the baseline has no
    variance.
    """
    profile = {row.feature_name: row for row in profile_features(baseline_df).collect()}

    def get_baseline_stat(statistic: str) -> Column:
        values = lit([profile[name][statistic] for name in FEATURES]).cast(
            "array<double>"
        )
        return map_from_arrays(lit(list(FEATURES)), values)[F.col("feature_name")]

    means_df = _aggregate_per_feature(
        samples,
        lambda col: [count(col).alias("n_finite"), avg(col).alias("mean_value")],
        group_cols,
    )
    mean_diff = F.col("mean_value") - get_baseline_stat("mean_value")
    return means_df.withColumn(
        "shift", try_divide(mean_diff, get_baseline_stat("std_value"))
    )


def quantile_cuts(samples: DataFrame, bins: int = TREE_BINS) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each feature's finite values.

    ``approxQuantile`` merges the per-task sketches in stages, whereas a global aggregate would
    send them all to a single task.
    """
    finite_df = _nullify_non_finite(samples)
    probabilities = [cut_no / bins for cut_no in range(1, bins)]
    quantiles = finite_df.approxQuantile(FEATURES, probabilities, QUANTILE_ERROR)
    counts = finite_df.agg(*map(count, FEATURES)).first()
    rows = [
        (name, cut_no, n_values, cut_value)
        for name, n_values, cuts in zip(FEATURES, counts, quantiles, strict=True)
        for cut_no, cut_value in enumerate(cuts, 1)
    ]
    schema = "feature_name string, cut_no int, n_values bigint, cut_value double"
    return create_small_df(samples.sparkSession, rows, schema)
