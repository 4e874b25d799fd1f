"""Sample validity checks, plus deterministic hash-based sampling and fold assignment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from panelgrade.schema import FEATURES

SEED = 42
NUM_FOLDS = 3

_DRAW_RESOLUTION = 1_000_000_000


def quote_column_name(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def feature_aliases(features: Sequence[str]) -> list[str]:
    """Return positional aliases, as feature names may differ only by case or match other columns."""
    return [f"x{i}" for i in range(len(features))]


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Return true if every feature is a finite number. The result is never null."""
    all_finite = " AND ".join(
        f"abs({quote_column_name(name)}) < double('Infinity')" for name in features
    )
    return expr(f"coalesce({all_finite}, false)")


def is_usable(features: Sequence[str] = FEATURES) -> Column:
    """Return true if a sample has the label and finite features needed to train or evaluate."""
    return col("quality").isNotNull() & is_complete(features)


def _hash_bucket(
    salt: str, key_cols: Sequence[str], seed: int, num_buckets: int
) -> Column:
    """Hash the row's key into a deterministic, uniformly distributed bucket.

    Unlike ``rand``, the result is stable across task retries, reordering and repartitioning.
    Different salts give independent assignments.
    """
    return pmod(xxhash64(lit(salt), lit(seed), *key_cols), lit(num_buckets))


def fold_number(
    key_cols: Sequence[str], num_folds: int = NUM_FOLDS, seed: int = SEED
) -> Column:
    """Return the row's zero-based cross-validation fold."""
    return _hash_bucket("fold", key_cols, seed, num_folds).cast("int")


def is_sampled(key_cols: Sequence[str], fraction: float, seed: int = SEED) -> Column:
    """Return true for approximately ``fraction`` of the rows."""
    return (
        _hash_bucket("sample", key_cols, seed, _DRAW_RESOLUTION)
        < fraction * _DRAW_RESOLUTION
    )
