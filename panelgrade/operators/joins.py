"""Skew-aware joins between a large table and a lookup table with unique keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, shiftright, xxhash64
from pyspark.sql.types import DateType, IntegralType, StringType

from panelgrade.functions.samples import SEED

# Up to this many join keys are also pushed down to the scan, so it can skip non-matching rows.
MAX_PUSHED_KEYS = 100
PUSHDOWN_TYPES = (IntegralType, StringType, DateType)

# Larger key sets are pushed down as ranges, derived from at most KEY_BUCKETS equal-width buckets.
MAX_PUSHDOWN_RANGES = 32
KEY_BUCKETS = 1024

# Lookup rows are narrow (IDs and short numeric arrays), so this is a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# A non-hot key has fewer than about MIN_HOT_ROWS rows, or less than 1 / MAX_HOT_KEYS of all rows.
MIN_HOT_ROWS = 100_000
MAX_HOT_KEYS = 5000
HOT_KEY_SAMPLE_FRACTION = 0.01


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on ``key`` and have matching key types.

    The lookup is broadcast if its row count is small enough. Otherwise, hot keys use a broadcast
    join and the rest use a shuffle join, so no single task receives all rows of a hot key.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    join_keys = list(key)
    first_key = join_keys[0]
    if how in ("inner", "left_semi") and isinstance(
        lookup_df.schema[first_key].dataType, PUSHDOWN_TYPES
    ):
        key_rows = lookup_df.select(col(first_key).cast("string")).take(
            MAX_PUSHED_KEYS + 1
        )
        if len(key_rows) <= MAX_PUSHED_KEYS:
            literals = _to_typed_literals(
                lookup_df, first_key, (value for (value,) in key_rows)
            )
            return rows.filter(col(first_key).isin(literals)).join(
                broadcast(lookup_df), join_keys, how
            )
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), join_keys, how)
    is_hot = hot_key_filter(rows, key)
    if is_hot is None:
        return rows.join(lookup_df, join_keys, how)
    hot_joined_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), join_keys, how
    )
    return hot_joined_df.unionByName(
        rows.filter(~is_hot).join(lookup_df, join_keys, how)
    )


def hot_key_filter(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate matching the hot keys, or None if there are none.

    Hot keys have too many rows for one task and are detected by sampling. The sample only
    determines a row's execution path, so it cannot affect results.
    """
    key_hash = xxhash64(*key)
    counts_df = rows.sample(HOT_KEY_SAMPLE_FRACTION, SEED).groupBy(key_hash).count()
    hot_keys_df = counts_df.filter(
        col("count") >= MIN_HOT_ROWS * HOT_KEY_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    hot_hashes = [hash_value for hash_value, _ in hot_keys_df.take(MAX_HOT_KEYS)]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` with a semi join on all columns of ``keys_df``.

    A few ranges covering the first key column are pushed down to the scan, so Parquet statistics
    can skip the gaps, such as the one between recent keys and a single correction to an old row.
    """
    pruned_df = rows.filter(_key_range_filter(keys_df, keys_df.columns[0]))
    return join_lookup(pruned_df, keys_df.distinct(), keys_df.columns, "left_semi")


def _key_range_filter(keys_df: DataFrame, name: str) -> Column:
    """Build a predicate for the keys' min-max range, excluding the widest gaps for integer keys."""
    key = col(name)
    bounds = keys_df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    if bounds[0] is None or not isinstance(keys_df.schema[name].dataType, IntegralType):
        return key.between(*_to_typed_literals(keys_df, name, bounds))
    bucket_bits = ((int(bounds[1]) - int(bounds[0])) // KEY_BUCKETS).bit_length()
    buckets = sorted(
        keys_df.groupBy(shiftright(key, bucket_bits))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = [
        (end, start)
        for (_, _, end), (_, start, _) in pairwise(buckets)
        if start > end + 1
    ]
    widest_gaps = nlargest(
        MAX_PUSHDOWN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    edges = sorted(chain(map(int, bounds), *widest_gaps))
    return reduce(or_, (key.between(start, end) for start, end in batched(edges, 2)))


def _to_typed_literals(
    table: DataFrame, column: str, texts: Iterable[str | None]
) -> list[Column]:
    """Cast strings to literals of the column's type.

    Strings are used because dates like 0001-01-01 would fail as Python objects.
    """
    return [lit(text).cast(table.schema[column].dataType) for text in texts]
