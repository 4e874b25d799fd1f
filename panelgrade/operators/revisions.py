"""Deduplicate corrected and resent records, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from panelgrade.schema import SAMPLE_KEY


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Ties must be exact duplicates.

    One ``max_by`` per column keeps this a hash aggregation with partial aggregation before the
    shuffle, even for skewed keys. Nulls in the latest row are preserved.
    """
    agg_exprs = [
        max_by(c, version_col).alias(c) for c in df.columns if c not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)


def latest_samples(feed_df: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping the highest revision regardless of arrival order."""
    return latest_per_key(feed_df, SAMPLE_KEY, "revision")
