"""Base class for streaming jobs, with helpers for deduplication and incremental counts."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from panelgrade.errors import StorageError
from panelgrade.operators.revisions import latest_samples
from panelgrade.schema import SAMPLE_KEY
from panelgrade.session import cached, scratch_space
from panelgrade.sources.outputs import OutputTable

# Coalesce small batches into fewer partitions than the state store uses, to limit small files.
MIN_ROWS_PER_WRITER = 25_000

# Defaults, applied only where the session has no value. The streams retain every key they have
# seen, so keep state on disk and upload only the changelog after each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Each table
    tracks its last committed batch, which gives exactly-once writes.

    Jobs set no watermark, so corrections and duplicates are handled however late they arrive.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[OutputTable] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any that use Spark's state store."""
        return stream_df

    def read_batch(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch of the prepared stream into the source rows for all outputs."""
        return batch_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables from the cached, non-empty result of ``read_batch``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggered every ``interval`` (e.g. '1 minute') or by availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session config when it starts, so the defaults can be unset afterwards.
        conf = stream_df.sparkSession.conf
        missing_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        try:
            for key in missing_keys:
                conf.set(key, STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in missing_keys:
                conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: str, **options: Any) -> OutputTable:
        table = OutputTable(self.spark, f"{self.folder}/{name}", schema, **options)
        self._tables.append(table)
        return table

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if any((table.position or 0) > batch_id for table in self._tables):
            # The tables would treat the batch as a replay and silently skip it.
            raise StorageError(
                f"the checkpoint in {self.folder} is older than its tables"
            )
        # count() also commits the state of every partition, even if all tables skip a replay.
        with scratch_space(self.spark), cached(self.read_batch(batch_df)) as input_df:
            if n_rows := input_df.count():
                self.write_batch(
                    input_df.coalesce(math.ceil(n_rows / MIN_ROWS_PER_WRITER)), batch_id
                )


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, dropping duplicates however late they arrive.

    Streaming ``dropDuplicates`` shuffles every row, so a row that a producer keeps resending would
    overload one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_columns).to_pandas().duplicated().to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def increment_counts(table: OutputTable, deltas_df: DataFrame, batch_id: int) -> None:
    """Add ``deltas_df`` to a keyed table whose non-key columns are all counts."""
    existing_df = table.lookup(deltas_df.select(table.key[0]))
    totals = [
        F.sum(name).alias(name) for name in existing_df.columns if name not in table.key
    ]
    table.upsert(
        existing_df.unionByName(deltas_df).groupBy(*table.key).agg(*totals), batch_id
    )


@contextmanager
def revised_counts(
    samples: OutputTable, arrivals: DataFrame, by: Sequence[str], batch_id: int
) -> Iterator[DataFrame]:
    """Yield the n_samples delta per ``by`` group caused by ``arrivals``, then upsert the samples.

    A higher revision increments its own group and decrements the group of the revision it
    supersedes. Rows whose first ``by`` column is null are not counted. ``samples`` is written
    only after the block exits, so a replayed batch computes the same deltas.
    """
    existing_df = samples.lookup(arrivals.select(*SAMPLE_KEY))
    with cached(latest_samples(existing_df.unionByName(arrivals))) as latest_df:
        deltas_df = (
            latest_df.withColumn("change", lit(1))
            .unionByName(existing_df.withColumn("change", lit(-1)))
            .where(col(by[0]).isNotNull())
            .groupBy(*by)
            .agg(F.sum("change").alias("n_samples"))
            .where(col("n_samples") != 0)
        )
        with cached(deltas_df):
            yield deltas_df
        samples.upsert(latest_df, batch_id)
