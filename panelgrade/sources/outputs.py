"""Parquet output tables with atomic commits.

Every write goes to a new subdirectory (a part), and a small manifest lists the committed parts. A
job that fails mid-write therefore leaves the table unchanged. Writes never delete data: parts the
manifest no longer references are left to the storage retention policy. Assumes a single writer.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructType

from panelgrade.errors import StorageError
from panelgrade.operators.joins import filter_by_keys
from panelgrade.operators.revisions import latest_per_key
from panelgrade.session import make_unique_name
from panelgrade.sources.documents import JsonDocument, resolve_hadoop_path
from panelgrade.sources.inputs import read_parquet

MANIFEST_FILE = "_table.json"

# Size-tiered compaction: this many parts in one tier are merged, so a row is rewritten only a few
# times and never with a much larger part. Parts of at least FULL_PART_BYTES are not compacted.
PARTS_PER_MERGE = 32
SMALL_PART_BYTES = 1 << 20
FULL_PART_BYTES = 1 << 30

_COMMIT = "_commit"


@dataclass(frozen=True)
class _Manifest:
    schema: dict[str, Any]
    key: list[str]
    newest_by: str
    parts: list[str] = field(default_factory=list)
    tiers: dict[str, int] = field(default_factory=dict)
    commits: int = 0
    position: int | None = None
    properties: dict[str, Any] = field(default_factory=dict)

    def has_passed(self, position: int | None) -> bool:
        return (
            position is not None
            and self.position is not None
            and position <= self.position
        )


class OutputTable:
    """A table in ``folder`` that supports overwrite, append and, given a ``key``, upsert.

    Upserts are merge-on-read, so their cost does not grow with the table. Reads deduplicate by
    key, keeping the row with the highest ``newest_by`` value (by default, the last one written).

    A write may include its source ``position``, such as a streaming batch id. Writes at or below
    the last committed position are skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        newest_by: str = _COMMIT,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._newest_by = newest_by
        self._document = JsonDocument(spark, f"{folder}/{MANIFEST_FILE}")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing table using the schema and key from its manifest."""
        manifest_json = JsonDocument(spark, f"{folder}/{MANIFEST_FILE}").read()
        if manifest_json is None:
            raise StorageError(f"{folder} holds no table")
        schema = StructType.fromJson(manifest_json["schema"])
        return cls(
            spark, folder, schema, manifest_json["key"], manifest_json["newest_by"]
        )

    @property
    def position(self) -> int | None:
        """The last committed source position, if any."""
        return self._manifest().position

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties stored in the manifest."""
        return self._manifest().properties

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        parts = self._manifest().parts
        return self._newest(self._scan(parts), parts).drop(_COMMIT)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, which has a subset of the key columns."""
        parts = self._manifest().parts
        df = self._scan(parts)
        return self._newest(filter_by_keys(df, keys) if parts else df, parts).drop(
            _COMMIT
        )

    def replace(
        self, rows: DataFrame, properties: dict[str, Any] | None = None
    ) -> None:
        """Overwrite the table with ``rows`` and store ``properties`` in the same commit."""
        empty_manifest = self._empty_manifest()
        parts = [self._write_part(rows, empty_manifest)]
        manifest = replace(
            empty_manifest, parts=parts, commits=1, properties=properties or {}
        )
        self._document.write(vars(manifest))

    def append(self, rows: DataFrame, position: int | None = None) -> None:
        """Append rows to a table that has no key."""
        if self.key:
            raise ValueError(f"{self.folder} has a key; use upsert")
        self._add(rows, position)

    def upsert(self, rows: DataFrame, position: int | None = None) -> None:
        """Insert or update by key. ``rows`` must not contain duplicate keys."""
        if not self.key:
            raise ValueError(f"{self.folder} has no key; use append")
        self._add(rows, position)

    def stage_by(self, column: str, rows: DataFrame) -> dict[int, str]:
        """Write one uncommitted part per value of an integer partition column, in a single job.

        Keys must be unique within each part.
        """
        if self.key and self._newest_by == _COMMIT:
            raise ValueError("parts that are written together need a newest_by column")
        batch_name = make_unique_name("parts")
        folder = f"{self.folder}/{batch_name}"
        schema = self.schema.toNullable().add(column, LongType())
        rows.to(schema).hint("rebalance", column).write.partitionBy(column).parquet(
            folder
        )
        values = (
            read_parquet(self.spark, schema, folder).select(column).distinct().collect()
        )
        return {value: f"{batch_name}/{column}={value}" for (value,) in values}

    def commit(
        self,
        part: str,
        position: int | None = None,
        properties: dict[str, Any] | None = None,
    ) -> None:
        """Commit a staged part and merge ``properties`` into the table properties."""
        manifest = self._manifest()
        if manifest.has_passed(position):
            return
        manifest = replace(
            self._with_part(manifest, part),
            commits=manifest.commits + 1,
            position=manifest.position if position is None else position,
            properties=manifest.properties | (properties or {}),
        )
        self._document.write(vars(manifest))

    def _with_part(self, manifest: _Manifest, part: str) -> _Manifest:
        fs, path = resolve_hadoop_path(self.spark, f"{self.folder}/{part}")
        n_bytes = sum(status.getLen() for status in fs.listStatus(path))
        parts = [*manifest.parts, part]
        if n_bytes >= FULL_PART_BYTES:
            return replace(manifest, parts=parts)
        tier = math.ceil(math.log(max(n_bytes / SMALL_PART_BYTES, 1), PARTS_PER_MERGE))
        tiers = manifest.tiers | {part: tier}
        to_merge = [name for name in tiers if tiers[name] == tier]
        if len(to_merge) < PARTS_PER_MERGE:
            return replace(manifest, parts=parts, tiers=tiers)
        remaining = replace(
            manifest,
            parts=[name for name in parts if name not in to_merge],
            tiers={name: tiers[name] for name in tiers if name not in to_merge},
        )
        return self._with_part(
            remaining, self._write(self._newest(self._scan(to_merge), to_merge))
        )

    def _add(self, rows: DataFrame, position: int | None) -> None:
        manifest = self._manifest()
        if not manifest.has_passed(position):
            self.commit(self._write_part(rows, manifest), position)

    def _write_part(self, rows: DataFrame, manifest: _Manifest) -> str:
        commit_col = lit(manifest.commits).cast("bigint").alias(_COMMIT)
        return self._write(rows.to(self.schema.toNullable()).select("*", commit_col))

    def _write(self, df: DataFrame) -> str:
        """Write a new part, sorting each file by key so lookups can skip most Parquet pages."""
        part = make_unique_name("part")
        sorted_df = df.sortWithinPartitions(*self.key) if self.key else df
        sorted_df.write.parquet(f"{self.folder}/{part}")
        return part

    def _scan(self, parts: list[str]) -> DataFrame:
        part_schema = self.schema.toNullable().add(_COMMIT, LongType())
        return read_parquet(
            self.spark, part_schema, *(f"{self.folder}/{part}" for part in parts)
        )

    def _newest(self, df: DataFrame, parts: list[str]) -> DataFrame:
        if self.key and len(parts) > 1:
            return latest_per_key(df, self.key, self._newest_by)
        return df

    def _empty_manifest(self) -> _Manifest:
        return _Manifest(self.schema.jsonValue(), self.key, self._newest_by)

    def _manifest(self) -> _Manifest:
        manifest_json = self._document.read()
        if manifest_json is None:
            return self._empty_manifest()
        manifest = _Manifest(**manifest_json)
        columns = StructType.fromJson(manifest.schema).simpleString()
        if (columns, manifest.key) != (self.schema.simpleString(), self.key):
            raise StorageError(
                f"{self.folder} holds another table: {columns}, key {manifest.key}"
            )
        return manifest
