"""Small JSON documents with atomic writes on any Hadoop file system.

A document is written to a staging file next to its final path and then renamed. The rename is
atomic on HDFS and local disks. On stores where it takes two steps, a crash in between leaves only
the staged copy, which is already complete and which readers fall back to. Assumes a single writer.
"""

import json
from typing import Any

from pyspark.sql import SparkSession

from panelgrade.errors import StorageError

STAGED_SUFFIX = ".next"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


class JsonDocument:
    """A single JSON file at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._store, self._final = resolve_hadoop_path(spark, path)
        self._staged = self._final.suffix(STAGED_SUFFIX)
        if self._store.getUri().getScheme() == "file":
            # Bypass checksums: a sidecar file cannot be renamed atomically with its document.
            self._store = self._store.getRawFileSystem()

    def read(self) -> dict[str, Any] | None:
        """Return the content, or None if no write has ever been completed."""
        if not self._store.exists(self._final):
            return self._read_staged()
        try:
            return self._parse(self._final)
        except ValueError as error:
            raise StorageError(f"{self.path} is cut short or damaged") from error

    def write(self, content: dict[str, Any]) -> None:
        """Replace the content atomically. A crash leaves either the old or the new version."""
        encoded = json.dumps(content, allow_nan=False, separators=(",", ":")).encode()
        if not self._store.exists(self._final) and self._read_staged() is not None:
            self._publish_staged()
        stream = self._store.create(self._staged, True)
        try:
            stream.write(encoded)
        finally:
            stream.close()
        self._publish_staged()

    def _read_staged(self) -> dict[str, Any] | None:
        if not self._store.exists(self._staged):
            return None
        try:
            return self._parse(self._staged)
        except ValueError:
            return None

    def _parse(self, hadoop_path: Any) -> dict[str, Any]:
        stream = self._store.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _publish_staged(self) -> None:
        uri = self._store.getUri()
        if uri.getScheme() == "file" and self._store.rename(self._staged, self._final):
            return
        rename = self._hadoop.Options.Rename
        options = rename.values()[
            rename.OVERWRITE.ordinal() : rename.OVERWRITE.ordinal() + 1
        ]
        file_context = self._hadoop.FileContext.getFileContext(uri, self._settings)
        file_context.rename(self._staged, self._final, options)
