"""Stored tables that are replaced atomically.

A table lives in ``<root>/<layer>/<name>/`` as a series of version folders.
A writer puts the new rows into a fresh version folder and, only after Spark
has committed every file, adds a ``_COMMITTED`` marker.  Readers take the
newest committed version.  So a stopped or failed write is never visible,
the previous table stays readable until the new one is complete, and a rerun
simply commits another complete version: replacing never appends.

Paths go through the Hadoop FileSystem of the session, so the root can be any
Hadoop-compatible URI (local, HDFS, object stores).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class NoCommittedVersion(LookupError):
    """The table has never been completely written."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access through the session's Hadoop configuration --
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _children(self, p: str) -> list[str]:
        if not self._exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))
                      if s.isDirectory())

    def _touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), True).close()

    # -- tables --
    def within(self, name: str) -> TableStore:
        """A store of its own below this one."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def tables(self, layer: str) -> list[str]:
        """The names of a layer's tables, unfinished ones included."""
        return self._children(f"{self.root}/{layer}")

    def new_version_dir(self, layer: str, name: str, batch_id: int | None = None) -> str:
        stamp = f"{time.time_ns():020d}"
        batch = "" if batch_id is None else f"-b{batch_id:012d}"
        return f"{self.table_dir(layer, name)}/v-{stamp}{batch}-{uuid.uuid4().hex[:8]}"

    @staticmethod
    def batch_of(version_dir: str | None) -> int | None:
        """The stream batch a version was written for, if any."""
        if not version_dir:
            return None
        for part in version_dir.rsplit("/", 1)[-1].split("-"):
            if part.startswith("b") and part[1:].isdigit():
                return int(part[1:])
        return None

    def commit(self, version_dir: str) -> None:
        self._touch(f"{version_dir}/{MARKER}")

    def versions(self, layer: str, name: str) -> list[str]:
        base = self.table_dir(layer, name)
        return [f"{base}/{v}" for v in self._children(base)
                if v.startswith("v-") and self._exists(f"{base}/{v}/{MARKER}")]

    def current(self, layer: str, name: str) -> str | None:
        done = self.versions(layer, name)
        return done[-1] if done else None

    def replace(self, df: DataFrame, layer: str, name: str) -> str:
        """Write ``df`` as the new version of the table and make it current."""
        target = self.new_version_dir(layer, name)
        df.write.mode("errorifexists").parquet(target)
        self.commit(target)
        return target

    def read(self, layer: str, name: str) -> DataFrame:
        version = self.current(layer, name)
        if version is None:
            raise NoCommittedVersion(f"{layer}.{name} has no committed version under {self.root}")
        return self.spark.read.parquet(version)

    def append_batch(self, df: DataFrame, layer: str, name: str, batch_id: int) -> str:
        """Add the rows of one stream batch; a replayed batch supersedes its earlier copy."""
        target = self.new_version_dir(layer, name, batch_id)
        df.write.mode("errorifexists").parquet(target)
        self.commit(target)
        return target

    def read_batches(self, layer: str, name: str, schema, after: int | None = None) -> DataFrame:
        """The committed batches of an appended table (those ``after`` a batch id), the last copy of each."""
        latest: dict[int, str] = {}
        for version in self.versions(layer, name):
            if after is None or self.batch_of(version) > after:
                latest[self.batch_of(version)] = version
        if not latest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*latest.values())

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None
