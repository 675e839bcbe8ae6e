"""Stored tables that take changes: a base, and batches of changed rows on top of it.

A batch holds the new rows of the keys that changed, so a small change writes a
small batch.  Readers take, for each key, the rows of its newest batch.  Each
batch becomes visible as a whole (see ``store``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.sources.store import NoCommittedVersion, TableStore


class KeyedTable:
    def __init__(self, store: TableStore, layer: str, name: str, keys: Sequence[str]):
        self.store, self.layer, self.name, self.keys = store, layer, name, list(keys)

    def _parts(self) -> list[str]:
        """The newest base and the batches written after it."""
        versions = self.store.versions(self.layer, self.name)
        bases = [i for i, version in enumerate(versions) if self.store.batch_of(version) is None]
        if not bases:
            raise NoCommittedVersion(f"{self.layer}.{self.name} has no base under {self.store.root}")
        return versions[bases[-1]:]

    def batches(self) -> int:
        """How many batches have been put on the base."""
        return self.store.batch_of(self._parts()[-1]) or 0

    def exists(self) -> bool:
        return self.store.exists(self.layer, self.name)

    def replace(self, rows: DataFrame) -> None:
        """Start anew with ``rows`` as the base."""
        self.store.replace(rows.withColumn("_batch", F.lit(0)), self.layer, self.name)

    def change(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all earlier rows with their keys."""
        batch = self.batches() + 1
        self.store.append_batch(rows.withColumn("_batch", F.lit(batch)), self.layer, self.name, batch)

    def raise_to(self, rows: DataFrame, value: str) -> DataFrame:
        """Take those ``rows``, one per key, whose ``value`` is greater than the stored one, and return them.

        The greatest value stays whatever the order of calls, and repeating a call stores nothing.
        """
        known = self.read().select(*self.keys, F.struct(value).alias("known"))
        greater = rows.join(known, self.keys, "left").where(F.col("known").isNull() | (F.col(f"known.{value}") < F.col(value))).drop("known")
        batch = self.batches() + 1
        target = self.store.new_version_dir(self.layer, self.name, batch)
        greater.withColumn("_batch", F.lit(batch)).write.mode("errorifexists").parquet(target)
        written = self.store.spark.read.parquet(target).drop("_batch")
        if not written.isEmpty():
            self.store.commit(target)
        return written

    def last_change(self) -> DataFrame:
        return self.store.spark.read.parquet(self._parts()[-1]).drop("_batch")

    def read(self) -> DataFrame:
        parts = self._parts()
        rows = self.store.spark.read.parquet(*parts)
        if len(parts) == 1:  # nothing has replaced a row of the base yet
            return rows.drop("_batch")
        newest = F.max("_batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where("_batch = _newest").drop("_batch", "_newest")
