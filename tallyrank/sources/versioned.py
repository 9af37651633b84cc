"""A keyed parquet table kept current by small deltas, merged when it is read.

Every batch writes its own rows into ``<root>/v=<n>`` and is then logged in
``<root>/log`` with its key, so a batch that is applied again changes nothing,
and one that stopped before it was logged is redone into the same folder.
After some batches the merged table is written once, and later reads start
from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyrank.sources.scratch import remove_folder

_LOG = "version int, batch_key string, base int"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class DeltaTable:
    """``combine`` merges rows of several batches, in any order and grouping, into one per key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 30,
    ):
        self.spark, self.schema, self.combine = spark, schema, combine
        self.root = root.rstrip("/")
        self.compact_after = compact_after
        log = read_if_present(spark, f"{self.root}/log")
        if log is None and read_if_present(spark, f"{self.root}/v=*") is not None:
            raise RuntimeError(f"{self.root} holds data but no log of its batches")
        rows = [] if log is None else log.collect()
        self._applied = {r["batch_key"] for r in rows if r["batch_key"] is not None}
        self.version = max((r["version"] for r in rows), default=0)
        self.base = max((r["base"] for r in rows), default=1)
        self._own: list[str] = []
        if log is None:
            self._record(None)

    def _record(self, batch_key: str | None) -> None:
        self.spark.createDataFrame([(self.version, batch_key, self.base)], _LOG).write.mode(
            "append"
        ).parquet(f"{self.root}/log")

    def _folder(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def applied(self, batch_key: str) -> bool:
        return batch_key in self._applied

    def read(self) -> DataFrame:
        if self.version == 0:
            return self.spark.createDataFrame([], self.schema)
        folders = [self._folder(v) for v in range(self.base, self.version + 1)]
        return self.combine(self.spark.read.schema(self.schema).parquet(*folders))

    def apply(self, batch_key: str, rows: DataFrame) -> bool:
        """Add the rows of a batch; False when the batch was applied before."""
        if self.applied(batch_key):
            return False
        self._write(rows)
        self._record(batch_key)
        self._applied.add(batch_key)
        if self.version - self.base >= self.compact_after:
            self._compact()
        return True

    def _write(self, rows: DataFrame) -> None:
        folder = self._folder(self.version + 1)
        rows.write.mode("overwrite").parquet(folder)
        self.version += 1
        self._own.append(folder)

    def _compact(self) -> None:
        """Write the merged table; the folders it replaces go if this object wrote them."""
        self._write(self.read())
        self.base = self.version
        self._record(None)
        *replaced, last = self._own
        for folder in replaced:
            remove_folder(self.spark, folder)
        self._own = [last]
