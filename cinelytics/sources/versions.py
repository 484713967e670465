"""Tables that are replaced as a whole, and stay readable while that happens."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelytics.sources.stages import hadoop_path


class VersionedTable:
    """A table under ``root`` with one folder for each version.

    A version counts once Spark has put its ``_SUCCESS`` file there, which it does last and in
    one step. Until then readers get the version before, and a write that breaks off is never
    seen. Versions aren't changed or removed, so a query that began on an older one can end on
    it. One job may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _folders(self) -> list[str]:
        fs, path = hadoop_path(self.spark, self.root)
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def versions(self) -> list[str]:
        """Names of the finished versions, oldest first."""
        finished = []
        for name in self._folders():
            fs, marker = hadoop_path(self.spark, os.path.join(self.root, name, "_SUCCESS"))
            if fs.exists(marker):
                finished.append(name)
        return finished

    def read(self, version: str | None = None) -> DataFrame:
        """The newest finished version, or the named one."""
        finished = self.versions()
        if not finished:
            raise FileNotFoundError(f"no finished version of a table in {self.root}")
        return self.spark.read.parquet(os.path.join(self.root, version or finished[-1]))

    def write(self, table: DataFrame) -> str:
        """Write ``table`` as the newest version and return that version's name."""
        last = max((int(name.split("-")[0]) for name in self._folders() if name.split("-")[0].isdigit()), default=0)
        name = f"{last + 1:012d}-{uuid.uuid4().hex}"
        table.write.parquet(os.path.join(self.root, name))
        return name
