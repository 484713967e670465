"""Stage tables: named, resumable intermediate results written as Parquet.

A stage is complete when its folder holds Spark's ``_SUCCESS`` marker. A job
that stops half way can be started again and will re-read finished stages
instead of recomputing them; an incomplete folder is simply overwritten.
Writing a stage also cuts the lineage of everything computed after it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cinelytics.session import fresh_path


#: Folders that ``written_once`` and ``written_in_buckets`` made since ``written_alone`` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors, and a result
    used several times is computed once. The files are packed tightly, since several such
    tables often lie on disk at a time.
    """
    path = fresh_path(df.sparkSession, name)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_in_buckets(df: DataFrame, name: str, column: str) -> DataFrame:
    """``written_once``, with all rows of a value of ``column`` in one bucket.

    Joins and groupings by that column then read the rows where they lie. Only what they are
    joined with moves between tasks.
    """
    spark = df.sparkSession
    path, table = fresh_path(spark, name), f"buckets_{uuid.uuid4().hex}"
    if _made.get() is not None:
        _made.get().append(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).option("compression", "zstd").saveAsTable(table)
    rows = spark.table(table)
    # The files lie in a folder of their own, and the result knows them without the catalogue.
    spark.sql(f"DROP TABLE {table}")
    return rows


def written_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``written_once`` for the result of ``build``, without the tables that ``build`` wrote by it on the way.

    Those are removed once the result is complete, so a chain of steps over large tables holds
    only the results of its steps.
    """
    mark = _made.set([])
    try:
        result = written_once(build(), name)
        *others, _ = _made.get()
    finally:
        _made.reset(mark)
    for path in others:
        fs, jpath = hadoop_path(spark, path)
        fs.delete(jpath, True)
    return result


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def folder_version(spark: SparkSession, folder: str) -> str:
    """A name for a folder's content: its path and its files' names, sizes and change times."""
    fs, jpath = hadoop_path(spark, folder)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.md5(repr((folder, sorted(found))).encode()).hexdigest()


class StageStore:
    """Stage tables under one root folder (local path, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def is_complete(self, name: str) -> bool:
        fs, jpath = hadoop_path(self.spark, os.path.join(self.path(name), "_SUCCESS"))
        return bool(fs.exists(jpath))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        write_table(df, self.path(name))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def run(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the finished stage ``name``, building and saving it only if needed."""
        if self.is_complete(name):
            return self.load(name)
        return self.save(name, build())

    def completed(self, names: list[str]) -> list[str]:
        return [n for n in names if self.is_complete(n)]
