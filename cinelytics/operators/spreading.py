"""Rows dealt over as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task holds while it looks for repeated ones.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, *keys: str, rows_per_task: int | None = None) -> DataFrame:
    """``df`` with rows that are equal in ``keys`` (default: all columns) in one partition, and few rows in each.

    Removing repeated rows keeps every distinct one of a task in memory. Narrow rows are small in
    files, so a task that reads its share of a large table would hold tens of millions. Here the
    number of partitions follows that of the rows, and the memory of a task stays the same.
    """
    partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // (rows_per_task or ROWS_PER_TASK)))
    return df.repartition(partitions, *(keys or df.columns))
