"""Joins with tables that are small as a rule, such as one row for each source or label."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table is sent to every task.
MOST_SENT_ROWS = 100_000


def attach(rows: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where nulls are equal to each other; the columns of ``rows`` come first.

    ``small`` is counted. Up to ``MOST_SENT_ROWS`` rows it goes to every task, so a key that
    holds most of ``rows`` doesn't gather them; a larger one is joined by a shuffle.
    """
    named = small.select(*(F.col(key).alias(f"_{key}") for key in keys), *(c for c in small.columns if c not in keys))
    if small.count() <= MOST_SENT_ROWS:
        named = F.broadcast(named)
    equal = reduce(lambda a, b: a & b, (rows[key].eqNullSafe(named[f"_{key}"]) for key in keys))
    return rows.join(named, equal, how).drop(*(f"_{key}" for key in keys))
