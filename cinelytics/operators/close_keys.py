"""Pairs of texts that differ by a few characters, found by joins on equal parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this many characters, texts meet by what is left after deletions. That grows with a power of the
#: length, so longer texts meet by whole segments, which are rarely shared at such a length.
SHORT = 50


def _left_over(text: Column, edits: int) -> Column:
    """All texts that are left when up to ``edits`` characters are deleted."""
    every = found = F.array(text)
    for _ in range(edits):
        without = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(
            F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        found = F.array_distinct(F.flatten(F.transform(found, without)))
        every = F.concat(every, found)
    return F.array_distinct(every)


def _segments(text: Column, length: Column, edits: int, shifts: range) -> list[Column]:
    """Marks of the ``edits + 1`` segments that a text of ``length`` has, read from ``text`` at each shift."""
    marks = []
    for i in range(edits + 1):
        start, end = F.floor(length * i / (edits + 1)).cast("int"), F.floor(length * (i + 1) / (edits + 1)).cast("int")
        marks += [F.xxhash64(F.lit(i), length, F.substring(text, start + 1 + shift, end - start)) for shift in shifts]
    return marks


def close_pairs(left: DataFrame, right: DataFrame, edits: int) -> DataFrame:
    """(left, right, distance) for all keys at most ``edits`` insertions, deletions and replacements apart.

    ``left`` and ``right`` have one column ``key`` of distinct texts without nulls. Two short texts that are so close
    share what is left after as many deletions in each. Of a long text's ``edits + 1`` segments, one at
    least is untouched, and found in the other text at most ``edits`` places away. So no pair is missed, and only texts
    that meet are compared.
    """
    key, length = F.col("key"), F.length("key")
    # Texts near the limit have both kinds of marks, so that pairs across it meet too.
    deletions = F.when(length <= SHORT + edits, F.transform(_left_over(F.when(length <= SHORT + edits, key), edits), lambda t: F.xxhash64(t)))
    none = F.array().cast("array<bigint>")
    own = F.when(length > SHORT, F.array(*_segments(key, length, edits, range(1))))
    wanted = [mark for longer in range(-edits, edits + 1) for mark in _segments(key, length + longer, edits, range(-edits, edits + 1))]
    marks = lambda segments: F.explode(F.array_distinct(F.concat(F.coalesce(deletions, none), F.coalesce(segments, none)))).alias("mark")
    met = left.select(key.alias("left"), marks(F.when(length > SHORT, F.array(*wanted)))).join(right.select(key.alias("right"), marks(own)), "mark")
    distance = F.levenshtein("left", "right", edits)
    return met.select("left", "right").distinct().withColumn("distance", distance).where(F.col("distance") >= 0)
