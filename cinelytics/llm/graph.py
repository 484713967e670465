"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.sources.stages import written_once


def _stars(links: DataFrame, both: bool) -> DataFrame:
    """Link the neighbours of each node (with ``both`` the larger, else the smaller ones) to the smallest."""
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both:
        pairs = pairs.union(links.select("b", "a"))
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = pairs.join(least, "node")
    if both:
        moved = moved.where(F.col("other") > F.col("node"))
    else:
        moved = moved.union(least.select("node", F.col("node").alias("other"), "least"))
    return moved.select(F.col("other").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component.

    Rounds of large and small stars bring every node to the smallest one it reaches, in a
    number of rounds that grows with the logarithm of the longest path. Each round's links
    are a table in the shared folder, so a lost executor costs one round at most.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current, before = written_once(ordered, "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = written_once(_stars(_stars(current, both=True), both=False), "components")
