"""Exact duplicates: documents whose texts are equal once white space is deleted.

A text that a third of all rows share must not meet in one task at once, so
copies are combined in three steps, each of which groups by the digest *and* the
full text: inside each input partition, among a few lanes of partitions, and
over all lanes. Every step leaves one row for each text, so the last one reads at
most one row for each text and lane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of input partitions that combine their copies before all of them do.
LANES = 32


def exact_duplicates(docs: DataFrame, lanes: int = LANES, number: str | None = None) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs doc_id and text; other columns are ignored. A null text counts as
    empty, and all empty texts form one group. Of equal texts, the one with the most
    characters before white space was deleted stays, then the smallest doc_id; a row
    without doc_id stays only if its whole group has none. Rows that repeat a doc_id
    and text count each in group_size and share one verdict. No rows: no result rows.

    With ``number``, a column that is unique in each row, exactly one row of a group is
    kept, whatever its doc_id, and the result has that column too.
    """
    own = [number] if number else []
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", *own, text.alias("text")).select(
        "doc_id",
        *own,
        F.length("text").alias("chars"),
        F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("content"),
    )
    digest = F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256")
    best = F.struct(F.isnull("doc_id").alias("nameless"), (-F.col("chars")).alias("chars"), "doc_id", *own)
    groups = (
        rows.select(digest, "content", best.alias("best"), (F.spark_partition_id() % lanes).alias("lane"))
        .groupBy("text_sha256", "content", "lane")
        .agg(F.min("best").alias("best"), F.count("*").alias("size"))
        .groupBy("text_sha256", "content")
        .agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
        .select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size", *(F.col(f"best.{c}").alias("keep_number") for c in own))
    )
    kept = F.col(number) == F.col("keep_number") if number else F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.select("doc_id", *own, digest).join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        kept.alias("kept"),
        "text_sha256",
        *own,
    )
