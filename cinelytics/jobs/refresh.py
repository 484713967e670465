"""Bringing a stored film catalogue up to date with a newer export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators import films
from cinelytics.sources.stages import written_once
from cinelytics.sources.versions import VersionedTable

CHANGES = ["added", "changed", "unchanged", "kept"]


def compare_catalogues(stored: DataFrame, export: DataFrame) -> DataFrame:
    """All columns of the refreshed catalogue, with ``change`` and ``changed_columns``.

    Films of the export take its values, those that it lacks stay as stored. ``change`` is
    added, changed, unchanged or kept (not in the export); ``changed_columns`` names the columns
    that differ, in the order of the table. Nulls are equal to each other but not to empty text.
    Repeated rows of a film count once. Both tables must have the same columns.
    """
    if stored.columns != export.columns:
        raise ValueError(f"columns differ: {stored.columns} and {export.columns}")
    values = [c for c in stored.columns if c != "id"]
    side = lambda table, mark: films.distinct_films(table).select("id", F.struct(*values).alias(mark))
    both = side(stored, "old").join(side(export, "new"), "id", "full")
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)))
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept").when(F.size("changed_columns") > 0, "changed").otherwise("unchanged")
    compared = both.withColumn("changed_columns", F.when(in_both, differ).otherwise(F.array().cast("array<string>"))).withColumn("change", change)
    return compared.withColumn("row", F.coalesce("new", "old")).select("id", *(F.col(f"row.{c}").alias(c) for c in values), "change", "changed_columns").select(*stored.columns, "change", "changed_columns")


def refresh_catalogue(catalogue: VersionedTable, export: DataFrame) -> DataFrame:
    """Refresh the stored ``catalogue`` by a newer ``export`` and return what ``compare_catalogues`` found.

    The new version is written beside the old one and replaces it once it is complete; a
    refresh that stops before leaves the old one in use and can be started again. Nothing is
    written where nothing changed.
    """
    stored = catalogue.read()
    compared = written_once(compare_catalogues(stored, export), "catalogue_refresh")
    if not compared.filter(F.col("change").isin("added", "changed")).isEmpty():
        catalogue.write(compared.select(stored.columns))
    return compared
