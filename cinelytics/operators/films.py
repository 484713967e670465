"""Base film frames: distinct catalogue rows, the credits join and derived columns.

The catalogue promises that rows with the same film id are copies, so the
distinct films are obtained by de-duplicating on ``id`` alone. That shuffles the
rows by id, and a later join with credits (de-duplicated the same way) reuses
the partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import lists, money
from cinelytics.functions.dates import valid_date


def distinct_films(movies: DataFrame) -> DataFrame:
    return movies.dropDuplicates(["id"])


def distinct_credits(credits: DataFrame) -> DataFrame:
    return credits.dropDuplicates(["id"])


def with_credits(movies: DataFrame, credits: DataFrame, how: str = "left") -> DataFrame:
    """Distinct films joined to distinct credits on id; the catalogue's title is kept."""
    c = distinct_credits(credits).select("id", "cast", "crew")
    return distinct_films(movies).join(c, "id", how)


def main_genre(genres: Column) -> Column:
    return lists.first_or_unknown(lists.list_names(genres))


def add_film_columns(df: DataFrame) -> DataFrame:
    """Derived columns most jobs share. Unused ones are pruned by the optimizer."""
    out = df.withColumn("release", valid_date(F.col("release_date")))
    out = out.withColumn("year", F.year("release"))
    out = out.withColumn("genres_list", lists.list_names(F.col("genres")))
    out = out.withColumn("main_genre", lists.first_or_unknown(F.col("genres_list")))
    out = out.withColumn("roi", money.roi(F.col("revenue"), F.col("budget")))
    if "crew" in df.columns:
        out = out.withColumn("director", lists.director_or_unknown(F.col("crew")))
    return out
