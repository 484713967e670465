"""Rating-site films linked to catalogue films whose titles are spelt slightly differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions import titles
from cinelytics.functions.dates import valid_date
from cinelytics.operators.close_keys import close_pairs
from cinelytics.sources import read_table

#: Stands for an unknown year in keys and comparisons.
NO_YEAR = -1


def spoken_title(title: Column) -> Column:
    """The title key with single spaces, and a final article moved to the front: 'Harbor, The' is 'the harbor'."""
    key = F.trim(F.regexp_replace(titles.title_key(F.trim(F.regexp_replace(title, r"\s+", " "))), r"\s+", " "))
    return F.regexp_replace(key, "^(.+), (the|a|an)$", "$2 $1")


def keyed_titles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(movie_id, key, year) of the rating site and (id, key, year) of the catalogue."""
    site_year = titles.trailing_year(F.col("title"))
    site = read_table(spark, data_dir, "ml_movies").select(
        "movie_id", spoken_title(F.col("title")).alias("key"), F.when(site_year != "", site_year.cast("int")).otherwise(NO_YEAR).alias("year"))
    shown = F.when(F.col("title").rlike(r"\S"), F.col("title")).otherwise(F.col("original_title"))
    films = read_table(spark, data_dir, "movies").select(
        "id", spoken_title(shown).alias("key"), F.coalesce(F.year(valid_date(F.col("release_date"))), F.lit(NO_YEAR)).alias("year"))
    return site, films


def approximate_title_match(spark: SparkSession, data_dir: str, edits: int = 2) -> DataFrame:
    """Per rating-site film, the catalogue film with the closest title, and how many characters differ; nulls if none fits.

    At most ``edits`` characters and a fifth of the longer title may differ, but no digit, so sequels
    stay apart. Known years may differ by one. Of equally close titles, the nearest year counts, then the smallest id.

    Titles are compared once each, and films with equal title and year are reduced to one before the join, so a
    title that many films share costs no more than its years.
    """
    site, films = keyed_titles(spark, data_dir)
    site_titles, film_titles = (t.where("key <> ''").select("key").distinct() for t in (site, films))
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    close = close_pairs(site_titles, film_titles, edits).where(
        (5 * F.col("distance") <= F.greatest(F.length("left"), F.length("right"))) & (digits("left") == digits("right")))
    dated = films.groupBy(F.col("key").alias("right"), F.col("year").alias("film_year")).agg(F.min("id").alias("film_id"))
    unknown = (F.col("year") == NO_YEAR) | (F.col("film_year") == NO_YEAR)
    apart = F.when(unknown, 2).otherwise(F.abs(F.col("year") - F.col("film_year")))
    best = site.select(F.col("key").alias("left"), "year").distinct().join(close, "left").join(dated, "right").where(unknown | (apart <= 1)).groupBy(
        F.col("left").alias("key"), "year").agg(F.min(F.struct("distance", apart.alias("apart"), "film_id")).alias("best"))
    return site.join(best, ["key", "year"], "left").select("movie_id", "best.film_id", "best.distance")
