"""One master row per film from the catalogue and all side sources."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions import lists, money, titles
from cinelytics.functions.dates import valid_date
from cinelytics.jobs import sqlparts as q
from cinelytics.jobs.sources_merge import omdb_clean
from cinelytics.operators import films
from cinelytics.session import fresh_path
from cinelytics.sources import StageStore, read_table

#: Marks that stand beside years in match keys: a row of any year, and one without a year.
ANY_YEAR, NO_YEAR = -1, -2


def offered_years(year: Column) -> Column:
    """The year marks under which a row can be found. Two rows fit if one asks for a mark that the other offers,

    which is when both years are known and at most one apart, or either is unknown.
    """
    return F.when(year.isNotNull(), F.array(year - 1, year, year + 1, F.lit(ANY_YEAR))).otherwise(F.array(F.lit(NO_YEAR), F.lit(ANY_YEAR)))


def asked_years(year: Column) -> Column:
    return F.when(year.isNotNull(), F.array(year, F.lit(NO_YEAR))).otherwise(F.array(F.lit(ANY_YEAR)))


def film_keys(movies: DataFrame) -> DataFrame:
    """Distinct films with the keys that side sources match on."""
    title = F.col("title")
    return films.distinct_films(movies).select(
        "id", "title", F.year(valid_date(F.col("release_date"))).alias("year"), titles.title_key(title).alias("site_key"),
        F.when(titles.simplified_title(title) != "", titles.simplified_title(title)).alias("chart_key"))


def rating_site_films(ml_movies: DataFrame) -> DataFrame:
    year = titles.trailing_year(F.col("title"))
    return ml_movies.withColumns({"site_key": titles.title_key(F.col("title")), "year": F.when(year != "", year.cast("int"))})


def chart_rows(box_office: DataFrame) -> DataFrame:
    title = titles.simplified_title(F.col("title"))
    return box_office.distinct().withColumns({"chart_key": F.when(title != "", title), "gross_usd": money.text_to_long(F.col("gross"))})


def combine_all_sources(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Every film once, with its best match in credits, rating site, external lookup and yearly charts.

    Each side source is first reduced to the best row of each match key, so films that share a
    title never multiply: smallest movie_id, smallest imdb_id, or lowest chart rank and then
    highest gross. Rating-site films must lie within a year of the film where both years are
    known. ``sources`` counts the side sources that match. Side rows that fit no film are
    written to ``unmatched_<source>`` under ``output_root``, the rating site's with their years.
    """
    table = lambda name: read_table(spark, data_dir, name)
    store = StageStore(spark, output_root or fresh_path(spark, "combine_all_sources"))
    keyed = store.save("films", film_keys(table("movies")))
    site, lookup, chart = rating_site_films(table("ml_movies")), table("omdb").distinct(), chart_rows(table("box_office"))
    credits = films.distinct_credits(table("credits"))

    crew = credits.select("id", lists.director_or_unknown(F.col("crew")).alias("director"))
    offers = site.select("site_key", "movie_id", F.explode(offered_years(F.col("year"))).alias("mark"))
    best_site = offers.groupBy("site_key", "mark").agg(F.min("movie_id").alias("movie_id"))
    asks = keyed.filter(F.col("site_key").isNotNull()).select("id", "site_key", F.explode(asked_years(F.col("year"))).alias("mark"))
    site_match = asks.join(best_site, ["site_key", "mark"]).groupBy("id").agg(F.min("movie_id").alias("ml_movie_id"))
    rated = table("ratings").groupBy(F.col("movie_id").alias("ml_movie_id")).agg(F.count("*").alias("n"), F.avg("rating").alias("ml_mean_rating"))
    site_match = site_match.join(rated, "ml_movie_id", "left")
    best_lookup = omdb_clean(lookup).groupBy("title").agg(F.min(F.struct("imdb_id", "imdb_rating")).alias("lookup"))
    # Nulls come first in ascending order, so a missing gross counts as less than any other.
    order = F.struct("rank", F.col("gross_usd").isNull().alias("unknown"), (-F.col("gross_usd")).alias("less"))
    best_chart = chart.filter(F.col("chart_key").isNotNull()).groupBy("chart_key", "year").agg(F.min_by(F.struct("rank", "gross_usd"), order).alias("chart"))

    joined = keyed.join(crew, "id", "left").join(site_match, "id", "left").join(best_lookup, "title", "left").join(best_chart, ["chart_key", "year"], "left")
    found = [F.col(c).isNotNull().cast("int") for c in ("director", "ml_movie_id", "lookup", "chart")]
    master = store.save("master", joined.select(
        "id", "title", "year", "director", "ml_movie_id", F.when(F.col("ml_movie_id").isNotNull(), F.coalesce("n", F.lit(0))).alias("ml_ratings"), "ml_mean_rating",
        F.col("lookup.imdb_id").alias("imdb_id"), F.col("lookup.imdb_rating").alias("imdb_rating"),
        F.col("chart.rank").alias("chart_rank"), F.col("chart.gross_usd").alias("chart_gross"), sum(found[1:], found[0]).alias("sources")))

    film_offers = keyed.select("site_key", F.explode(offered_years(F.col("year"))).alias("mark")).distinct()
    fitting = site.select("movie_id", "site_key", F.explode(asked_years(F.col("year"))).alias("mark")).join(film_offers, ["site_key", "mark"], "left_semi")
    store.save("unmatched_ml_movies", site.drop("site_key").join(fitting.select("movie_id"), "movie_id", "left_anti"))
    store.save("unmatched_credits", credits.join(keyed, "id", "left_anti"))
    store.save("unmatched_omdb", lookup.join(keyed, "title", "left_anti"))
    store.save("unmatched_box_office", chart.join(keyed, ["chart_key", "year"], "left_anti").drop("chart_key"))
    return master


COMBINE_ALL_SOURCES_SQL = f"""
WITH f AS (SELECT id, title, {q.year('release_date')} AS year, {q.title_key('title')} AS k, {q.simplified_title('title')} AS sk FROM (SELECT DISTINCT * FROM movies)),
c AS (SELECT id, {q.director_or_unknown('crew')} AS director FROM (SELECT DISTINCT * FROM credits)),
s AS (SELECT movie_id, {q.title_key('title')} AS k, TRY_CAST(nullif(regexp_extract(title, '\\(([0-9]{{4}})\\)\\s*$', 1), '') AS INTEGER) AS y FROM ml_movies),
sm AS (SELECT f.id, min(s.movie_id) AS ml_movie_id FROM f JOIN s ON f.k = s.k AND (f.year IS NULL OR s.y IS NULL OR abs(f.year - s.y) <= 1) GROUP BY f.id),
r AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM ratings GROUP BY movie_id),
om AS (SELECT title, min(imdb_id) AS imdb_id, arg_min(coalesce({q.plain_number('imdb_rating')}, 0.0), imdb_id) AS imdb_rating FROM omdb GROUP BY title),
b AS (SELECT {q.simplified_title('title')} AS sk, year, rank, TRY_CAST(regexp_replace(gross, '[$,]', '', 'g') AS BIGINT) AS gross FROM box_office),
bo AS (SELECT * FROM b WHERE sk <> '' QUALIFY row_number() OVER (PARTITION BY sk, year ORDER BY rank, gross DESC NULLS LAST) = 1)
SELECT f.id, f.title, f.year, c.director, sm.ml_movie_id, CASE WHEN sm.ml_movie_id IS NOT NULL THEN coalesce(r.n, 0) END AS ml_ratings, r.mean AS ml_mean_rating,
  om.imdb_id, om.imdb_rating, bo.rank AS chart_rank, bo.gross AS chart_gross,
  CAST((c.id IS NOT NULL)::INT + (sm.id IS NOT NULL)::INT + (om.imdb_id IS NOT NULL)::INT + (bo.rank IS NOT NULL)::INT AS INTEGER) AS sources
FROM f LEFT JOIN c ON f.id = c.id LEFT JOIN sm ON f.id = sm.id LEFT JOIN r ON sm.ml_movie_id = r.movie_id
  LEFT JOIN om ON f.title = om.title LEFT JOIN bo ON f.sk = bo.sk AND f.year = bo.year
"""
