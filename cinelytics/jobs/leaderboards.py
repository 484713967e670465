"""Leaderboard jobs: directors, top films, studios, rating-site favourites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions import lists
from cinelytics.operators import aggregates, films
from cinelytics.sources import read_table
from cinelytics.jobs import sqlparts as q


def director_leaderboard(spark: SparkSession, data_dir: str, min_films: int = 3, n: int = 15) -> DataFrame:
    """Top directors by mean revenue among those with at least ``min_films`` films.

    Films are distinct catalogue rows inner-joined to their credits; a film's
    director is the first crew member whose job is exactly 'Director'.
    """
    joined = films.with_credits(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"), "inner")
    with_dir = joined.select("revenue", "vote_average", lists.director(F.col("crew")).alias("director"))
    return aggregates.director_leaderboard(with_dir, min_films, n)


DIRECTOR_LEADERBOARD_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM movies), c AS (SELECT DISTINCT * FROM credits),
j AS (SELECT f.revenue, f.vote_average, {q.director('c.crew')} AS director FROM f JOIN c ON f.id = c.id),
g AS (SELECT director, count(*) AS films, avg(revenue) AS mean_revenue, avg(vote_average) AS mean_rating
      FROM j WHERE director IS NOT NULL GROUP BY director HAVING count(*) >= 3)
SELECT CAST(row_number() OVER (ORDER BY mean_revenue DESC, director) AS INTEGER) AS rank, director, films,
       mean_revenue, mean_rating
FROM g ORDER BY mean_revenue DESC, director LIMIT 15
"""
