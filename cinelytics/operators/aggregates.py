"""Grouped statistics and leaderboards over film frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def director_leaderboard(films: DataFrame, min_films: int = 3, n: int = 15) -> DataFrame:
    """Directors with at least ``min_films`` films, top ``n`` by mean revenue (ties by name)."""
    per_director = (
        films.filter(F.col("director").isNotNull())
        .groupBy("director")
        .agg(F.count("*").alias("films"), F.avg("revenue").alias("mean_revenue"), F.avg("vote_average").alias("mean_rating"))
        .filter(F.col("films") >= min_films)
    )
    top = per_director.orderBy(F.desc("mean_revenue"), F.asc("director")).limit(n)
    w = Window.orderBy(F.desc("mean_revenue"), F.asc("director"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "director", "films", "mean_revenue", "mean_rating"
    )
