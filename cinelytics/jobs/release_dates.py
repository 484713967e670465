"""Competition between films released at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.operators.films import add_film_columns, distinct_films
from cinelytics.sources.catalog import read_table


def release_competition(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per dated film: films, same-genre films and budget released at most ``days`` before or after it.

    Films are summed up per date first and only those sums are spread over the neighbouring
    dates, so the work doesn't grow with the number of rival pairs. The two largest budgets
    around a date are enough to name each film's largest rival.
    """
    films = add_film_columns(distinct_films(read_table(spark, data_dir, "movies"))).where("release is not null").select(
        "id", F.col("release").alias("release_date"), "main_genre", "budget", F.greatest("budget", F.lit(0)).alias("spent"))
    around = F.explode(F.sequence(F.date_sub("release_date", days), F.date_add("release_date", days))).alias("day")
    dates = films.groupBy("release_date").agg(F.count("*").alias("n"), F.sum("spent").alias("spent")).select(around, "n", "spent")
    dates = dates.groupBy("day").agg(F.sum("n").alias("films"), F.sum("spent").alias("total"))
    genres = films.groupBy("release_date", "main_genre").agg(F.count("*").alias("n")).select(around, "main_genre", "n")
    genres = genres.groupBy("day", "main_genre").agg(F.sum("n").alias("genre_films"))
    order = [F.desc("budget"), F.asc("id")]
    place = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(*order))
    largest = films.withColumn("place", place("release_date")).where("place <= 2").select(around, "id", "budget")
    largest = largest.withColumn("place", place("day")).where("place <= 2").groupBy("day").agg(
        F.max(F.when(F.col("place") == 1, F.col("id"))).alias("first"), F.max(F.when(F.col("place") == 2, F.col("id"))).alias("second"))
    day = F.col("release_date").alias("day")
    return films.select("*", day).join(dates, "day").join(genres, ["day", "main_genre"]).join(largest, "day").select(
        "id",
        "release_date",
        (F.col("films") - 1).alias("rivals"),
        F.when(F.col("main_genre") == "Unknown", 0).otherwise(F.col("genre_films") - 1).cast("long").alias("genre_rivals"),
        (F.col("total") - F.col("spent")).alias("rival_budget"),
        F.when(F.col("first") == F.col("id"), F.col("second")).otherwise(F.col("first")).alias("top_rival_id"),
    )
