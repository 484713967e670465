"""Films whose daily number of ratings suddenly rises, watched while ratings arrive.

Redelivered ratings count once. Each micro-batch adds one small table, its new ratings
counted per film and day, and a table of the surges that it started or ended. A late rating
counts on its own day, so it can end surges of the following weeks: these appear as changes
too. A batch that is repeated after a restart replaces its own tables, so nothing is counted
twice.

Scale: ratings are combined per film and day before any shuffle by film, so a film with a
large share of all ratings is one row a day. A batch looks only at its own films, and at days
near its own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.streaming.ratings_rollup import take_in_new

DAILY_COLUMNS = "movie_id long, day date, ratings long, rating_sum long, rated long"


class SurgeWatch:
    """Counts per film and day under ``root``, and what is a surge.

    A day is a surge if it has at least ``min_ratings`` ratings, and more than ``factor`` times
    the daily mean of the ``window_days`` days before it.
    """

    def __init__(self, spark: SparkSession, root: str, window_days: int = 28, min_ratings: int = 10, factor: float = 3.0):
        self.spark, self.root = spark, root
        self.window_days, self.min_ratings, self.factor = window_days, min_ratings, factor

    def take_in(self, stream: DataFrame) -> None:
        """Count the ratings that have arrived since the last call."""
        take_in_new(stream, self._add, self.root)

    def by_day(self) -> DataFrame:
        """(movie_id, day, ratings, mean_rating, prior_daily, surge) for each day on which a film was rated."""
        days = self._daily().groupBy("movie_id", "day").agg(*(F.sum(c).alias(c) for c in ("ratings", "rating_sum", "rated")))
        return days.select("movie_id", "day", "ratings", F.try_divide("rating_sum", "rated").alias("mean_rating"),
                           self._prior("ratings").alias("prior_daily"), self._surge("ratings").alias("surge"))

    def changes(self) -> DataFrame:
        """(movie_id, day, ratings, surge, batch): surges as they were first seen, and those that late ratings ended."""
        return self._read("changes", "movie_id long, day date, ratings long, surge boolean")

    def _read(self, name: str, columns: str) -> DataFrame:
        return self.spark.read.schema(f"{columns}, batch long").parquet(os.path.join(self.root, name))

    def _daily(self) -> DataFrame:
        return self._read("per_film_and_day", DAILY_COLUMNS)

    def _prior(self, count: str) -> Column:
        before = Window.partitionBy("movie_id").orderBy(F.unix_date("day")).rangeBetween(-self.window_days, -1)
        return F.coalesce(F.sum(count).over(before), F.lit(0)) / self.window_days

    def _surge(self, count: str) -> Column:
        return (F.col(count) >= self.min_ratings) & (F.col(count) > self.factor * self._prior(count))

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day")
        batch.groupBy("movie_id", day).agg(
            F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated"),
        ).write.mode("overwrite").parquet(os.path.join(self.root, "per_film_and_day", f"batch={batch_id}"))

        daily = self._daily()
        own = daily.where(F.col("batch") == batch_id)
        first, last = own.agg(F.min("day"), F.max("day")).first()
        near = F.col("day").between(F.date_sub(F.lit(first), self.window_days), F.date_add(F.lit(last), self.window_days))
        counts = daily.where(near).join(own.select("movie_id").distinct(), "movie_id", "left_semi").groupBy("movie_id", "day").agg(
            F.sum("ratings").alias("ratings"), F.sum(F.when(F.col("batch") < batch_id, F.col("ratings")).otherwise(0)).alias("earlier"))
        judged = counts.select("movie_id", "day", "ratings", self._surge("ratings").alias("surge"), self._surge("earlier").alias("was_surge"))
        judged.where((F.col("day") >= F.lit(first)) & (F.col("surge") != F.col("was_surge"))).drop("was_surge").write.mode(
            "overwrite").parquet(os.path.join(self.root, "changes", f"batch={batch_id}"))
