"""Rating-site jobs over the largest table.

One film receives about a tenth of all ratings, so every per-film statistic is
a partially aggregated ``groupBy`` (each task combines its own rows before the
shuffle), never a window over raw rows. Distinct rows come from a full-row
``dropDuplicates``, since rating rows promise no key.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions import titles
from cinelytics.functions.dates import epoch_to_utc_ntz
from cinelytics.jobs import sqlparts as q
from cinelytics.operators.spreading import spread
from cinelytics.session import fresh_path
from cinelytics.sources import read_table, write_table
from cinelytics.streaming.ratings_rollup import ratings_stream, run_rollup

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
QUANTILE_PROBABILITIES = [0.25, 0.5, 0.75]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def load_ratings(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed ratings table: epoch seconds become a UTC wall-clock timestamp; written as a stage table."""
    r = _ratings(spark, data_dir).select("user_id", "movie_id", "rating", epoch_to_utc_ntz(F.col("ts")).alias("rated_at"))
    out = output_path or fresh_path(spark, "stages/ratings")
    write_table(r, out)
    return spark.read.parquet(out)


LOAD_RATINGS_SQL = "SELECT user_id, movie_id, rating, make_timestamp(ts * 1000000) AS rated_at FROM ratings"


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct films, mean rating, first/last rating time and active UTC days.

    Distinct films and distinct days are found apart from each other, then counted together.
    """
    r = _ratings(spark, data_dir)
    by_film = spread(r, "user_id", "movie_id").dropDuplicates().groupBy("user_id", "movie_id").agg(
        F.count("*").alias("ratings"), F.count("rating").alias("rated"), F.sum("rating").alias("total"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    days = spread(r.select("user_id", F.floor(F.col("ts") / 86400).alias("day"))).distinct()
    return by_film.unionByName(days, allowMissingColumns=True).groupBy("user_id").agg(
        F.sum("ratings").alias("ratings"), F.count("movie_id").alias("films"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.count("day").alias("active_days"),
    )


USER_ACTIVITY_STATS_SQL = """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS films, avg(rating) AS mean_rating, min(ts) AS first_ts,
  max(ts) AS last_ts, count(DISTINCT floor(ts / 86400)) AS active_days
FROM (SELECT DISTINCT * FROM ratings) GROUP BY user_id
"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per film and UTC calendar month, with the film's running total."""
    r = spread(_ratings(spark, data_dir), "user_id", "movie_id").dropDuplicates()
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")), "month")
    g = r.groupBy("movie_id", month.alias("month")).agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    w = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("cumulative_ratings", F.sum("ratings").over(w))


MONTHLY_RATING_TREND_SQL = """
WITH g AS (SELECT movie_id, date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))::DATE AS month,
             count(*) AS ratings, avg(rating) AS mean_rating FROM (SELECT DISTINCT * FROM ratings) GROUP BY 1, 2)
SELECT movie_id, month, ratings, mean_rating,
  CAST(sum(ratings) OVER (PARTITION BY movie_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_ratings
FROM g
"""


def rating_leaderboard(spark: SparkSession, data_dir: str, min_ratings: int = 50, n: int = 20) -> DataFrame:
    """Best-rated rating-site films with at least ``min_ratings`` ratings, matched to catalogue ids by title key."""
    ml = read_table(spark, data_dir, "ml_movies").select("movie_id", F.col("title").alias("ml_title"))
    per = _ratings(spark, data_dir).groupBy("movie_id").agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    per = per.filter(F.col("ratings") >= min_ratings).join(ml, "movie_id")
    order = [F.desc("mean_rating"), F.desc("ratings"), F.asc("movie_id")]
    top = per.orderBy(*order).limit(n).withColumn("k", titles.title_key(F.col("ml_title")))
    cat = read_table(spark, data_dir, "movies").select(titles.title_key(F.col("title")).alias("k"), "id").filter(
        F.col("k").isNotNull()).groupBy("k").agg(F.min("id").alias("film_id"))
    return top.join(cat, "k", "left").withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "movie_id", "ml_title", "ratings", "mean_rating", "film_id")


RATING_LEADERBOARD_SQL = f"""
WITH p AS (SELECT r.movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings r
           WHERE r.movie_id IN (SELECT movie_id FROM ml_movies) GROUP BY r.movie_id HAVING count(*) >= 50),
t AS (SELECT p.*, ml.title AS ml_title, {q.title_key('ml.title')} AS k FROM p JOIN ml_movies ml ON p.movie_id = ml.movie_id
      ORDER BY mean_rating DESC, ratings DESC, movie_id LIMIT 20),
c AS (SELECT {q.title_key('title')} AS k, min(id) AS film_id FROM movies WHERE title IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, movie_id) AS INTEGER) AS rank, t.movie_id, t.ml_title,
  t.ratings, t.mean_rating, c.film_id FROM t LEFT JOIN c ON t.k = c.k
"""


def approx_distinct_report(spark: SparkSession, data_dir: str, log_entries: int = 14) -> DataFrame:
    """Distinct values per column by theta sketches, all in one pass.

    A sketch keeps ``2 ** log_entries`` hashes: it counts exactly up to that many
    distinct values and with a relative error of 0.8 % beyond.
    """
    estimates = _ratings(spark, data_dir).agg(
        *[F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)).alias(c) for c in RATING_COLUMNS])
    return estimates.unpivot([], RATING_COLUMNS, "column", "approx_distinct").withColumn(
        "approx_distinct", F.coalesce("approx_distinct", F.lit(0)).cast("long"))


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Rank-error-bounded quantiles of ratings per film and overall (movie_id null), via mergeable sketches."""
    r = _ratings(spark, data_dir)
    probs = [float(p) for p in QUANTILE_PROBABILITIES]
    qexpr = F.percentile_approx("rating", probs, accuracy)
    per = r.groupBy("movie_id").agg(F.count("*").alias("n"), qexpr.alias("qs"))
    overall = r.agg(F.count("*").alias("n"), qexpr.alias("qs")).select(F.lit(None).cast("long").alias("movie_id"), "n", "qs")
    both = per.unionByName(overall)
    z = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("qs").alias("quantile"))
    return both.select("movie_id", "n", F.explode(z).alias("z")).select("movie_id", "z.p", "n", F.col("z.quantile").cast("int").alias("quantile"))


def ratings_stream_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-film counts, distinct users, mean rating and time range maintained over a ratings stream."""
    base = root or fresh_path(spark, "streams/ratings_rollup")
    return run_rollup(spark, ratings_stream(spark, data_dir), base)


RATINGS_STREAM_ROLLUP_SQL = """
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating, min(ts) AS first_ts,
  max(ts) AS last_ts FROM (SELECT DISTINCT * FROM ratings) GROUP BY movie_id
"""
