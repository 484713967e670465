"""Sampling and split jobs over distinct films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.dates import valid_date
from cinelytics.operators import films, sampling
from cinelytics.operators.stats import first_row
from cinelytics.sources import read_table


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.distinct_films(read_table(spark, data_dir, "movies"))


def five_year_stratum(release_date: F.Column) -> F.Column:
    return F.floor(F.year(valid_date(release_date)) / 5).cast("int")


def repeatable_sample(spark: SparkSession, data_dir: str, fraction: float | None = 0.1, n: int | None = None,
                      seed: int = 42) -> DataFrame:
    """Films with u(id, seed) < fraction, or the n films with the smallest u when ``n`` is given."""
    f = _films(spark, data_dir).select("id", "title")
    if n is not None:
        return sampling.count_sample(f, "id", n, seed)
    return sampling.fraction_sample(f, "id", fraction, seed)


REPEATABLE_SAMPLE_SQL = """
SELECT id, title FROM (SELECT DISTINCT * FROM movies)
WHERE ('0x' || substr(sha256('42:' || CAST(id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 < 0.1
"""


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable train/test split, round(0.2 n) test rows per five-year release stratum."""
    f = _films(spark, data_dir).select("id", "release_date")
    return sampling.stratified_split(f, "id", five_year_stratum(F.col("release_date")), test_share, seed).select(
        "id", "stratum", "split")


def target_binned_downsample(spark: SparkSession, data_dir: str, cap: int = 150_000, seed: int = 42,
                             bins: int = 10) -> DataFrame:
    """Downsample to about ``cap`` films keeping each of ten equal-width revenue bins' share."""
    f = _films(spark, data_dir).select("id", F.col("revenue").cast("double").alias("revenue"))
    s = first_row(f.agg(F.count(F.lit(1)).alias("n"), F.min("revenue").alias("lo"), F.max("revenue").alias("hi")))
    n, lo, hi = s.get("n") or 0, s.get("lo"), s.get("hi")
    width = ((hi - lo) / bins) if n else 0.0
    b = F.lit(0) if not width else F.least(F.floor((F.col("revenue") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    binned = f.withColumn("revenue_bin", b.cast("int"))
    if n <= cap:
        return binned.select("id", "revenue_bin")
    return sampling.keep_share_per_group(binned, "id", "revenue_bin", cap / n, seed).select("id", "revenue_bin")
