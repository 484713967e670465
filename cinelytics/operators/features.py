"""Per-film feature operators: list columns, calendar parts, buckets, flags and encodings."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions import lists
from cinelytics.functions.dates import valid_date
from cinelytics.operators.ranking import global_row_number


def list_columns(movies: DataFrame) -> DataFrame:
    """Arrays, first elements and sizes of the five text-encoded list columns."""
    arrays = {arr: lists.list_names(F.col(src)) for src, arr in (
        ("genres", "genres_list"), ("keywords", "keywords_list"), ("production_companies", "companies_list"),
        ("production_countries", "countries_list"), ("spoken_languages", "languages_list"))}
    df = movies.withColumns(arrays)
    derived = {main: lists.first_or_unknown(F.col(arr)) for arr, main in (
        ("genres_list", "main_genre"), ("companies_list", "main_company"),
        ("countries_list", "main_country"), ("languages_list", "main_language"))}
    derived.update({cnt: F.size(arr) for arr, cnt in (
        ("genres_list", "genre_count"), ("keywords_list", "keyword_count"), ("companies_list", "company_count"),
        ("countries_list", "country_count"), ("languages_list", "language_count"))})
    return df.withColumns(derived)


def date_features(df: DataFrame, as_of_year: int = 2026, date_col: str = "release_date") -> DataFrame:
    """Calendar parts, weekend and season flags, age and cyclic encodings; all null for a null date."""
    d = valid_date(F.col(date_col)) if dict(df.dtypes)[date_col] == "string" else F.col(date_col)
    out = df.withColumn("_d", d)
    m, qr = F.month("_d"), F.quarter("_d")

    def flag(cond: Column) -> Column:
        return F.when(F.col("_d").isNotNull(), cond.cast("int"))

    return out.withColumns({
        "year": F.year("_d"),
        "month": m,
        "day": F.dayofmonth("_d"),
        "quarter": qr,
        "dayofweek": F.weekday("_d"),
        "is_weekend": flag(F.weekday("_d") >= 5),
        "movie_age": (F.lit(as_of_year) - F.year("_d")).cast("int"),
        "is_summer": flag(m.between(5, 8)),
        "is_winter": flag(m.isin(11, 12, 1)),
        "is_holiday": flag(m.isin(11, 12)),
        "month_sin": F.sin(2 * math.pi * m / 12),
        "month_cos": F.cos(2 * math.pi * m / 12),
        "quarter_sin": F.sin(2 * math.pi * qr / 4),
        "quarter_cos": F.cos(2 * math.pi * qr / 4),
    }).drop("_d")


RUNTIME_BUCKETS = [("Short", 1), ("Medium", 2), ("Long", 3), ("Very Long", 4)]
REVENUE_BUCKETS = [("<1M", 1), ("1M-10M", 2), ("10M-50M", 3), ("50M-100M", 4), ("100M-500M", 5), ("500M-1B", 6)]


def runtime_bucket(runtime: Column) -> Column:
    """Right-closed runtime bucket: [0,90] Short, (90,120] Medium, (120,150] Long, above Very Long."""
    return (
        F.when(runtime.isNull() | (runtime < 0), F.lit(None).cast("string"))
        .when(runtime <= 90, "Short").when(runtime <= 120, "Medium").when(runtime <= 150, "Long")
        .otherwise("Very Long")
    )


def revenue_bucket(revenue: Column) -> Column:
    """Right-closed revenue bucket from (0, 1e6] to (5e8, 1e9]; null, 0, negative and above 1e9 give null."""
    return (
        F.when(revenue.isNull() | (revenue <= 0) | (revenue > 1e9), F.lit(None).cast("string"))
        .when(revenue <= 1e6, "<1M").when(revenue <= 1e7, "1M-10M").when(revenue <= 5e7, "10M-50M")
        .when(revenue <= 1e8, "50M-100M").when(revenue <= 5e8, "100M-500M").otherwise("500M-1B")
    )


def bucket_counts(films: DataFrame) -> DataFrame:
    """Counts per runtime and revenue bucket, in bucket order, with empty buckets as 0."""
    spark = films.sparkSession
    counted = films.select(
        F.explode(F.array(
            F.struct(F.lit("runtime").alias("kind"), runtime_bucket(F.col("runtime")).alias("bucket")),
            F.struct(F.lit("revenue").alias("kind"), revenue_bucket(F.col("revenue")).alias("bucket")),
        )).alias("b")
    ).select("b.kind", "b.bucket").filter(F.col("bucket").isNotNull()).groupBy("kind", "bucket").count()
    dims = spark.createDataFrame(
        [("runtime", b, o) for b, o in RUNTIME_BUCKETS] + [("revenue", b, o) for b, o in REVENUE_BUCKETS],
        "kind string, bucket string, bucket_order int",
    )
    return (
        dims.join(F.broadcast(counted), ["kind", "bucket"], "left")
        .select("kind", "bucket", "bucket_order", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("films"))
    )


def has_any(names: Column, values: list[str]) -> Column:
    """1 when the array shares any element with ``values`` (exact match), else 0."""
    return F.exists(names, lambda x: x.isin(list(values))).cast("int")


def flag_name(prefix: str, value: str) -> str:
    return prefix + re.sub(r"[^0-9a-z]+", "_", value.lower())


def multi_hot(names: Column, vocabulary: list[str], prefix: str) -> list[Column]:
    return [F.array_contains(names, v).cast("int").alias(flag_name(prefix, v)) for v in vocabulary]


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` most frequent values of ``col`` (ties by value) with their 0-based position.

    The limit runs as a partial top-k per partition, so only n rows per task reach the merge.
    """
    top = df.groupBy(col).count().orderBy(F.desc("count"), F.asc(col)).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc(col))
    return top.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def top_index(df: DataFrame, col: str, n: int) -> DataFrame:
    top = top_values(df, col, n).select(col, F.col("position").alias("top_index"))
    return df.join(F.broadcast(top), col, "left")


def keep_top_values(df: DataFrame, col: str, n: int, other: str) -> DataFrame:
    top = top_values(df, col, n).select(col, F.lit(True).alias("_keep"))
    return df.join(F.broadcast(top), col, "left").withColumn(
        col, F.when(F.col("_keep"), F.col(col)).otherwise(F.lit(other))
    ).drop("_keep")


def sorted_codes(df: DataFrame, codes: dict[str, str]) -> DataFrame:
    """Adds ``codes[column]``: the 0-based position of a value among its column's distinct values in binary order.

    The distinct values of all columns are gathered in one pass over ``df`` and numbered in many
    tasks. A null has no code, but takes the first position.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in codes])
    values = df.select(F.explode(pairs).alias("pair")).select("pair.column", "pair.value").distinct()
    numbered = global_row_number(values, [F.col("column").asc(), F.col("value").asc_nulls_first()], "number")
    first = {r["column"]: r["first"] for r in numbered.groupBy("column").agg(F.min("number").alias("first")).collect()}
    for column, code in codes.items():
        own = numbered.filter(F.col("column") == column).select(
            F.col("value").alias(column), (F.col("number") - first.get(column, 1)).cast("int").alias(code))
        df = df.join(own, column, "left")
    return df
