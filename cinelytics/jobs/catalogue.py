"""Catalogue jobs: typed load, filters and per-film features computed row by row.

None of these jobs shuffle except where they read distinct films; everything
else is a projection that stays inside one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions import lists, money
from cinelytics.functions.dates import iso_text_between, valid_date
from cinelytics.jobs import sqlparts as q
from cinelytics.operators import features, films
from cinelytics.session import fresh_path
from cinelytics.sources import RAW_SCHEMAS, read_table, write_table

# Exact company names that count as a major studio.
MAJOR_STUDIOS = [
    "Warner Bros. Pictures", "Universal Pictures", "Paramount Pictures", "20th Century Fox",
    "Walt Disney Pictures", "Sony Pictures", "Columbia Pictures", "Lionsgate", "DreamWorks SKG",
]

# Default genre vocabulary for multi-hot columns.
GENRE_VOCABULARY = [
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family", "Fantasy",
    "History", "Horror", "Music", "Mystery", "Romance", "Science Fiction", "TV Movie", "Thriller", "War",
    "Western",
]

# Keywords that get their own flag column, matched after lower-casing.
IMPORTANT_KEYWORDS = [
    "sequel", "based on novel", "superhero", "comic book", "action", "adventure", "romance", "horror", "thriller",
]

MOVIE_COLUMNS = [f.name for f in RAW_SCHEMAS["movies"].fields]


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


# ---------------------------------------------------------------- load


def typed_catalogue(movies: DataFrame) -> DataFrame:
    return movies.withColumn("release_date", valid_date(F.col("release_date")))


def load_catalogue(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Read the raw catalogue with its declared schema, type release_date, write the stage table."""
    out = output_path or fresh_path(spark, "stages/catalogue")
    write_table(typed_catalogue(_movies(spark, data_dir)), out)
    return spark.read.parquet(out)


LOAD_CATALOGUE_SQL = f"""
SELECT {', '.join(c if c != 'release_date' else q.valid_date('release_date') + ' AS release_date' for c in MOVIE_COLUMNS)}
FROM movies
"""

# ---------------------------------------------------------------- filters


def _iso(day: str | None) -> str | None:
    return None if day is None else datetime.date.fromisoformat(day).isoformat()


def date_range_filter(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Films released within [start, end]; rows without a valid date drop out once a bound is given."""
    raw = _movies(spark, data_dir)
    if start is not None or end is not None:
        raw = raw.filter(iso_text_between(F.col("release_date"), _iso(start), _iso(end)))
    df = raw.select("id", "title", valid_date(F.col("release_date")).alias("release_date"))
    if start is not None:
        df = df.filter(F.col("release_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("release_date") <= F.lit(end).cast("date"))
    return df


DATE_RANGE_FILTER_SQL = f"SELECT id, title, {q.valid_date('release_date')} AS release_date FROM movies"


def money_range_filter(spark: SparkSession, data_dir: str, min_budget: int | None = None, max_budget: int | None = None,
                       min_revenue: int | None = None, max_revenue: int | None = None) -> DataFrame:
    """Films whose budget and revenue lie inside the given inclusive bounds (absent or 0 = no bound)."""
    df = _movies(spark, data_dir).select("id", "title", "budget", "revenue")
    for colname, lo, hi in (("budget", min_budget, max_budget), ("revenue", min_revenue, max_revenue)):
        if lo:
            df = df.filter(F.col(colname) >= lo)
        if hi:
            df = df.filter(F.col(colname) <= hi)
    return df


MONEY_RANGE_FILTER_SQL = "SELECT id, title, budget, revenue FROM movies"


def dashboard_filter(spark: SparkSession, data_dir: str, genres: list[str] | None = None,
                     directors: list[str] | None = None, year_from: int | None = None,
                     year_to: int | None = None) -> DataFrame:
    """Dashboard selection by main genre, director and release-year range (empty list = no filter)."""
    movies = _movies(spark, data_dir)
    if year_from is not None or year_to is not None:
        movies = movies.filter(iso_text_between(
            F.col("release_date"), None if year_from is None else f"{year_from:04d}-01-01",
            None if year_to is None else f"{year_to:04d}-12-31"))
    df = films.with_credits(movies, read_table(spark, data_dir, "credits"), "left")
    df = df.select(
        "id", "title", films.main_genre(F.col("genres")).alias("main_genre"),
        lists.director_or_unknown(F.col("crew")).alias("director"),
        F.year(valid_date(F.col("release_date"))).alias("year"), "revenue", "budget",
    ).filter(F.col("year").isNotNull())
    if genres:
        df = df.filter(F.col("main_genre").isin(list(genres)))
    if directors:
        df = df.filter(F.col("director").isin(list(directors)))
    if year_from is not None:
        df = df.filter(F.col("year") >= year_from)
    if year_to is not None:
        df = df.filter(F.col("year") <= year_to)
    return df


DASHBOARD_FILTER_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM movies), c AS (SELECT DISTINCT * FROM credits)
SELECT f.id, f.title, {q.first_or_unknown(q.list_names('f.genres'))} AS main_genre,
       {q.director_or_unknown('c.crew')} AS director, {q.year('f.release_date')} AS year, f.revenue, f.budget
FROM f LEFT JOIN c ON f.id = c.id
WHERE {q.year('f.release_date')} IS NOT NULL
"""

# ---------------------------------------------------------------- list and credit parsing


def parse_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-encoded lists to arrays, with each list's first element and size."""
    return features.list_columns(_movies(spark, data_dir)).select(
        "id", "genres_list", "keywords_list", "companies_list", "countries_list", "languages_list",
        "main_genre", "main_company", "main_country", "main_language",
        "genre_count", "keyword_count", "company_count", "country_count", "language_count",
    )


_LISTS = [("genres", "genres_list", "main_genre", "genre_count"), ("keywords", "keywords_list", None, "keyword_count"),
          ("production_companies", "companies_list", "main_company", "company_count"),
          ("production_countries", "countries_list", "main_country", "country_count"),
          ("spoken_languages", "languages_list", "main_language", "language_count")]

PARSE_LIST_COLUMNS_SQL = (
    "WITH p AS (SELECT id, "
    + ", ".join(f"{q.list_names(src)} AS {arr}" for src, arr, _, _ in _LISTS)
    + " FROM movies) SELECT id, genres_list, keywords_list, companies_list, countries_list, languages_list, "
    + ", ".join(f"{q.first_or_unknown(arr)} AS {main}" for _, arr, main, _ in _LISTS if main)
    + ", "
    + ", ".join(f"CAST(len({arr}) AS INTEGER) AS {cnt}" for _, arr, _, cnt in _LISTS)
    + " FROM p"
)


def director_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director, top three billed actors and cast size of every credits row."""
    credits = read_table(spark, data_dir, "credits")
    names = lists.cast_names(F.col("cast"))
    return credits.select(
        "id", lists.director_or_unknown(F.col("crew")).alias("director"),
        F.slice(names, 1, 3).alias("top_3_actors"), F.size(names).alias("actor_count"),
    )


DIRECTOR_AND_CAST_SQL = f"""
SELECT id, {q.director_or_unknown('crew')} AS director, {q.object_names('"cast"')}[1:3] AS top_3_actors,
       CAST(len({q.object_names('"cast"')}) AS INTEGER) AS actor_count
FROM credits
"""

# ---------------------------------------------------------------- dates and money


def date_parts(spark: SparkSession, data_dir: str, as_of_year: int = 2026) -> DataFrame:
    """Calendar parts, weekend/season flags, film age and cyclic encodings of the release date."""
    return features.date_features(_movies(spark, data_dir), as_of_year).select(
        "id", "year", "month", "day", "quarter", "dayofweek", "is_weekend", "movie_age", "is_summer", "is_winter",
        "is_holiday", "month_sin", "month_cos", "quarter_sin", "quarter_cos",
    )


DATE_PARTS_SQL = f"""
WITH d AS (SELECT id, {q.valid_date('release_date')} AS d FROM movies)
SELECT id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(isodow(d) - 1 AS INTEGER) AS dayofweek,
  CAST(CASE WHEN d IS NULL THEN NULL WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(2026 - year(d) AS INTEGER) AS movie_age,
  CAST(CASE WHEN d IS NULL THEN NULL WHEN month(d) BETWEEN 5 AND 8 THEN 1 ELSE 0 END AS INTEGER) AS is_summer,
  CAST(CASE WHEN d IS NULL THEN NULL WHEN month(d) IN (11, 12, 1) THEN 1 ELSE 0 END AS INTEGER) AS is_winter,
  CAST(CASE WHEN d IS NULL THEN NULL WHEN month(d) IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
  sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos,
  sin(2 * pi() * quarter(d) / 4) AS quarter_sin, cos(2 * pi() * quarter(d) / 4) AS quarter_cos
FROM d
"""


def finance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit, return on investment, revenue per dollar, estimated tickets and weighted rating."""
    m = _movies(spark, data_dir)
    return m.select(
        "id", (F.col("revenue") - F.col("budget")).alias("profit"),
        money.roi(F.col("revenue"), F.col("budget")).alias("return_on_investment"),
        money.revenue_per_dollar(F.col("revenue"), F.col("budget")).alias("revenue_per_dollar"),
        (F.col("revenue") / 10.0).alias("estimated_tickets"),
        (F.col("vote_average") * F.col("vote_count")).alias("weighted_rating"),
    )


FINANCE_METRICS_SQL = f"""
SELECT id, revenue - budget AS profit, {q.roi()} AS return_on_investment,
  CASE WHEN budget > 0 THEN revenue / budget::DOUBLE WHEN budget IS NOT NULL THEN 0.0 END AS revenue_per_dollar,
  revenue / 10.0 AS estimated_tickets, vote_average * vote_count AS weighted_rating
FROM movies
"""


def size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film counts per right-closed runtime and revenue bucket, empty buckets included."""
    df = films.distinct_films(_movies(spark, data_dir))
    return features.bucket_counts(df)


SIZE_BUCKETS_SQL = """
WITH f AS (SELECT DISTINCT * FROM movies),
b AS (
  SELECT CASE WHEN runtime IS NULL OR runtime < 0 THEN NULL WHEN runtime <= 90 THEN 'Short' WHEN runtime <= 120 THEN 'Medium'
              WHEN runtime <= 150 THEN 'Long' ELSE 'Very Long' END AS rb,
         CASE WHEN revenue <= 0 OR revenue > 1e9 THEN NULL WHEN revenue <= 1e6 THEN '<1M' WHEN revenue <= 1e7 THEN '1M-10M'
              WHEN revenue <= 5e7 THEN '10M-50M' WHEN revenue <= 1e8 THEN '50M-100M' WHEN revenue <= 5e8 THEN '100M-500M'
              ELSE '500M-1B' END AS vb
  FROM f),
dims AS (SELECT * FROM (VALUES ('runtime', 'Short', 1), ('runtime', 'Medium', 2), ('runtime', 'Long', 3),
   ('runtime', 'Very Long', 4), ('revenue', '<1M', 1), ('revenue', '1M-10M', 2), ('revenue', '10M-50M', 3),
   ('revenue', '50M-100M', 4), ('revenue', '100M-500M', 5), ('revenue', '500M-1B', 6)) t(kind, bucket, bucket_order))
SELECT d.kind, d.bucket, CAST(d.bucket_order AS INTEGER) AS bucket_order,
  (SELECT count(*) FROM b WHERE (d.kind = 'runtime' AND b.rb = d.bucket) OR (d.kind = 'revenue' AND b.vb = d.bucket)) AS films
FROM dims d
"""


# ---------------------------------------------------------------- flags and encodings


def major_studio_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when any production company is exactly one of the nine major studios."""
    m = _movies(spark, data_dir)
    return m.select("id", features.has_any(lists.list_names(F.col("production_companies")), MAJOR_STUDIOS)
                    .alias("has_major_studio"))


def _in_list_sql(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


MAJOR_STUDIO_FLAG_SQL = f"""
SELECT id, CAST(len(list_intersect({q.list_names('production_companies')}, {_in_list_sql(MAJOR_STUDIOS)})) > 0 AS INTEGER)
  AS has_major_studio FROM movies
"""


def genre_multi_hot(spark: SparkSession, data_dir: str, vocabulary: list[str] | None = None) -> DataFrame:
    """One 0/1 column per vocabulary genre."""
    vocab = vocabulary or GENRE_VOCABULARY
    m = _movies(spark, data_dir).withColumn("genres_list", lists.list_names(F.col("genres")))
    return m.select("id", *features.multi_hot(F.col("genres_list"), vocab, "genre_"))


GENRE_MULTI_HOT_SQL = (
    f"WITH p AS (SELECT id, {q.list_names('genres')} AS g FROM movies) SELECT id, "
    + ", ".join(f"CAST(list_contains(g, '{v}') AS INTEGER) AS {features.flag_name('genre_', v)}" for v in GENRE_VOCABULARY)
    + " FROM p"
)


def genre_one_hot(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Main genre and its position among the ten most frequent main genres (null outside them)."""
    m = _movies(spark, data_dir).select("id", films.main_genre(F.col("genres")).alias("main_genre"))
    return features.top_index(m, "main_genre", top).select("id", "main_genre", "top_index")


GENRE_ONE_HOT_SQL = f"""
WITH m AS (SELECT id, {q.first_or_unknown(q.list_names('genres'))} AS main_genre FROM movies),
t AS (SELECT main_genre, CAST(row_number() OVER (ORDER BY count(*) DESC, main_genre) - 1 AS INTEGER) AS top_index
      FROM m GROUP BY main_genre ORDER BY count(*) DESC, main_genre LIMIT 10)
SELECT m.id, m.main_genre, t.top_index FROM m LEFT JOIN t ON m.main_genre = t.main_genre
"""


def label_encode(spark: SparkSession, data_dir: str, top_directors: int = 100) -> DataFrame:
    """Sorted-position codes of main genre, country, language and (top-100 or 'Other') director."""
    movies = _movies(spark, data_dir)
    credits = films.distinct_credits(read_table(spark, data_dir, "credits")).select("id", "crew")
    df = movies.join(credits, "id", "left").select(
        "id",
        films.main_genre(F.col("genres")).alias("main_genre"),
        lists.first_or_unknown(lists.list_names(F.col("production_countries"))).alias("main_country"),
        lists.first_or_unknown(lists.list_names(F.col("spoken_languages"))).alias("main_language"),
        lists.director_or_unknown(F.col("crew")).alias("director"),
    )
    df = features.keep_top_values(df, "director", top_directors, "Other")
    df = features.sorted_codes(df, {"main_genre": "genre_code", "main_country": "country_code",
                                    "main_language": "language_code", "director": "director_code"})
    return df.select("id", "genre_code", "country_code", "language_code", "director_code")


LABEL_ENCODE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM credits),
b AS (SELECT m.id, {q.first_or_unknown(q.list_names('m.genres'))} AS g,
        {q.first_or_unknown(q.list_names('m.production_countries'))} AS co,
        {q.first_or_unknown(q.list_names('m.spoken_languages'))} AS la,
        {q.director_or_unknown('c.crew')} AS d0
      FROM movies m LEFT JOIN c ON m.id = c.id),
top AS (SELECT d0 FROM b GROUP BY d0 ORDER BY count(*) DESC, d0 LIMIT 100),
e AS (SELECT b.*, CASE WHEN b.d0 IN (SELECT d0 FROM top) THEN b.d0 ELSE 'Other' END AS d FROM b)
SELECT id,
  CAST((SELECT count(DISTINCT x.g) FROM e x WHERE x.g < e.g) AS INTEGER) AS genre_code,
  CAST((SELECT count(DISTINCT x.co) FROM e x WHERE x.co < e.co) AS INTEGER) AS country_code,
  CAST((SELECT count(DISTINCT x.la) FROM e x WHERE x.la < e.la) AS INTEGER) AS language_code,
  CAST((SELECT count(DISTINCT x.d) FROM e x WHERE x.d < e.d) AS INTEGER) AS director_code
FROM e
"""


def keyword_flags(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Keyword count and a flag per important keyword (case-insensitive exact match)."""
    kws = keywords or IMPORTANT_KEYWORDS
    m = _movies(spark, data_dir).withColumn("kw", lists.list_names(F.col("keywords")))
    lowered = F.transform(F.col("kw"), lambda x: F.lower(x))
    return m.select(
        "id", F.size("kw").alias("keyword_count"),
        *[F.array_contains(lowered, k).cast("int").alias("has_keyword_" + k.replace(" ", "_")) for k in kws],
    )


KEYWORD_FLAGS_SQL = (
    f"WITH p AS (SELECT id, {q.list_names('keywords')} AS kw FROM movies) SELECT id, CAST(len(kw) AS INTEGER) AS keyword_count, "
    + ", ".join(f"CAST(list_contains(list_transform(kw, lambda x: lower(x)), '{k}') AS INTEGER) AS has_keyword_{k.replace(' ', '_')}"
                for k in IMPORTANT_KEYWORDS)
    + " FROM p"
)


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title length, words (single-space pieces, empties ignored) and digit flag; zeros for null."""
    t = F.col("title")
    return _movies(spark, data_dir).select(
        "id",
        F.coalesce(F.length(t), F.lit(0)).alias("title_length"),
        F.coalesce(F.size(F.filter(F.split(t, " "), lambda x: x != "")), F.lit(0)).cast("int").alias("title_words"),
        F.coalesce(t.rlike("[0-9]").cast("int"), F.lit(0)).alias("title_has_digit"),
    )


TITLE_FEATURES_SQL = """
SELECT id, CAST(coalesce(length(title), 0) AS INTEGER) AS title_length,
  CAST(coalesce(len(list_filter(string_split(title, ' '), lambda x: x <> '')), 0) AS INTEGER) AS title_words,
  CAST(coalesce(regexp_matches(title, '[0-9]'), false) AS INTEGER) AS title_has_digit
FROM movies
"""

