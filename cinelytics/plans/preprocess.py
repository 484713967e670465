"""Full catalogue preprocessing as one chain of DataFrame steps.

load -> clean -> missing -> dates -> lists -> finance -> encode -> outliers ->
merge -> validate -> save. Every step is a DataFrame-to-DataFrame function,
so a caller can run the whole chain or any named part of it.

Scale notes: the catalogue is de-duplicated on ``id`` once (one shuffle by id).
Column statistics (null rates, medians, fences) return a handful of numbers
per column; medians and quartiles come from the distributed exact quantile
operator, so no column is merged in one task.
The rating-site side source is reduced to one row per title key before it is
joined, so a title key shared by many rating-site films never multiplies film
rows and the join's build side holds one row per key. The stage store writes
the cleaned and the final tables, which cuts lineage and lets a stopped run
resume. The feature table is written before the outlier step, whose statistics
take several passes over it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import lists, money, titles
from cinelytics.jobs.catalogue import GENRE_VOCABULARY, MAJOR_STUDIOS, typed_catalogue
from cinelytics.jobs.quality import clean_rows
from cinelytics.operators import features, films, missing, outliers, quality
from cinelytics.sources import StageStore

NUMERIC_COLUMNS = ["runtime", "popularity", "vote_average", "vote_count", "budget", "revenue"]
CATEGORICAL_COLUMNS = ["original_language", "status"]
TEXT_COLUMNS = ["title", "overview", "tagline", "homepage"]
OUTLIER_COLUMNS = ["budget", "revenue", "runtime", "popularity"]


def fill_missing(df: DataFrame) -> DataFrame:
    """Tiered numeric fill grouped by release year, then categorical and text fills."""
    with_year = df.withColumn("__year", F.year("release_date"))
    filled = missing.tiered_fill(with_year, NUMERIC_COLUMNS, "__year").drop("__year")
    return missing.categorical_fill(filled, CATEGORICAL_COLUMNS, TEXT_COLUMNS)


def add_dates(df: DataFrame, as_of_year: int = 2026) -> DataFrame:
    return features.date_features(df, as_of_year, "release_date")


def add_lists(df: DataFrame, credits: DataFrame) -> DataFrame:
    """Parsed list columns from the catalogue plus director and top-three cast from the credits."""
    c = films.distinct_credits(credits).select(
        "id",
        lists.director_or_unknown(F.col("crew")).alias("director"),
        lists.top_actors(F.col("cast"), 3).alias("top_cast"),
        F.size(lists.cast_names(F.col("cast"))).alias("actor_count"),
    )
    out = features.list_columns(df).join(c, "id", "left")
    return out.withColumn("director", F.coalesce(F.col("director"), F.lit("Unknown"))).withColumn(
        "top_cast", F.coalesce(F.col("top_cast"), F.array().cast("array<string>"))).withColumn(
        "actor_count", F.coalesce(F.col("actor_count"), F.lit(0)))


def add_finance(df: DataFrame) -> DataFrame:
    r, b = F.col("revenue"), F.col("budget")
    return (
        df.withColumn("profit", r - b)
        .withColumn("return_on_investment", money.roi(r, b))
        .withColumn("revenue_per_dollar", money.revenue_per_dollar(r, b))
        .withColumn("estimated_tickets", r / 10.0)
        .withColumn("weighted_rating", F.col("vote_average") * F.col("vote_count"))
    )


def encode(df: DataFrame) -> DataFrame:
    """Major-studio flag, genre multi-hot columns and sorted-position codes of the main categories."""
    out = df.withColumn("has_major_studio", features.has_any(F.col("companies_list"), MAJOR_STUDIOS))
    out = out.select("*", *features.multi_hot(F.col("genres_list"), GENRE_VOCABULARY, "genre_"))
    return features.sorted_codes(out, {"main_genre": "genre_code", "main_country": "country_code",
                                       "main_language": "language_code"})


def flag_outliers(df: DataFrame) -> DataFrame:
    """z-score and IQR flags; rows are kept so downstream steps decide what to do with them."""
    return outliers.flags(df, OUTLIER_COLUMNS)


def rating_site_summary(ml_movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per normalised title: rating rows and their mean over every rating-site film with that title."""
    per_film = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    keyed = ml_movies.select("movie_id", titles.title_key(F.col("title")).alias("title_key")).filter(
        F.col("title_key").isNotNull())
    return keyed.join(per_film, "movie_id", "left").groupBy("title_key").agg(
        F.count(F.lit(1)).alias("ml_matches"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ml_rating_count"),
        (F.sum("s") / F.sum("n")).alias("ml_rating_mean"),
    )


def merge_ratings(df: DataFrame, ml_movies: DataFrame, ratings: DataFrame) -> DataFrame:
    summary = rating_site_summary(ml_movies, ratings)
    out = df.withColumn("title_key", titles.title_key(F.col("title"))).join(summary, "title_key", "left").drop("title_key")
    return out.withColumn("ml_matches", F.coalesce(F.col("ml_matches"), F.lit(0).cast("long"))).withColumn(
        "ml_rating_count", F.coalesce(F.col("ml_rating_count"), F.lit(0).cast("long")))


def validation_report(df: DataFrame) -> DataFrame:
    """Column completeness, uniqueness and validity scores of the finished table."""
    return quality.quality_report(df)


def preprocess_catalogue(movies: DataFrame, credits: DataFrame, ml_movies: DataFrame, ratings: DataFrame,
                         store: StageStore, as_of_year: int = 2026) -> DataFrame:
    """Run every step; ``store`` keeps the cleaned table, the validation report and the result."""
    cleaned = store.run("clean", lambda: clean_rows(typed_catalogue(movies)))

    def build_features() -> DataFrame:
        df = fill_missing(cleaned)
        df = add_dates(df, as_of_year)
        df = add_lists(df, credits)
        df = add_finance(df)
        return encode(df)

    # The outlier fences take several passes; they read the written feature table
    # instead of re-running the joins and encodings for each pass.
    featured = store.run("features", build_features)
    result = store.run("catalogue", lambda: merge_ratings(flag_outliers(featured), ml_movies, ratings))
    store.run("validation", lambda: validation_report(result))
    return result


STEPS: dict[str, Callable[..., DataFrame]] = {
    "missing": fill_missing,
    "dates": add_dates,
    "finance": add_finance,
    "outliers": flag_outliers,
}


def run_steps(df: DataFrame, names: list[str]) -> DataFrame:
    """Apply the named single-input steps in the given order."""
    for n in names:
        df = STEPS[n](df)
    return df
