"""The revenue model as it is used: tested on past years, and asked about films that aren't out yet."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions import lists
from cinelytics.functions.dates import valid_date
from cinelytics.jobs.catalogue import typed_catalogue
from cinelytics.jobs.quality import clean_rows
from cinelytics.operators import films, ml
from cinelytics.operators.product_sums import Standardised, product_sums
from cinelytics.session import fresh_path
from cinelytics.sources import read_table
from cinelytics.sources.stages import written_once

PENALTIES = {"linear": 0.0, "ridge": 1.0}

UNRELEASED = ["Rumored", "Planned", "In Production", "Post Production"]

#: What is known of a film before its release; past revenue is that of earlier films by the same people.
KNOWN_BEFORE = ["budget", "runtime", "release_year", "release_month", "companies", "director_past", "company_past", *ml.GENRE_FEATURES]


def _clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The films that cleaning keeps, with release dates as text again."""
    kept = clean_rows(typed_catalogue(read_table(spark, data_dir, "movies")))
    return kept.withColumn("release_date", F.col("release_date").cast("string"))


# ---------------------------------------------------------------- backtest


def yearly_backtest(spark: SparkSession, data_dir: str, model_name: str = "ridge", least_films: int = 20) -> DataFrame:
    """Errors for each release year of a model that was fitted on all earlier years.

    ``baseline_mae`` is the error of guessing the mean revenue of those years. Years with fewer
    than ``least_films`` earlier films are left out. Linear and ridge models come from sums that
    one pass collects by year; tree models are fitted anew for each year.
    """
    rows = written_once(ml.feature_frame(_clean_films(spark, data_dir)).filter(F.col(ml.LABEL).isNotNull()), "backtest")
    if model_name in PENALTIES:
        predicted = _by_running_sums(rows, PENALTIES[model_name], least_films)
    else:
        predicted = _by_refitting(rows, model_name, least_films)
    y, error = F.col(ml.LABEL), F.col(ml.LABEL) - F.col("predicted")
    measured = predicted.groupBy(F.col("release_year").cast("int").alias("year")).agg(
        F.first("train_films").alias("train_films"), F.count("*").alias("test_films"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"), F.sum(error * error).alias("unexplained"), F.var_pop(y).alias("spread"), F.avg(F.abs(y - F.col("train_mean"))).alias("baseline_mae"))
    r2 = F.when(F.col("spread") > 0, 1 - F.col("unexplained") / (F.col("spread") * F.col("test_films")))
    return measured.select("year", "train_films", "test_films", "rmse", "mae", r2.alias("r2"), "baseline_mae")


def _by_running_sums(rows: DataFrame, alpha: float, least_films: int) -> DataFrame:
    features, sums = ml.MODEL_FEATURES, product_sums(rows, ml.MODEL_FEATURES, ml.LABEL, "release_year")
    earlier, models = np.zeros((2 * len(features) + 2,) * 2), []
    for year in sorted(sums):
        if earlier[-1, -1] >= max(least_films, 1):
            known = Standardised.of(earlier, lost_degrees=1)
            weights = np.where(known.deviations > 0, known.ridge(alpha) / np.where(known.deviations > 0, known.deviations, 1), 0)
            models.append((float(year), known.count, known.label_mean, known.means.tolist(), weights.tolist()))
        earlier = earlier + sums[year]
    # One row for each year.
    table = F.broadcast(rows.sparkSession.createDataFrame(models, "release_year double, train_films long, train_mean double, means array<double>, weights array<double>"))
    added = (F.coalesce((F.col(c) - F.col("means")[i]) * F.col("weights")[i], F.lit(0.0)) for i, c in enumerate(features))
    return rows.join(table, "release_year").withColumn("predicted", reduce(Column.__add__, added, F.col("train_mean")))


def _by_refitting(rows: DataFrame, model_name: str, least_films: int) -> DataFrame:
    counts, earlier, parts = rows.groupBy("release_year").agg(F.count("*").alias("n"), F.sum(ml.LABEL).alias("total")).orderBy("release_year").collect(), [0, 0.0], []
    for year, n, total in counts:
        if earlier[0] >= max(least_films, 1):
            model = ml.pipeline(ml.MODEL_FEATURES, ml.estimator(model_name)).fit(ml.training_rows(rows.filter(F.col("release_year") < year)))
            scored = model.transform(rows.filter(F.col("release_year") == year))
            parts.append(scored.select("release_year", ml.LABEL, F.col("prediction").alias("predicted"), F.lit(earlier[0]).cast("long").alias("train_films"), F.lit(earlier[1] / earlier[0]).alias("train_mean")))
        earlier = [earlier[0] + n, earlier[1] + total]
    none = rows.limit(0).select("release_year", ml.LABEL, *(F.lit(0.0).alias(c) for c in ("predicted", "train_films", "train_mean")))
    return reduce(DataFrame.union, parts) if parts else none


# ---------------------------------------------------------------- forecasts


def known_before_release(rows: DataFrame) -> DataFrame:
    """``KNOWN_BEFORE`` for films with ``crew`` and ``earned``, the revenue that others may learn from (null: none).

    ``director_past`` and ``company_past`` are mean revenues of films that the director or first
    company released before this one; a film without a date comes after all others.
    """
    day = F.coalesce(F.datediff(valid_date(F.col("release_date")), F.lit("1800-01-01").cast("date")), F.lit(1_000_000))
    companies = lists.list_names(F.col("production_companies"))
    rows = rows.withColumns({"day": day, "director": lists.director(F.col("crew")), "company": F.try_element_at(companies, F.lit(1)), "companies": F.size(companies).cast("double")})
    earned_before = lambda who: F.when(F.col(who).isNotNull(), F.avg("earned").over(
        Window.partitionBy(who, F.when(F.col(who).isNull(), F.col("id"))).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)))
    genres, date = lists.list_names(F.col("genres")), valid_date(F.col("release_date"))
    flags = {column: F.array_contains(genres, name).cast("double") for name, column in zip(ml.GENRES, ml.GENRE_FEATURES)}
    return rows.withColumns({"director_past": earned_before("director"), "company_past": earned_before("company"), **flags}).withColumns({
        "budget": F.col("budget").cast("double"), "runtime": F.col("runtime").cast("double"), "release_year": F.year(date).cast("double"), "release_month": F.month(date).cast("double"),
    }).select("id", "earned", *KNOWN_BEFORE)


def forecast_unreleased(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Predicted revenue and return on investment of films that are planned or in production.

    The model is a forest learnt from released films that cleaning keeps, and uses only what is
    known before a release: never votes, ratings, popularity or revenue of the film itself. It is
    saved under ``model_path``. ``predicted_roi`` is null without a positive budget.
    """
    crew = films.distinct_credits(read_table(spark, data_dir, "credits")).select("id", "crew")
    columns = ["id", "budget", "runtime", "release_date", "genres", "production_companies"]
    released = _clean_films(spark, data_dir).filter("status = 'Released'").select(*columns, F.col("revenue").cast("double").alias("earned"))
    planned = films.distinct_films(read_table(spark, data_dir, "movies")).filter(F.col("status").isin(UNRELEASED)).select(*columns, F.lit(None).cast("double").alias("earned"))
    rows = written_once(known_before_release(released.unionByName(planned).join(crew, "id", "left")), "forecast")
    forest = RandomForestRegressor(featuresCol="features", labelCol="earned", numTrees=trees, maxDepth=10, minInstancesPerNode=4, seed=seed)
    # A column that no released film has can't be filled with its mean.
    known = rows.filter("earned is not null").agg(*(F.count(c).alias(c) for c in KNOWN_BEFORE)).first()
    features = [c for c in KNOWN_BEFORE if known[c]]
    model = ml.pipeline(features, forest).fit(ml.training_rows(rows.filter("earned is not null")))
    model.write().overwrite().save(model_path or fresh_path(spark, "forecast_model"))
    scored = model.transform(rows.filter("earned is null")).select("id", F.col("budget").cast("long").alias("budget"), F.col("prediction").alias("predicted_revenue"))
    roi = F.when(F.col("budget") > 0, (F.col("predicted_revenue") - F.col("budget")) / F.col("budget"))
    return scored.withColumn("predicted_roi", roi)
