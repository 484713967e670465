"""Model-facing operators on MLlib: feature frames, estimator presets, pipelines and metrics.

Every model is a ``Pipeline(Imputer(mean) -> VectorAssembler -> StandardScaler -> regressor)``
so missing features are filled and scaled with statistics learned on the
training rows only, and a saved ``PipelineModel`` scores new rows the same way.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import lists
from cinelytics.functions.dates import valid_date
from cinelytics.operators.features import flag_name
from cinelytics.operators.stats import first_row

GENRES = [
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family", "Fantasy",
    "History", "Horror", "Music", "Mystery", "Romance", "Science Fiction", "TV Movie", "Thriller", "War",
    "Western",
]
BASE_FEATURES = ["budget", "popularity", "runtime", "vote_count", "vote_average", "release_year"]
GENRE_FEATURES = [flag_name("genre_", g) for g in GENRES]
MODEL_FEATURES = BASE_FEATURES + GENRE_FEATURES
LABEL = "revenue"

#: Training rows that one task holds. Each level of a tree is a pass over them, so they are few enough to share the work.
TRAINING_ROWS_PER_PARTITION = 25_000


def feature_frame(films: DataFrame) -> DataFrame:
    """id, label, five-year stratum and the model features of each distinct film."""
    g = lists.list_names(F.col("genres"))
    year = F.year(valid_date(F.col("release_date")))
    return films.select(
        "id", F.col("revenue").cast("double").alias(LABEL), F.floor(year / 5).cast("int").alias("stratum"),
        *[F.col(c).cast("double").alias(c) for c in ["budget", "popularity", "runtime", "vote_count", "vote_average"]],
        year.cast("double").alias("release_year"),
        *[F.array_contains(g, name).cast("double").alias(flag_name("genre_", name)) for name in GENRES],
    )


def modelling_rows(features: DataFrame) -> DataFrame:
    """Rows fit for training: budget and revenue at least 100 and a valid release year."""
    return features.filter((F.col("budget") >= 100) & (F.col(LABEL) >= 100) & F.col("release_year").isNotNull())


def ridge_reg_param(df: DataFrame, alpha: float, label: str = LABEL) -> float:
    """MLlib regParam equal to a penalty ``alpha * ||w||^2`` on the summed squared error.

    MLlib scales the squared loss by 1/(2n) and the penalty by the label's
    population standard deviation, so ``alpha * std_pop(y) / n`` gives the
    textbook ridge minimiser.
    """
    s = first_row(df.agg(F.count(F.col(label)).alias("n"), F.stddev_pop(F.col(label)).alias("sd")))
    n, sd = s.get("n") or 0, s.get("sd") or 0.0
    return alpha * sd / n if n else 0.0


def estimator(name: str, ridge_param: float = 0.0, seed: int = 42, trees: int = 200, rounds: int = 200):
    """Regressors by name: linear, ridge, lasso, elastic_net, random_forest, gradient_boosting."""
    if name == "linear":
        return LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal")
    if name == "ridge":
        return LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal", regParam=ridge_param,
                                elasticNetParam=0.0, standardization=False)
    if name in ("lasso", "elastic_net"):
        # L1 (lasso) or an even L1/L2 mix; the penalty is a plain regParam on scaled features.
        return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=ridge_param or 0.1,
                                elasticNetParam=1.0 if name == "lasso" else 0.5)
    if name == "random_forest":
        # Deep trees grow faster when each row remembers its node than when it descends from the root at every level.
        return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=trees, maxDepth=15,
                                     minInstancesPerNode=4, featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True)
    if name == "gradient_boosting":
        return GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=rounds, stepSize=0.05, maxDepth=7,
                            subsamplingRate=0.7, seed=seed)
    raise ValueError(f"unknown model {name!r}")


MODEL_NAMES = ["linear", "ridge", "random_forest", "gradient_boosting"]


def preparation(features: list[str]) -> list:
    """Stages that fill missing features with their means and scale them."""
    filled = [f"{c}__f" for c in features]
    return [
        Imputer(strategy="mean", inputCols=features, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def pipeline(features: list[str], model) -> Pipeline:
    return Pipeline(stages=[*preparation(features), model])


def fit_side_by_side(train: DataFrame, features: list[str], regressors: dict) -> dict[str, PipelineModel]:
    """Fit several regressors at the same time on rows that are filled and scaled once.

    Each result is a whole pipeline that takes raw features.
    """
    prepared = Pipeline(stages=preparation(features)).fit(train)
    rows = prepared.transform(train).select("features", LABEL).persist()
    try:
        with ThreadPool(len(regressors)) as pool:
            fitted = pool.map(lambda regressor: regressor.fit(rows), regressors.values())
    finally:
        rows.unpersist()
    return {name: PipelineModel([*prepared.stages, model]) for name, model in zip(regressors, fitted)}


def with_predictions(rows: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Add ``pred_<name>`` for each model; a prediction that is no finite number is null."""
    for name, model in models.items():
        kept = rows.columns
        rows = model.transform(rows).select(*kept, safe_prediction(F.col("prediction")).alias(f"pred_{name}"))
    return rows


def safe_prediction(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def regression_metrics(df: DataFrame, y: str, pred: str) -> DataFrame:
    """One row: n, mse, rmse, mae, mape (fraction, y != 0), mape_pct (|y| + 1e-10), r2 (null when SStot = 0)."""
    d = df.select(F.col(y).cast("double").alias("y"), F.col(pred).cast("double").alias("p")).filter(
        F.col("y").isNotNull() & F.col("p").isNotNull())
    err = F.col("y") - F.col("p")
    one = d.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))).alias("mape"),
        (100.0 * F.avg(F.abs(err) / (F.abs(F.col("y")) + 1e-10))).alias("mape_pct"),
        F.sum(err * err).alias("ss_res"), F.var_pop("y").alias("var_y"),
    )
    ss_tot = F.col("var_y") * F.col("n")
    return one.select("n", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "mape_pct",
                      F.when(ss_tot > 0, 1 - F.col("ss_res") / ss_tot).alias("r2"))


def actual_vs_predicted(scored: DataFrame, key: str = "id", y: str = LABEL, pred: str = "prediction") -> DataFrame:
    """Per row: the actual value, the prediction and the residual (actual - predicted)."""
    return scored.select(key, F.col(y).cast("double").alias("actual"), F.col(pred).cast("double").alias("predicted"),
                         (F.col(y).cast("double") - F.col(pred).cast("double")).alias("residual"))


def training_rows(df: DataFrame, rows_per_partition: int = TRAINING_ROWS_PER_PARTITION, key: str = "id") -> DataFrame:
    """Rows placed and ordered by ``key``, over as many partitions as they fill.

    Forests and boosting draw their samples partition by partition, so the same
    rows in the same places give the same model, however they were read. Boosting
    runs several jobs a round; half-empty partitions would only add tasks to each.
    """
    return df.repartition(max(1, -(-df.count() // rows_per_partition)), key).sortWithinPartitions(key)
