"""Modelling jobs on MLlib: scaling, feature selection, PCA, clustering, regressions, tuning,
stacking, attribution, batch scoring and prediction fusion.

Fitted pipelines are saved under a model root (by default a folder of the
session's checkpoint directory keyed by the input folder), so scoring,
importance and fusion jobs reuse the models that the comparison job trained.
"""

from __future__ import annotations

import math
import os
import random
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator, RegressionEvaluator
from pyspark.ml.feature import PCA, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.hashing import md5_mod
from cinelytics.operators import films, ml, sampling
from cinelytics.operators import tree_attribution as shapley
from cinelytics.operators.product_sums import Standardised, product_sums
from cinelytics.operators.quantiles import column_quantiles
from cinelytics.operators.stats import first_row
from cinelytics.session import scratch_path
from cinelytics.sources.stages import StageStore, folder_version, written_once
from cinelytics.sources import read_table, write_table

SCALE_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]
LINEAR_FEATURES = ["budget", "runtime", "popularity", "vote_average", "vote_count"]
KMEANS_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_average"]
LEAKAGE = {"revenue", "profit", "return_on_investment", "roi", "estimated_tickets"}

TREE_MODELS = ["random_forest", "gradient_boosting"]

# Relative weights of each model when fusing by priority.
PRIORITY_WEIGHTS = {"gradient_boosting": 1.5, "random_forest": 1.0, "ridge": 0.5, "linear": 0.5}


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.distinct_films(read_table(spark, data_dir, "movies"))


def _root(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where results for this folder's present files are kept; changed files get a new place."""
    return scratch_path(spark, f"{kind}/{folder_version(spark, data_dir)}")


# ---------------------------------------------------------------- scaling and selection


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - mean) / population std per column (0 when std is 0); invert with scaled * std + mean."""
    m = read_table(spark, data_dir, "movies")
    s = first_row(m.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in SCALE_COLUMNS],
                        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in SCALE_COLUMNS]))
    cols = []
    for c in SCALE_COLUMNS:
        mean, sd = s.get(f"m_{c}"), s.get(f"s_{c}")
        x = F.col(c).cast("double")
        scaled = F.lit(None).cast("double") if mean is None else (
            F.when(x.isNotNull(), F.lit(0.0)) if not sd else (x - F.lit(mean)) / F.lit(sd))
        cols.append(scaled.alias(f"{c}_scaled"))
    return m.select("id", *cols)


def inverse_scale(scaled: DataFrame, column: str, mean: float, std: float) -> DataFrame:
    return scaled.withColumn(column, F.col(f"{column}_scaled") * F.lit(std) + F.lit(mean))


STANDARDIZE_COLUMNS_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in SCALE_COLUMNS
) + " FROM movies) SELECT id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s.s_{c} = 0 THEN 0.0 ELSE ({c} - s.m_{c}) / s.s_{c} END AS {c}_scaled"
    for c in SCALE_COLUMNS
) + " FROM movies CROSS JOIN s"


def select_k_best(spark: SparkSession, data_dir: str, k: int = 20, extra: list[str] | None = None) -> DataFrame:
    """Rank candidates by F = r^2 / (1 - r^2) * (n - 2) against revenue after mean-filling; keep k."""
    f = _films(spark, data_dir)
    candidates = [c for c in LINEAR_FEATURES + list(extra or []) if c not in LEAKAGE and not c.endswith("_scaled")]
    means = first_row(f.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in candidates], F.count(F.lit(1)).alias("__n")))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(means.get(c))) for c in candidates}
    r = first_row(f.agg(*[F.corr(filled[c], F.col("revenue").cast("double")).alias(c) for c in candidates]))
    n = means.get("__n") or 0
    rows = []
    for c in candidates:
        v = r.get(c)
        if v is None or math.isnan(v):
            score = 0.0
        elif abs(v) >= 1.0:
            score = float("inf")
        else:
            score = v * v / (1 - v * v) * (n - 2)
        rows.append((c, float(score)))
    rows.sort(key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, c, s) for i, (c, s) in enumerate(rows[:k])], "rank int, feature string, f_score double")


SELECT_K_BEST_SQL = "WITH f AS (SELECT DISTINCT * FROM movies), m AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS {c}" for c in LINEAR_FEATURES
) + ", count(*) AS n FROM f), r AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, corr(coalesce(f.{c}::DOUBLE, m.{c}), f.revenue::DOUBLE) AS r, m.n FROM f CROSS JOIN m GROUP BY m.n"
    for c in LINEAR_FEATURES
) + """), s AS (SELECT feature, CASE WHEN r IS NULL OR isnan(r) THEN 0.0 WHEN abs(r) >= 1 THEN 'inf'::DOUBLE
  ELSE r * r / (1 - r * r) * (n - 2) END AS f_score FROM r)
SELECT CAST(row_number() OVER (ORDER BY f_score DESC, feature) AS INTEGER) AS rank, feature, f_score FROM s
ORDER BY f_score DESC, feature LIMIT 20"""


def _model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_frame(_films(spark, data_dir))


def importance_selection(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """Top features by the importances of a 50-tree, depth-10 random forest on all films."""
    f = _model_features(spark, data_dir)
    feats = ml.MODEL_FEATURES
    model = ml.pipeline(feats, RandomForestRegressor(featuresCol="features", labelCol=ml.LABEL, numTrees=50, maxDepth=10,
                                                     seed=seed)).fit(f)
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(zip(feats, [float(x) for x in imp]), key=lambda t: (-t[1], t[0]))[:n]
    return spark.createDataFrame([(i + 1, c, v) for i, (c, v) in enumerate(rows)], "rank int, feature string, importance double")


def pca_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Projection of mean-filled, centred numeric columns on the top principal components."""
    f = _films(spark, data_dir).select("id", *[F.col(c).cast("double").alias(c) for c in SCALE_COLUMNS])
    filled = Imputer(strategy="mean", inputCols=SCALE_COLUMNS, outputCols=SCALE_COLUMNS).fit(f).transform(f)
    vec = VectorAssembler(inputCols=SCALE_COLUMNS, outputCol="raw").transform(filled)
    centred = StandardScaler(inputCol="raw", outputCol="centred", withMean=True, withStd=False).fit(vec).transform(vec)
    kk = min(k, len(SCALE_COLUMNS))
    proj = PCA(k=kk, inputCol="centred", outputCol="pc").fit(centred).transform(centred)
    arr = vector_to_array(F.col("pc"))
    return proj.select("id", *[arr[i].alias(f"pc_{i + 1}") for i in range(kk)])


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42, output_root: str | None = None,
                    curve: tuple[int, int] = (2, 10)) -> DataFrame:
    """K-means on five standardised columns: per-cluster size and raw means; writes labels and a cost curve."""
    f = _films(spark, data_dir).select("id", *[F.col(c).cast("double").alias(c) for c in KMEANS_COLUMNS]).dropna()
    s = first_row(f.agg(*[F.avg(c).alias(f"m_{c}") for c in KMEANS_COLUMNS], *[F.stddev_pop(c).alias(f"s_{c}") for c in KMEANS_COLUMNS]))
    z = f.select("id", *KMEANS_COLUMNS, *[
        ((F.col(c) - F.lit(s[f"m_{c}"])) / F.lit(s[f"s_{c}"]) if s.get(f"s_{c}") else F.lit(0.0)).alias(f"z_{c}")
        for c in KMEANS_COLUMNS])
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in KMEANS_COLUMNS], outputCol="features").transform(z).cache()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    labelled = model.transform(vec)
    root = output_root or _root(spark, data_dir, "reports/kmeans")
    write_table(labelled.select("id", "cluster"), os.path.join(root, "labels"))
    rows = []
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction", distanceMeasure="squaredEuclidean")
    for kk in range(curve[0], curve[1] + 1):
        m = KMeans(k=kk, seed=seed, featuresCol="features").fit(vec)
        rows.append((kk, float(m.summary.trainingCost), float(evaluator.evaluate(m.transform(vec)))))
    write_table(spark.createDataFrame(rows, "k int, cost double, silhouette double"), os.path.join(root, "curve"))
    return labelled.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("films"), *[F.avg(c).alias(c) for c in KMEANS_COLUMNS])


# ---------------------------------------------------------------- linear models


def _linear_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _films(spark, data_dir).filter((F.col("budget") > 0) & F.col("runtime").isNotNull())
    return f.select("id", *[F.col(c).cast("double").alias(c) for c in LINEAR_FEATURES],
                    F.col("revenue").cast("double").alias("revenue")).dropna()


def fit_linear(rows: DataFrame, alpha: float = 0.0):
    vec = VectorAssembler(inputCols=LINEAR_FEATURES, outputCol="features").transform(rows)
    reg = ml.ridge_reg_param(rows, alpha) if alpha else 0.0
    return LinearRegression(featuresCol="features", labelCol="revenue", solver="normal", regParam=reg,
                            elasticNetParam=0.0, standardization=False).fit(vec)


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Coefficients of ordinary least squares and of ridge (alpha * ||w||^2, intercept free) on unscaled features."""
    rows = _linear_rows(spark, data_dir).cache()
    out = []
    for name, a in (("linear", 0.0), ("ridge", alpha)):
        m = fit_linear(rows, a)
        out.append((name, "intercept", float(m.intercept)))
        out += [(name, t, float(c)) for t, c in zip(LINEAR_FEATURES, m.coefficients.toArray())]
    return spark.createDataFrame(out, "model string, term string, coefficient double")


def sparse_linear_fit(spark: SparkSession, data_dir: str, penalty: float = 1.0, share: float = 0.5) -> DataFrame:
    """Coefficients of ordinary, ridge, lasso and elastic-net revenue models on standardised features.

    Lasso and elastic net minimise half the mean squared error plus ``penalty`` times the sizes of
    the coefficients; elastic net puts ``share`` on the sizes and half the rest on their squares.
    All four come from one pass over the films.
    """
    sums = product_sums(_linear_rows(spark, data_dir).withColumn("all", F.lit(0)), LINEAR_FEATURES, "revenue", "all")
    if not sums:
        return spark.createDataFrame([], "model string, term string, coefficient double")
    known = Standardised.of(sums[0])
    fits = {"linear": known.ridge(), "ridge": known.ridge(penalty), "lasso": known.sparse(penalty),
            "elastic_net": known.sparse(penalty * share, penalty * (1 - share) / 2)}
    return spark.createDataFrame([(model, term, float(value)) for model, weights in fits.items()
                                  for term, value in zip(["intercept", *LINEAR_FEATURES], [known.label_mean, *weights])],
                                 "model string, term string, coefficient double")


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and feature: b_i * (x_i - mean_i) for an ordinary least-squares revenue model."""
    rows = _linear_rows(spark, data_dir)
    m = fit_linear(rows, 0.0)
    f = _films(spark, data_dir).select("id", *[F.col(c).cast("double").alias(c) for c in LINEAR_FEATURES]).dropna()
    means = first_row(f.agg(*[F.avg(c).alias(c) for c in LINEAR_FEATURES]))
    coef = dict(zip(LINEAR_FEATURES, m.coefficients.toArray()))
    parts = [F.struct(F.lit(c).alias("feature"), (F.lit(float(coef[c])) * (F.col(c) - F.lit(means[c]))).alias("contribution"))
             for c in LINEAR_FEATURES]
    return f.select("id", F.explode(F.array(*parts)).alias("p")).select("id", "p.feature", "p.contribution")


# ---------------------------------------------------------------- training, comparison, scoring


def _split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    feats = ml.modelling_rows(_model_features(spark, data_dir))
    return sampling.stratified_split(feats, "id", F.col("stratum"), 0.2, seed).drop("stratum")


def _train_and_save(spark: SparkSession, data_dir: str, model_root: str, names: list[str], trees: int = 200, rounds: int = 200):
    split = _split(spark, data_dir).cache()
    train, test = ml.training_rows(split.filter("split = 'train'")), split.filter("split = 'test'")
    ridge_param = ml.ridge_reg_param(train, 1.0)
    fitted = ml.fit_side_by_side(train, ml.MODEL_FEATURES, {n: ml.estimator(n, ridge_param, trees=trees, rounds=rounds) for n in names})
    scored = ml.with_predictions(test, fitted).cache()
    rows = []
    for name, model in fitted.items():
        model.write().overwrite().save(os.path.join(model_root, name))
        m = first_row(ml.regression_metrics(scored, ml.LABEL, f"pred_{name}"))
        rows.append((name, m["rmse"], m["mae"], m["mape"], m["r2"]))
    scored.unpersist()
    split.unpersist()
    rows.sort(key=lambda r: -(r[4] if r[4] is not None else -math.inf))
    best = rows[0][0]
    write_table(spark.createDataFrame([(best,)], "model string"), os.path.join(model_root, "_best"))
    return rows


def train_and_compare(spark: SparkSession, data_dir: str, model_root: str | None = None, trees: int = 200,
                      rounds: int = 200) -> DataFrame:
    """Fit linear, ridge, random forest and gradient boosting on the train split; metrics on the test split."""
    root = model_root or _root(spark, data_dir, "models")
    rows = _train_and_save(spark, data_dir, root, ml.MODEL_NAMES, trees, rounds)
    write_table(spark.createDataFrame(rows, "model string, rmse double, mae double, mape double, r2 double"),
                os.path.join(root, "_comparison"))
    return spark.createDataFrame(rows, "model string, rmse double, mae double, mape double, r2 double").orderBy(F.desc("r2"))


def _comparison(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    store = StageStore(spark, root)
    if not store.is_complete("_comparison"):
        train_and_compare(spark, data_dir, root)
    return store.load("_comparison")


def load_model(spark: SparkSession, data_dir: str, name: str, model_root: str | None = None) -> PipelineModel:
    if name not in ml.MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; known: {', '.join(ml.MODEL_NAMES)}")
    root = model_root or _root(spark, data_dir, "models")
    _comparison(spark, data_dir, root)
    return PipelineModel.load(os.path.join(root, name))


def score_films(spark: SparkSession, data_dir: str, model_name: str = "gradient_boosting", model_root: str | None = None) -> DataFrame:
    """Predicted revenue of every distinct film from a saved pipeline (row-wise, batch-independent)."""
    model = load_model(spark, data_dir, model_name, model_root)
    pred = model.transform(_model_features(spark, data_dir))
    return pred.select("id", ml.safe_prediction(F.col("prediction")).alias("predicted_revenue"))


def feature_importance(spark: SparkSession, data_dir: str, model_name: str = "random_forest", n: int = 20,
                       model_root: str | None = None) -> DataFrame:
    """Top features of a saved model: tree importances or absolute (scaled-feature) coefficients."""
    model = load_model(spark, data_dir, model_name, model_root).stages[-1]
    values = model.featureImportances.toArray() if hasattr(model, "featureImportances") else \
        [abs(x) for x in model.coefficients.toArray()]
    rows = sorted(zip(ml.MODEL_FEATURES, [float(v) for v in values]), key=lambda t: (-t[1], t[0]))[:n]
    return spark.createDataFrame([(model_name, i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "model string, rank int, feature string, importance double")


def tree_attribution(spark: SparkSession, data_dir: str, model_name: str | None = None, model_root: str | None = None,
                     output_root: str | None = None) -> DataFrame:
    """What each feature adds to a tree model's predicted revenue, for every test film, in dollars.

    ``model_name`` is random_forest or gradient_boosting (default: the one with the higher
    test r2). Films are compared with the model's expectation over its training films. Also
    writes ``global_ranking``: the features by their mean absolute contribution.
    """
    root = model_root or _root(spark, data_dir, "models")
    if model_name is None:
        ranking = _comparison(spark, data_dir, root).filter(F.col("model").isin(*TREE_MODELS))
        model_name = ranking.orderBy(F.desc_nulls_last("r2"), "model").first()["model"]
    if model_name not in TREE_MODELS:
        raise ValueError(f"{model_name!r} has no trees; choose {' or '.join(TREE_MODELS)}")
    model = load_model(spark, data_dir, model_name, root)
    prepared = model.transform(_split(spark, data_dir)).select("id", "split", vector_to_array("features").alias("features"),
                                                               F.col("prediction").alias("predicted"))
    trees = shapley.saved_trees(spark, os.path.join(root, model_name), model.stages[-1])
    paths = shapley.leaf_paths(trees, shapley.rows_in_nodes(prepared.filter("split = 'train'"), trees))
    partitions = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    explained = shapley.contributions(prepared.filter("split = 'test'"), paths, ml.MODEL_FEATURES, partitions)
    explained = written_once(explained.withColumnRenamed("predicted", "predicted_revenue"), "tree_attribution")
    strength = explained.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    write_table(strength.orderBy(F.desc("mean_abs_contribution"), "feature").coalesce(1),
                os.path.join(output_root or _root(spark, data_dir, "reports/tree_attribution"), "global_ranking"))
    return explained


# ---------------------------------------------------------------- tuning


PARAM_GRIDS = {
    "linear": {"regParam": [0.0, 0.001, 0.01, 0.1, 1.0], "elasticNetParam": [0.0, 0.25, 0.5, 0.75, 1.0]},
    "ridge": {"regParam": [10.0 ** (k / 4) for k in range(-16, 9)]},
    "random_forest": {"numTrees": [20, 50, 100], "maxDepth": [4, 6, 8, 10], "minInstancesPerNode": [1, 2, 4],
                      "subsamplingRate": [0.7, 0.8, 1.0]},
    "gradient_boosting": {"maxIter": [10, 20, 40], "maxDepth": [2, 3, 5], "stepSize": [0.05, 0.1, 0.2],
                          "subsamplingRate": [0.7, 0.8, 1.0], "minInstancesPerNode": [1, 2, 4]},
}


def _param_maps(est, grid: dict[str, list], n: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    names = sorted(grid)
    combos = set()
    total = math.prod(len(grid[k]) for k in names)
    while len(combos) < min(n, total):
        combos.add(tuple(rng.choice(grid[k]) for k in names))
    return [{est.getParam(k): v for k, v in zip(names, combo)} for combo in sorted(combos)]


def tune_best_models(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 3, max_rows: int = 50_000,
                     seed: int = 42, model_root: str | None = None) -> DataFrame:
    """Random search with k-fold cross-validation for the two best models of the comparison."""
    root = model_root or _root(spark, data_dir, "models")
    ranking = _comparison(spark, data_dir, root).orderBy(F.desc_nulls_last("r2"), "model").limit(2).collect()
    split = _split(spark, data_dir).cache()
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    train = ml.training_rows(sampling.count_sample(train, "id", max_rows, seed)).cache()
    ridge_param = ml.ridge_reg_param(train, 1.0)
    out = []
    evaluator = RegressionEvaluator(labelCol=ml.LABEL, predictionCol="prediction", metricName="r2")
    for row in ranking:
        name = row["model"]
        est = ml.estimator(name, ridge_param)
        maps = _param_maps(est, PARAM_GRIDS[name], n_iter, seed)
        cv = CrossValidator(estimator=ml.pipeline(ml.MODEL_FEATURES, est), estimatorParamMaps=maps, evaluator=evaluator,
                            numFolds=folds, seed=seed, parallelism=4)
        fitted = cv.fit(train)
        best_i = max(range(len(maps)), key=lambda i: fitted.avgMetrics[i])
        params = ";".join(f"{p.name}={v}" for p, v in sorted(maps[best_i].items(), key=lambda kv: kv[0].name))
        fitted.bestModel.write().overwrite().save(os.path.join(root, "tuned", name))
        test_r2 = first_row(ml.regression_metrics(fitted.bestModel.transform(test), ml.LABEL, "prediction"))["r2"]
        out.append((name, params, float(fitted.avgMetrics[best_i]), test_r2))
    return spark.createDataFrame(out, "model string, best_params string, cv_r2 double, test_r2 double")


# ---------------------------------------------------------------- stacking and fusion


def out_of_fold_predictions(spark: SparkSession, data_dir: str, model_root: str, folds: int = 5, trees: int = 200,
                            rounds: int = 200) -> DataFrame:
    """Each training film's revenue and predictions by models that were fitted without its fold.

    The table is kept beside the saved models, since stacking and fusion both need it;
    each choice of folds, trees and rounds has its own.
    """
    def build() -> DataFrame:
        train = _split(spark, data_dir).filter("split = 'train'").withColumn(
            "fold", md5_mod(F.col("id").cast("string"), folds).cast("int")).cache()

        def fold_predictions(fold: int) -> DataFrame:
            fit_on = ml.training_rows(train.filter(F.col("fold") != fold))
            ridge_param = ml.ridge_reg_param(fit_on, 1.0)
            regressors = {n: ml.estimator(n, ridge_param, trees=trees, rounds=rounds) for n in ml.MODEL_NAMES}
            fitted = ml.fit_side_by_side(fit_on, ml.MODEL_FEATURES, regressors)
            return ml.with_predictions(train.filter(F.col("fold") == fold), fitted)

        with ThreadPool(folds) as pool:
            parts = pool.map(fold_predictions, range(folds))
        return reduce(DataFrame.unionByName, parts).select("id", ml.LABEL, "fold", *(f"pred_{n}" for n in ml.MODEL_NAMES))

    return StageStore(spark, model_root).run(f"_out_of_fold_{folds}_{trees}_{rounds}", build)


def stacking_ensemble(spark: SparkSession, data_dir: str, model_root: str | None = None, folds: int = 5, trees: int = 200,
                      rounds: int = 200) -> DataFrame:
    """Linear meta-model over out-of-fold predictions of linear, forest and boosting base models.

    For test films the base models are the saved ones, fitted on all training films.
    """
    root = model_root or _root(spark, data_dir, "models")
    bases = ["linear", "random_forest", "gradient_boosting"]
    preds = [f"pred_{b}" for b in bases]
    saved = {name: load_model(spark, data_dir, name, root) for name in bases}
    learnt = mean_for_unusable(out_of_fold_predictions(spark, data_dir, root, folds, trees, rounds), preds)
    assembler = VectorAssembler(inputCols=preds, outputCol="features")
    meta = LinearRegression(featuresCol="features", labelCol=ml.LABEL, solver="normal").fit(assembler.transform(learnt))
    test = ml.with_predictions(_split(spark, data_dir).filter("split = 'test'").select("id", ml.LABEL, *ml.MODEL_FEATURES), saved)
    final = meta.transform(assembler.transform(mean_for_unusable(test, preds)))
    return final.select("id", F.col(ml.LABEL).alias("y"), F.col("prediction").alias("pred_stack"))


def fusion_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions from distinct films: y = revenue, a = budget*2, b = votes*1e4, c = popularity*1e6."""
    f = _films(spark, data_dir)
    return f.select("id", F.col("revenue").cast("double").alias("y"), (F.col("budget") * 2.0).alias("pred_a"),
                    (F.col("vote_count") * 10000.0).alias("pred_b"), (F.col("popularity") * 1e6).alias("pred_c"))


def r2_scores(df: DataFrame, y: str, preds: list[str]) -> dict[str, float | None]:
    aggs = [F.var_pop(y).alias("__v"), F.count(F.col(y)).alias("__n")] + [
        F.sum((F.col(y) - F.col(p)) ** 2).alias(p) for p in preds]
    s = first_row(df.agg(*aggs))
    ss_tot = (s.get("__v") or 0.0) * (s.get("__n") or 0)
    return {p: (1 - s[p] / ss_tot if ss_tot and s.get(p) is not None else None) for p in preds}


def fusion_weights_for(strategy: str, preds: list[str], r2: dict | None = None, priority: dict | None = None) -> dict[str, float]:
    """Weights that sum to 1 for the equal, priority and performance strategies."""
    if strategy == "equal":
        return {p: 1.0 / len(preds) for p in preds}
    if strategy == "priority":
        missing = [p for p in preds if p not in (priority or {})]
        if missing:
            raise ValueError(f"no priority weight for {', '.join(missing)}")
        total = sum(priority[p] for p in preds)
        return {p: priority[p] / total for p in preds}
    if strategy == "performance":
        pos = {p: max(0.0, (r2 or {}).get(p) or 0.0) for p in preds}
        total = sum(pos.values())
        return {p: (pos[p] / total if total > 0 else 1.0 / len(preds)) for p in preds}
    raise ValueError(f"unknown strategy {strategy!r}")


def fuse(df: DataFrame, weights: dict[str, float]) -> "F.Column":
    return sum((F.col(p) * F.lit(w) for p, w in weights.items()), F.lit(0.0))


def fusion_weights(spark: SparkSession, data_dir: str, priority: dict | None = None) -> DataFrame:
    """Equal, performance (max(0, r2) share) and priority fused predictions of three stand-in models."""
    f = fusion_frame(spark, data_dir)
    preds = ["pred_a", "pred_b", "pred_c"]
    pr = priority or {"pred_a": 1.5, "pred_b": 1.0, "pred_c": 0.5}
    r2 = r2_scores(f, "y", preds)
    return f.select(
        "id", fuse(f, fusion_weights_for("equal", preds)).alias("fused_equal"),
        fuse(f, fusion_weights_for("performance", preds, r2)).alias("fused_performance"),
        fuse(f, fusion_weights_for("priority", preds, priority=pr)).alias("fused_priority"))


def _fusion_sql() -> str:
    r2 = ", ".join(f"1 - sum((y - {p}) * (y - {p})) / (var_pop(y) * count(y)) AS r_{p}" for p in ["pred_a", "pred_b", "pred_c"])
    pos = " + ".join(f"greatest(r_{p}, 0)" for p in ["pred_a", "pred_b", "pred_c"])
    perf = " + ".join(
        f"{p} * CASE WHEN ({pos}) > 0 THEN greatest(r_{p}, 0) / ({pos}) ELSE 1.0 / 3 END" for p in ["pred_a", "pred_b", "pred_c"])
    return f"""
WITH f AS (SELECT id, revenue::DOUBLE AS y, budget * 2.0 AS pred_a, vote_count * 10000.0 AS pred_b, popularity * 1e6 AS pred_c
           FROM (SELECT DISTINCT * FROM movies)),
r AS (SELECT {r2} FROM f)
SELECT id, (pred_a + pred_b + pred_c) / 3.0 AS fused_equal, {perf} AS fused_performance,
  (1.5 * pred_a + 1.0 * pred_b + 0.5 * pred_c) / 3.0 AS fused_priority
FROM f CROSS JOIN r
"""


FUSION_WEIGHTS_SQL = _fusion_sql()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, MAPE (fraction and percent) and R2 of a stand-in prediction (pred = 2 * budget)."""
    f = fusion_frame(spark, data_dir)
    return ml.regression_metrics(f, "y", "pred_a")


REGRESSION_METRICS_SQL = """
WITH d AS (SELECT revenue::DOUBLE AS y, budget * 2.0 AS p FROM (SELECT DISTINCT * FROM movies) WHERE revenue IS NOT NULL AND budget IS NOT NULL)
SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
  avg(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) END) AS mape, 100.0 * avg(abs(y - p) / (abs(y) + 1e-10)) AS mape_pct,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM d
"""


def fuse_predictions(spark: SparkSession, data_dir: str, model_root: str | None = None, folds: int = 5, trees: int = 200,
                     rounds: int = 200) -> DataFrame:
    """Individual and fused test-split metrics of the saved models (equal, priority, performance, stacking).

    Performance weights and the stacking meta-model are learned on out-of-fold
    predictions, so no weight rests on a film that its model was fitted on.
    """
    root = model_root or _root(spark, data_dir, "models")
    preds = [f"pred_{name}" for name in ml.MODEL_NAMES]
    saved = {name: load_model(spark, data_dir, name, root) for name in ml.MODEL_NAMES}
    train = mean_for_unusable(out_of_fold_predictions(spark, data_dir, root, folds, trees, rounds), preds)
    test = mean_for_unusable(ml.with_predictions(_split(spark, data_dir).filter("split = 'test'"), saved), preds).select("id", ml.LABEL, *preds).cache()
    r2 = r2_scores(train, ml.LABEL, preds)
    priority = {f"pred_{k}": v for k, v in PRIORITY_WEIGHTS.items()}
    fused = test
    for strategy in ("equal", "priority", "performance"):
        fused = fused.withColumn(f"fused_{strategy}", fuse(test, fusion_weights_for(strategy, preds, r2, priority)))
    ridge = LinearRegression(featuresCol="features", labelCol=ml.LABEL, solver="normal", elasticNetParam=0.0,
                             standardization=False, regParam=ml.ridge_reg_param(train, 1.0))
    assembler = VectorAssembler(inputCols=preds, outputCol="features")
    meta = ridge.fit(assembler.transform(train))
    fused = meta.transform(assembler.transform(fused)).withColumnRenamed("prediction", "fused_stacking")
    rows = []
    for col, kind in [(p, "individual") for p in preds] + [(f"fused_{s}", "fused") for s in ("equal", "priority", "performance", "stacking")]:
        m = first_row(ml.regression_metrics(fused, ml.LABEL, col))
        rows.append((col.replace("pred_", "").replace("fused_", "fusion_"), kind, m["rmse"], m["mae"], m["mape"], m["mape_pct"], m["r2"]))
    return spark.createDataFrame(rows, "model string, kind string, rmse double, mae double, mape double, mape_pct double, r2 double")


# ---------------------------------------------------------------- local surrogate


def local_surrogate(spark: SparkSession, data_dir: str, model_name: str = "gradient_boosting", films_to_explain: int = 3,
                    samples: int = 500, top: int = 10, seed: int = 42, model_root: str | None = None) -> DataFrame:
    """Locally weighted linear surrogate of a saved model around three test films: top ten conditions and weights.

    Each explained film gets ``samples`` perturbed copies: every base feature is
    redrawn from its quartile bins (hash-seeded, repeatable), the model scores
    the copies, and a weighted linear regression on "same quartile bin as the
    film" indicators, with an exponential kernel on the number of changed bins,
    gives each condition's local weight.
    """
    model = load_model(spark, data_dir, model_name, model_root)
    split = _split(spark, data_dir, seed)
    feats = ml.BASE_FEATURES
    qs = column_quantiles(split, feats, [0.25, 0.5, 0.75])
    explain = split.filter(F.col("split") == "test").orderBy("id").limit(films_to_explain).collect()
    # perturbation ids: a bounded range of ``samples`` rows per explained film
    draws = spark.range(samples).withColumnRenamed("id", "s")
    out = []
    for row in explain:
        base = {c: row[c] for c in ml.MODEL_FEATURES}
        cols, ind = [], []
        for c in ml.MODEL_FEATURES:
            key = F.concat_ws(":", F.lit(str(row["id"])), F.col("s").cast("string"), F.lit(c))
            if c in feats:
                q = qs[c] or [0.0, 0.0, 0.0]
                u = md5_mod(key, 4)
                value = F.when(u == 0, F.lit(q[0])).when(u == 1, F.lit((q[0] + q[1]) / 2)).when(
                    u == 2, F.lit((q[1] + q[2]) / 2)).otherwise(F.lit(q[2]))
                own = 0 if base[c] is None or base[c] <= q[0] else 1 if base[c] <= q[1] else 2 if base[c] <= q[2] else 3
                same = (u == own).cast("double")
            else:
                value = md5_mod(key, 2).cast("double")
                same = (value == F.lit(float(base[c] or 0.0))).cast("double")
            cols.append(F.when(F.col("s") == 0, F.lit(base[c])).otherwise(value).cast("double").alias(c))
            ind.append(F.when(F.col("s") == 0, F.lit(1.0)).otherwise(same).alias(f"in_{c}"))
        pert = draws.select("s", *cols, *ind, F.lit(0.0).alias(ml.LABEL))
        scored = model.transform(pert)
        dims = len(ml.MODEL_FEATURES)
        changed = sum((1.0 - F.col(f"in_{c}") for c in ml.MODEL_FEATURES), F.lit(0.0))
        weighted = scored.withColumn("w", F.exp(-(changed * changed) / F.lit((0.75 * dims) ** 2)))
        local = weighted.select("w", *(f"in_{c}" for c in ml.MODEL_FEATURES), F.col("prediction").alias("y"))
        vec = VectorAssembler(inputCols=[f"in_{c}" for c in ml.MODEL_FEATURES], outputCol="same").transform(local)
        lr = LinearRegression(featuresCol="same", labelCol="y", predictionCol="fitted", weightCol="w", regParam=0.01,
                              elasticNetParam=0.0).fit(vec)
        conds = []
        for c, wgt in zip(ml.MODEL_FEATURES, lr.coefficients.toArray()):
            q = qs.get(c) or [0.0, 0.0, 0.0]
            v = base[c]
            if c not in feats:
                text = f"{c} = {int(v or 0)}"
            elif v is None:
                text = f"{c} is missing"
            elif v <= q[0]:
                text = f"{c} <= {q[0]:.4g}"
            elif v <= q[1]:
                text = f"{q[0]:.4g} < {c} <= {q[1]:.4g}"
            elif v <= q[2]:
                text = f"{q[1]:.4g} < {c} <= {q[2]:.4g}"
            else:
                text = f"{c} > {q[2]:.4g}"
            conds.append((text, float(wgt)))
        conds.sort(key=lambda t: (-abs(t[1]), t[0]))
        out += [(int(row["id"]), i + 1, t, w) for i, (t, w) in enumerate(conds[:top])]
    return spark.createDataFrame(out, "id bigint, rank int, condition string, weight double")


def best_model_name(spark: SparkSession, data_dir: str, model_root: str | None = None) -> str:
    root = model_root or _root(spark, data_dir, "models")
    _comparison(spark, data_dir, root)
    return spark.read.parquet(os.path.join(root, "_best")).first()["model"]




def actual_vs_predicted(spark: SparkSession, data_dir: str, model_name: str | None = None, model_root: str | None = None) -> DataFrame:
    """Revenue, predicted revenue and residual of every test film by a saved model (default: the best one)."""
    name = model_name or best_model_name(spark, data_dir, model_root)
    test = _split(spark, data_dir).filter(F.col("split") == "test")
    scored = load_model(spark, data_dir, name, model_root).transform(test)
    return scored.select("id", F.lit(name).alias("model"), F.col(ml.LABEL).cast("long").alias("revenue"),
                         F.col("prediction").alias("predicted_revenue"),
                         (F.col(ml.LABEL) - F.col("prediction")).alias("residual"))


def mean_for_unusable(df: DataFrame, predictions: list[str]) -> DataFrame:
    """Replace null, not-a-number and infinite predictions by the mean of the same column's usable ones."""
    usable = df.select(F.lit(1).alias("one"), *(ml.safe_prediction(F.col(p)).alias(p) for p in predictions))
    means = usable.groupBy("one").agg(*(F.avg(p).alias(f"mean_{p}") for p in predictions))
    joined = df.withColumn("one", F.lit(1)).join(F.broadcast(means), "one", "left")
    unusable = sum((ml.safe_prediction(F.col(p)).isNull().cast("int") for p in predictions), F.lit(0))
    return joined.withColumn("repaired", unusable).withColumns(
        {p: F.coalesce(ml.safe_prediction(F.col(p)), F.col(f"mean_{p}")) for p in predictions}
    ).drop("one", *(f"mean_{p}" for p in predictions))


def repair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions derived from the catalogue, repaired so that they can be fused."""
    rows = films.distinct_films(read_table(spark, data_dir, "movies"))
    ratio = F.try_divide(F.col("revenue").cast("double") * 1e6, F.col("budget").cast("double"))
    made = rows.select("id", ratio.alias("pred_a"), (F.col("runtime") * 1e6).alias("pred_b"), (F.col("popularity") * 1e6).alias("pred_c"))
    return mean_for_unusable(made, ["pred_a", "pred_b", "pred_c"])
