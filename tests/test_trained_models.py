"""Training, scoring, stacking, fusion and tuning with few trees: what must hold for any model size."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.jobs import models, ratings
from cinelytics.operators import ml
from cinelytics.streaming import ratings_rollup

SIZE = {"trees": 4, "rounds": 3}


@pytest.fixture(scope="module")
def folder(small_dir):
    return os.path.join(os.path.dirname(small_dir), "sf0.01")


@pytest.fixture(scope="module")
def root(spark, folder, tmp_path_factory):
    """A folder with all four models, fitted with few trees."""
    path = str(tmp_path_factory.mktemp("models"))
    models.train_and_compare(spark, folder, path, **SIZE)
    return path


def test_comparison_ranks_all_models_on_test_films(spark, folder, root):
    rows = spark.read.parquet(f"{root}/_comparison").toPandas()
    assert set(rows.model) == set(ml.MODEL_NAMES) and (rows.rmse >= rows.mae).all() and (rows.r2 <= 1).all()
    assert models.best_model_name(spark, folder, root) == rows.model[rows.r2.idxmax()]
    for row in rows.itertuples():
        found = models.actual_vs_predicted(spark, folder, row.model, root).toPandas()
        assert np.sqrt((found.residual**2).mean()) == pytest.approx(row.rmse)


def test_equal_rows_give_equal_models(spark, folder, root, tmp_path):
    again = models.train_and_compare(spark, folder, str(tmp_path), **SIZE).toPandas().set_index("model")
    first = spark.read.parquet(f"{root}/_comparison").toPandas().set_index("model")
    assert np.allclose(again.rmse[first.index], first.rmse)


def test_scores_do_not_depend_on_the_batch(spark, folder, root):
    whole = {r.id: r.predicted_revenue for r in models.score_films(spark, folder, "random_forest", root).collect()}
    model = models.load_model(spark, folder, "random_forest", root)
    some = model.transform(models._model_features(spark, folder).filter("id % 7 = 0")).select("id", "prediction").collect()
    assert some and all(whole[r.id] == pytest.approx(r.prediction) for r in some)


def test_importances_of_a_forest(spark, folder, root):
    rows = models.feature_importance(spark, folder, "random_forest", 100, root).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1)
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)


def test_each_training_film_has_one_prediction_from_other_folds(spark, folder, root):
    found = models.out_of_fold_predictions(spark, folder, root, **SIZE).toPandas().set_index("id")
    train = models._split(spark, folder).filter("split = 'train'").withColumn("fold", models.md5_mod(F.col("id").cast("string"), 5))
    assert sorted(found.index) == sorted(r.id for r in train.select("id").collect())
    # least squares without fold 0, solved anew
    rows = train.toPandas().set_index("id")
    x = rows[ml.MODEL_FEATURES].astype(float)
    others, own = rows.fold != 0, rows.fold == 0
    x = x.fillna(x[others].mean())
    design = np.column_stack([np.ones(len(x)), (x - x[others].mean()) / x[others].std().replace(0, 1)])
    weights = np.linalg.lstsq(design[others], rows.revenue[others], rcond=None)[0]
    assert np.allclose(found.pred_linear[rows.index[own]], design[own] @ weights, rtol=1e-3, atol=1e-4 * rows.revenue.max())


def test_other_settings_get_their_own_out_of_fold_table(spark, folder, root):
    column = lambda trees: {r.id: r.pred_random_forest for r in models.out_of_fold_predictions(spark, folder, root, 2, trees, 1).collect()}
    assert column(1) != column(3)


def test_stack_and_fusion_score_test_films_only(spark, folder, root):
    stacked = models.stacking_ensemble(spark, folder, root, **SIZE).toPandas()
    test = models._split(spark, folder).filter("split = 'test'").toPandas()
    assert sorted(stacked.id) == sorted(test.id) and np.isfinite(stacked.pred_stack).all()
    fused = models.fuse_predictions(spark, folder, root, **SIZE).toPandas().set_index("model")
    assert len(fused) == 8 and (fused.rmse >= fused.mae).all()
    singles = ml.with_predictions(models._split(spark, folder).filter("split = 'test'"), {
        n: models.load_model(spark, folder, n, root) for n in ml.MODEL_NAMES}).toPandas()
    equal = singles[[f"pred_{n}" for n in ml.MODEL_NAMES]].mean(axis=1)
    assert fused.rmse["fusion_equal"] == pytest.approx(np.sqrt(((singles.revenue - equal) ** 2).mean()))


def test_tuning_keeps_the_best_of_its_settings(spark, folder, tmp_path):
    rows = [("linear", 1.0, 1.0, 1.0, 0.5), ("ridge", 1.0, 1.0, 1.0, 0.4)]
    spark.createDataFrame(rows, "model string, rmse double, mae double, mape double, r2 double").write.parquet(f"{tmp_path}/_comparison")
    few = models.tune_best_models(spark, folder, n_iter=1, model_root=str(tmp_path)).toPandas().set_index("model")
    more = models.tune_best_models(spark, folder, n_iter=4, model_root=str(tmp_path)).toPandas().set_index("model")
    assert set(more.index) == {"linear", "ridge"} and (more.cv_r2 >= few.cv_r2 - 1e-9).all() and (more.test_r2 <= 1).all()


def test_linear_attribution_adds_up(spark, folder):
    parts = models.linear_attribution(spark, folder).groupBy("feature").agg(F.sum("contribution").alias("s"), F.max(F.abs("contribution")).alias("m"))
    assert all(abs(r.s) <= 1e-6 * max(r.m, 1) * 1000 for r in parts.collect())


@pytest.mark.parametrize("name", models.TREE_MODELS)
def test_tree_attribution_adds_up_to_the_prediction(spark, folder, root, tmp_path, name):
    found = models.tree_attribution(spark, folder, name, root, str(tmp_path)).toPandas()
    scores = {r.id: r.predicted_revenue for r in models.actual_vs_predicted(spark, folder, name, root).collect()}
    assert found.base_value.nunique() == 1 and len(found) == len(scores) * len(ml.MODEL_FEATURES)
    for film, own in found.groupby("id"):
        assert own.base_value.iloc[0] + own.contribution.sum() == pytest.approx(scores[film]) == own.predicted_revenue.iloc[0]
    ranking = spark.read.parquet(f"{tmp_path}/global_ranking").collect()
    strength = found.contribution.abs().groupby(found.feature).mean()
    assert [r.mean_abs_contribution for r in ranking] == pytest.approx(sorted(strength, reverse=True))
    assert all(r.mean_abs_contribution == pytest.approx(strength[r.feature]) for r in ranking)


def test_linear_models_have_no_tree_attribution(spark, folder, root):
    with pytest.raises(ValueError):
        models.tree_attribution(spark, folder, "ridge", root)


def test_rating_stream_goes_on_after_a_stop(spark, folder, tmp_path):
    table = spark.read.parquet(os.path.join(folder, "ratings.parquet"))
    target = str(tmp_path / "in" / "ratings.parquet")
    table.filter("user_id % 2 = 0").write.parquet(target)
    first = ratings.ratings_stream_rollup(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    assert first.agg(F.sum("ratings")).first()[0] == table.filter("user_id % 2 = 0").distinct().count()
    # the second delivery repeats a part of the first
    table.filter("user_id % 2 = 1 or user_id % 4 = 0").write.mode("append").parquet(target)
    second = ratings.ratings_stream_rollup(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    rows = lambda df: sorted((r.movie_id, r.ratings, r.users, round(r.mean_rating, 9), r.first_ts, r.last_ts) for r in df.collect())
    assert rows(second) == rows(ratings.ratings_stream_rollup(spark, folder))


def test_rating_stream_doesn_t_depend_on_batches(spark, tmp_path):
    """Ratings made up for the test: redelivered in a file, in later files, late, and without a time."""
    files = [[(1, 7, 4, 50), (1, 7, 4, 50), (2, 7, 2, 60), (3, 8, 5, None)], [(1, 7, 4, 50), (2, 7, 3, 10)], [(3, 8, 5, None), (2, 7, 3, 10), (2, 7, 2, 60)]]
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long").coalesce(1).write.parquet(str(tmp_path / f"ratings.parquet{number}"))
    for name, size, batches in (("together", ratings_rollup.BATCH_BYTES, 1), ("apart", 1, 3)):
        found = ratings_rollup.run_rollup(spark, ratings_rollup.ratings_stream(spark, str(tmp_path), batch_bytes=size), str(tmp_path / name))
        assert sorted(map(tuple, found.collect())) == [(7, 3, 2, 3.0, 10, 60), (8, 1, 1, 5.0, None, None)]
        assert len(list((tmp_path / name / "checkpoint" / "commits").glob("[0-9]*"))) == batches


def test_large_training_sets_are_shared_between_tasks(spark):
    assert ml.training_rows(spark.range(60_000)).rdd.getNumPartitions() == 3


def test_rows_of_a_forest_remember_their_nodes():
    assert ml.estimator("random_forest").getCacheNodeIds()
