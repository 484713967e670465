"""Results that must not depend on how Spark plans a job, on earlier runs, or on missing values."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.functions.lists import object_names
from cinelytics.jobs import catalogue, models, ratings, release_dates
from cinelytics.operators import outliers
from cinelytics.operators.features import revenue_bucket


def test_missing_values_stay_missing(spark):
    df = spark.createDataFrame([(float(v),) for v in [*range(1, 20), 1000]] + [(None,)], "x double")
    capped, _ = outliers.sequential_iqr(df, ["x"], "cap")
    assert capped.where("x is null").count() == 1 and capped.agg(F.max("x")).first()[0] < 1000
    assert outliers.winsorize(df, ["x"]).where("x is null").count() == 1
    assert df.where("x is null").select(revenue_bucket(F.col("x")).alias("b")).first().b is None


def test_names_that_look_like_missing_values(spark):
    texts = ['[{"name": "say: None, ok"}]', "[{'id': None, 'name': 'plain'}]"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(object_names(F.col("t")).alias("n")).collect()
    assert [r.n for r in found] == [["say: None, ok"], ["plain"]]


def test_a_second_load_leaves_the_first_result_alone(spark, small_dir):
    first = catalogue.load_catalogue(spark, small_dir)
    count = first.count()
    catalogue.load_catalogue(spark, os.path.join(os.path.dirname(small_dir), "sf0.01"))
    assert first.count() == count


def test_stream_rollup_of_a_folder_equals_that_of_a_file(spark, small_dir, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, "ratings.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "ratings.parquet"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    of_file = rows(ratings.ratings_stream_rollup(spark, small_dir))
    assert of_file and rows(ratings.ratings_stream_rollup(spark, str(tmp_path))) == of_file


@pytest.fixture(scope="module")
def linear_root(spark, small_dir, tmp_path_factory):
    """A folder with a fitted linear model and its comparison table."""
    root = str(tmp_path_factory.mktemp("models"))
    rows = models._train_and_save(spark, small_dir, root, ["linear"])
    spark.createDataFrame(rows, "model string, rmse double, mae double, mape double, r2 double").write.parquet(f"{root}/_comparison")
    return root


def test_local_surrogate_explains_each_film(spark, small_dir, linear_root):
    found = models.local_surrogate(spark, small_dir, model_name="linear", model_root=linear_root).collect()
    assert len(found) == 30 and all(np.isfinite(r.weight) for r in found)


def test_actual_vs_predicted_agrees_with_the_comparison(spark, small_dir, linear_root):
    rows = models.actual_vs_predicted(spark, small_dir, model_root=linear_root).collect()
    rmse = spark.read.parquet(f"{linear_root}/_comparison").first().rmse
    assert np.sqrt(np.mean([r.residual**2 for r in rows])) == pytest.approx(rmse)


def test_repaired_predictions_keep_each_mean(spark, small_dir):
    rows = models.repair_predictions(spark, small_dir).toPandas()
    films = spark.read.parquet(os.path.join(small_dir, "movies.parquet")).toPandas().drop_duplicates("id")
    usable = films[films.budget != 0]
    assert rows.pred_a.mean() == pytest.approx((1e6 * usable.revenue / usable.budget).mean())
    assert rows.repaired.sum() == (films.budget == 0).sum() + films.runtime.isna().sum()
    assert np.isfinite(rows[["pred_a", "pred_b", "pred_c"]].to_numpy()).all()


def test_release_competition_against_all_pairs(spark, small_dir):
    found = release_dates.release_competition(spark, small_dir).toPandas()
    films = spark.read.parquet(os.path.join(small_dir, "movies.parquet")).toPandas().drop_duplicates("id").set_index("id")
    days = dict(zip(found.id, found.release_date))
    for row in found.itertuples():
        rivals = [i for i, day in days.items() if i != row.id and abs((day - row.release_date).days) <= 7]
        assert row.rivals == len(rivals) and row.rival_budget == sum(max(films.budget[i], 0) for i in rivals)
        top = min(rivals, key=lambda i: (-films.budget[i], i), default=None)
        assert top == row.top_rival_id or (top is None and np.isnan(row.top_rival_id))
    assert len(found) and found.rivals.sum() % 2 == 0
