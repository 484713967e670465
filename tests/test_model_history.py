"""Backtests, forecasts and models from sums of products."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.jobs import model_history, models
from cinelytics.operators import ml


@pytest.fixture(scope="module")
def folder(small_dir):
    return os.path.join(os.path.dirname(small_dir), "sf0.01")


def changed_copy(spark, folder, target, change):
    """The folder's films after ``change``, and its credits."""
    change(spark.read.parquet(f"{folder}/movies.parquet")).write.parquet(f"{target}/movies.parquet")
    spark.read.parquet(f"{folder}/credits.parquet").write.parquet(f"{target}/credits.parquet")
    return str(target)


@pytest.mark.parametrize("name", ["ridge", "linear"])
def test_backtest_equals_separate_fits(spark, folder, name):
    found = model_history.yearly_backtest(spark, folder, name).toPandas().set_index("year").sort_index()
    assert (found.rmse >= found.mae - 1e-6).all() and (found.r2.dropna() <= 1).all() and len(found) > 10
    rows = ml.feature_frame(model_history._clean_films(spark, folder)).cache()
    for year in (found.index[len(found) // 2], found.index[-1]):
        train, test = rows.filter(F.col("release_year") < int(year)), rows.filter(F.col("release_year") == int(year))
        model = ml.pipeline(ml.MODEL_FEATURES, ml.estimator(name, ml.ridge_reg_param(train, 1.0))).fit(train)
        plain = model.transform(test).select(ml.LABEL, "prediction").toPandas()
        assert (found.train_films[year], found.test_films[year]) == (train.count(), len(plain))
        assert found.mae[year] == pytest.approx((plain.revenue - plain.prediction).abs().mean(), rel=1e-4)
        assert found.baseline_mae[year] == pytest.approx((plain.revenue - train.agg(F.avg(ml.LABEL)).first()[0]).abs().mean())


def test_later_years_change_no_earlier_row(spark, folder, tmp_path):
    whole = {r.year: tuple(r) for r in model_history.yearly_backtest(spark, folder).collect()}
    last = sorted(whole)[-4]
    fewer = changed_copy(spark, folder, tmp_path, lambda m: m.filter(F.coalesce(F.col("release_date"), F.lit("")) < f"{last + 1}"))
    found = {r.year: tuple(r) for r in model_history.yearly_backtest(spark, fewer).collect()}
    assert sorted(found) == [year for year in sorted(whole) if year <= last]
    assert all(found[year] == pytest.approx(whole[year], nan_ok=True) for year in found)


def test_forecasts_use_nothing_from_after_the_release(spark, folder, tmp_path):
    found = {r.id: tuple(r) for r in model_history.forecast_unreleased(spark, folder, trees=5).collect()}
    planned = spark.read.parquet(f"{folder}/movies.parquet").filter(F.col("status").isin(model_history.UNRELEASED))
    assert sorted(found) == sorted(r.id for r in planned.select("id").distinct().collect())
    assert all(np.isfinite(r[2]) and (r[3] is None) == (r[1] <= 0) for r in found.values())
    later = F.col("status").isin(model_history.UNRELEASED)
    other = changed_copy(spark, folder, tmp_path, lambda m: m.withColumns({
        "revenue": F.when(later, F.col("revenue") * 3 + 7_000_000).otherwise(F.col("revenue")), "vote_count": F.when(later, 9).otherwise(F.col("vote_count")),
        "vote_average": F.when(later, 9.5).otherwise(F.col("vote_average")), "popularity": F.when(later, 1e4).otherwise(F.col("popularity"))}))
    assert {r.id: tuple(r) for r in model_history.forecast_unreleased(spark, other, trees=5).collect()} == found


def test_sparse_models_reach_their_minimum(spark, folder):
    found = models.sparse_linear_fit(spark, folder).toPandas()
    rows = models._linear_rows(spark, folder).toPandas()
    x, y = rows[models.LINEAR_FEATURES], rows.revenue
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    costs = {
        "linear": lambda e, w: (e**2).sum(), "ridge": lambda e, w: (e**2).sum() + (w**2).sum(), "lasso": lambda e, w: (e**2).mean() / 2 + abs(w).sum(),
        "elastic_net": lambda e, w: (e**2).mean() / 2 + 0.5 * abs(w).sum() + 0.25 * (w**2).sum()}
    pick = np.random.default_rng(1)
    for name, own in found.groupby("model"):
        w = own.set_index("term").coefficient
        assert w.intercept == pytest.approx(y.mean())
        w = w[models.LINEAR_FEATURES].to_numpy()
        cost = lambda w: costs[name](y - y.mean() - z @ w, w)
        assert all(cost(w) <= cost(w + pick.normal(size=5) * size) for size in (1e3, 1e5, 1e7) for _ in range(50))
    assert set(found.model) == set(costs) and len(found) == 24
