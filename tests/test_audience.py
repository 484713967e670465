"""Surges of ratings, similar films, and returns by budget."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cinelytics.jobs import budgets
from cinelytics.streaming.rating_surges import SurgeWatch
from cinelytics.streaming.ratings_rollup import ratings_stream
from compare import assert_matches_sql
from conftest import duck

RATING = "user_id long, movie_id long, rating int, ts long"
DAY = 86400


@pytest.mark.parametrize("job,sql", [
    (budgets.return_by_budget, budgets.RETURN_BY_BUDGET_SQL),
])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), duck(data_dir), sql)


def arrive(spark, folder, name, rows):
    """Ratings that are made up for the test, as one file more."""
    spark.createDataFrame(rows, RATING).coalesce(1).write.parquet(os.path.join(folder, f"ratings.parquet{name}"))


def ratings_of(film, day, users):
    return [(user, film, 4, day * DAY + user) for user in users]


def test_late_ratings_end_a_surge_and_repeated_batches_count_once(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "watch")
    watch = SurgeWatch(spark, root)
    surge = ratings_of(1, 100, range(12))
    arrive(spark, data, "1", surge + ratings_of(2, 100, range(9)))
    watch.take_in(ratings_stream(spark, data))
    assert [(r.movie_id, r.ratings, r.surge) for r in watch.changes().collect()] == [(1, 12, True)]

    # 112 ratings in the 28 days before are four a day: three times that isn't exceeded by twelve.
    late = ratings_of(1, 90, range(112))
    arrive(spark, data, "2", surge + late)
    watch.take_in(ratings_stream(spark, data))
    found = {(r.movie_id, r.day.toordinal() - 719163): (r.ratings, r.prior_daily, r.surge) for r in watch.by_day().collect()}
    expected = {(1, 100): (12, 4.0, False), (1, 90): (112, 0.0, True), (2, 100): (9, 0.0, False)}
    assert found == expected
    changes = lambda: sorted((r.batch, r.day.toordinal() - 719163, r.surge) for r in watch.changes().collect())
    assert changes() == [(0, 100, True), (1, 90, True), (1, 100, False)]

    # A stop just before the last batch was marked as done repeats it.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(root, "checkpoint", "commits", name))
    watch.take_in(ratings_stream(spark, data))
    assert {(r.movie_id, r.day.toordinal() - 719163): (r.ratings, r.prior_daily, r.surge) for r in watch.by_day().collect()} == expected
    assert changes() == [(0, 100, True), (1, 90, True), (1, 100, False)]


def test_small_files_are_watched_together(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "watch")
    for name in range(4):
        arrive(spark, data, str(name), ratings_of(1, 100 + name, range(3)) + ratings_of(1, 100, range(3)))
    watch = SurgeWatch(spark, root)
    watch.take_in(ratings_stream(spark, data))
    assert sorted(r.ratings for r in watch.by_day().collect()) == [3, 3, 3, 3]
    assert len(os.listdir(os.path.join(root, "checkpoint", "offsets"))) == 2  # one batch and its checksum
