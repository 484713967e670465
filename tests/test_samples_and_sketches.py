"""Jobs without a SQL statement: sketches against exact counts, splits and samples against brute force."""

from __future__ import annotations

import os

import math

from cinelytics.jobs import models, ratings, sampling
from conftest import duck


def test_approx_distinct_is_close_to_exact(spark, data_dir):
    got = {r["column"]: r["approx_distinct"] for r in ratings.approx_distinct_report(spark, data_dir).collect()}
    con = duck(data_dir)
    for c in ratings.RATING_COLUMNS:
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM ratings").fetchone()[0]
        assert abs(got[c] - exact) <= max(1, 0.05 * exact), c


def test_approx_quantiles_counts_and_order(spark, data_dir):
    rows = ratings.approx_quantiles(spark, data_dir).collect()
    exact = dict(duck(data_dir).execute("SELECT movie_id, count(*) FROM ratings GROUP BY movie_id").fetchall())
    total = sum(exact.values())
    per = {}
    for r in rows:
        per.setdefault(r["movie_id"], []).append((r["p"], r["quantile"], r["n"]))
    for movie, items in per.items():
        assert items[0][2] == (total if movie is None else exact[movie])
        qs = [q for _, q, _ in sorted(items)]
        assert all(a is None or b is None or a <= b for a, b in zip(qs, qs[1:]))


def test_stratified_split_is_whole_and_repeatable(spark, data_dir):
    first = sampling.stratified_split(spark, data_dir).toPandas()
    again = sampling.stratified_split(spark, data_dir).toPandas()
    ids = [r[0] for r in duck(data_dir).execute("SELECT DISTINCT id FROM movies").fetchall()]
    assert sorted(first["id"].tolist()) == sorted(ids)
    key = ["id", "stratum", "split"]
    assert first.sort_values("id")[key].astype(str).values.tolist() == again.sort_values("id")[key].astype(str).values.tolist()
    for _, g in first.groupby(first["stratum"].astype(str)):
        assert (g["split"] == "test").sum() == math.floor(0.2 * len(g) + 0.5)


def test_target_binned_downsample_is_a_repeatable_subset(spark, data_dir):
    n = duck(data_dir).execute("SELECT count(DISTINCT id) FROM movies").fetchone()[0]
    cap = max(1, n // 3)
    a = sampling.target_binned_downsample(spark, data_dir, cap=cap).toPandas()
    b = sampling.target_binned_downsample(spark, data_dir, cap=cap).toPandas()
    assert a["id"].is_unique and sorted(a["id"]) == sorted(b["id"])
    assert abs(len(a) - cap) <= 10
    ids = {r[0] for r in duck(data_dir).execute("SELECT DISTINCT id FROM movies").fetchall()}
    assert set(a["id"]) <= ids


def test_kmeans_segments_cover_every_complete_film(spark, data_dir, tmp_path):
    out = models.kmeans_segments(spark, data_dir, output_root=str(tmp_path), curve=(2, 3)).collect()
    cols = " AND ".join(f"{c} IS NOT NULL" for c in models.KMEANS_COLUMNS)
    complete = duck(data_dir).execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM movies) WHERE {cols}").fetchone()[0]
    assert sum(r["films"] for r in out) == complete


def test_bounded_date_and_year_filters_match_duckdb(spark, data_dir):
    from cinelytics.jobs import catalogue, sqlparts as q

    con = duck(data_dir)
    d = q.valid_date("release_date")
    want = sorted(r[0] for r in con.execute(
        f"SELECT id FROM movies WHERE {d} BETWEEN DATE '2005-03-01' AND DATE '2015-06-30'").fetchall())
    got = sorted(r["id"] for r in catalogue.date_range_filter(spark, data_dir, "2005-03-01", "2015-06-30").collect())
    assert got == want
    want_years = sorted(r[0] for r in con.execute(
        f"SELECT DISTINCT id FROM movies WHERE year({d}) BETWEEN 2000 AND 2010").fetchall())
    got_years = sorted({r["id"] for r in catalogue.dashboard_filter(spark, data_dir, year_from=2000, year_to=2010).collect()})
    assert got_years == want_years


def test_only_the_result_of_a_step_stays(spark):
    """Made-up steps that write tables on the way."""
    from cinelytics.sources.stages import written_alone, written_once

    made = []

    def step():
        for n in (3, 4):
            made.append(written_once(spark.range(n), "on_the_way"))
        return made[0].union(made[1])

    kept = written_once(spark.range(2), "before")
    result = written_alone(spark, step, "result")
    assert result.count() == 7 and kept.count() == 2
    assert all(not os.path.exists(os.path.dirname(f.removeprefix("file:"))) for table in made for f in table.inputFiles())
