"""End-to-end pipelines checked against brute-force DuckDB answers over the same tables."""

from __future__ import annotations

import math
import os

import pytest

from cinelytics.jobs import pipelines, sqlparts as q
from cinelytics.jobs.quality import CLEAN_CATALOGUE_SQL
from conftest import data_root, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def preprocessed(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("preprocess"))
    return small, root, pipelines.preprocess_catalogue(spark, small, stage_root=root).toPandas()


def test_preprocess_keeps_one_row_per_cleaned_film(preprocessed):
    small, _, pdf = preprocessed
    expected = sorted(r[0] for r in duck(small).execute(f"SELECT DISTINCT id FROM ({CLEAN_CATALOGUE_SQL})").fetchall())
    assert sorted(pdf["id"].tolist()) == expected
    assert pdf["id"].is_unique


def test_preprocess_fills_numeric_columns(preprocessed):
    _, _, pdf = preprocessed
    for c in ("runtime", "popularity", "vote_average", "vote_count", "budget", "revenue"):
        assert pdf[c].notna().all(), c


def test_preprocess_rating_merge_matches_brute_force(preprocessed):
    small, _, pdf = preprocessed
    sql = f"""
    WITH r AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
    s AS (SELECT k, count(*) AS matches, coalesce(sum(n), 0) AS cnt
          FROM (SELECT {q.title_key('ml.title')} AS k, r.n FROM ml_movies ml LEFT JOIN r ON ml.movie_id = r.movie_id)
          WHERE k IS NOT NULL GROUP BY k),
    f AS (SELECT DISTINCT id, title FROM ({CLEAN_CATALOGUE_SQL}))
    SELECT f.id, coalesce(s.matches, 0), coalesce(s.cnt, 0) FROM f LEFT JOIN s ON {q.title_key('f.title')} = s.k
    """
    expected = {r[0]: (int(r[1]), int(r[2])) for r in duck(small).execute(sql).fetchall()}
    got = {int(i): (int(m), int(c)) for i, m, c in zip(pdf["id"], pdf["ml_matches"], pdf["ml_rating_count"])}
    assert got == expected


def test_preprocess_resumes_from_saved_stages(spark, preprocessed):
    small, root, pdf = preprocessed
    again = pipelines.preprocess_catalogue(spark, small, stage_root=root).toPandas()
    assert sorted(again["id"].tolist()) == sorted(pdf["id"].tolist())


def test_engineer_features_are_standardised(spark, small, tmp_path):
    df = pipelines.engineer_features(spark, small, stage_root=str(tmp_path))
    pdf = df.toPandas()
    assert len(df.columns) == 27 and df.columns[:2] == ["id", "revenue"]
    n = duck(small).execute("SELECT count(DISTINCT id) FROM movies").fetchone()[0]
    assert len(pdf) == n and pdf["id"].is_unique
    for c in df.columns[2:]:
        col = pdf[c]
        assert col.notna().all(), c
        assert abs(col.mean()) < 1e-6, c
        sd = col.std(ddof=0)
        assert sd == 0 or abs(sd - 1) < 1e-6, c


def test_eda_report_sections_match_brute_force(spark, small, tmp_path):
    rep = pipelines.eda_report(spark, small, stage_root=str(tmp_path)).toPandas()
    con = duck(small)
    films = f"(SELECT DISTINCT * FROM ({CLEAN_CATALOGUE_SQL}))"
    cnt, mean = con.execute(f"SELECT count(budget), avg(budget) FROM {films}").fetchone()

    def value(section, item, metric):
        v = rep[(rep.section == section) & (rep["item"] == item) & (rep.metric == metric)]["value"]
        assert len(v) == 1, (section, item, metric)
        return v.iloc[0]

    assert value("describe", "budget", "count") == cnt
    if cnt:
        assert math.isclose(value("describe", "budget", "mean"), mean, rel_tol=1e-9)
    genre = rep[(rep.section == "genre") & (rep.metric == "films")]["value"].sum()
    assert genre == con.execute(f"SELECT count(*) FROM {films}").fetchone()[0]
    assert (rep.section == "correlation").sum() == 15
    clustered = con.execute(
        f"SELECT count(*) FROM {films} WHERE budget IS NOT NULL AND revenue IS NOT NULL AND runtime IS NOT NULL "
        "AND popularity IS NOT NULL AND vote_average IS NOT NULL").fetchone()[0]
    if clustered >= 4:
        assert rep[(rep.section == "clusters") & (rep.metric == "films")]["value"].sum() == clustered


def test_pipeline_runs_named_components_and_resumes(spark, tmp_path):
    small = os.path.join(data_root(), "sf0.001")
    root = str(tmp_path / "out")
    paths = pipelines.run_pipeline(spark, small, root, ["eda", "social"])
    assert set(paths) == {"eda", "social"}
    counts = {n: spark.read.parquet(p).count() for n, p in paths.items()}
    assert counts["social"] == duck(small).execute("SELECT count(DISTINCT id) FROM movies").fetchone()[0]
    again = pipelines.run_pipeline(spark, small, root, ["eda", "social"])
    assert {n: spark.read.parquet(p).count() for n, p in again.items()} == counts
    with pytest.raises(ValueError):
        pipelines.run_component(spark, small, "no_such_component")
