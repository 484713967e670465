"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cinelytics.session import build_session

TABLES = ["movies", "credits", "ml_movies", "ratings", "omdb", "box_office", "step_runs", "lexicon"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="cinelytics-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    root = data_root()
    return os.path.join(root, request.param)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
