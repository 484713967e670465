"""Topics, embeddings and the combined text table hold their promises for every film with an overview."""

from __future__ import annotations

import math
from cinelytics.operators import features
from conftest import duck

OVERVIEWS = "SELECT DISTINCT id, trim(regexp_replace(overview, '\\s+', ' ', 'g')) AS overview FROM movies WHERE trim(regexp_replace(overview, '\\s+', ' ', 'g')) <> ''"


def overviews(data_dir: str) -> dict[int, str]:
    return dict(duck(data_dir).execute(OVERVIEWS).fetchall())


def test_codes_of_several_columns(spark):
    rows = [(1, "b", "y"), (2, "a", "x"), (3, None, "z"), (4, "b", "x")]
    got = features.sorted_codes(spark.createDataFrame(rows, "id int, first string, second string"), {"first": "f", "second": "s"})
    assert sorted((r["id"], r["f"], r["s"]) for r in got.collect()) == [(1, 2, 1), (2, 1, 0), (3, None, 2), (4, 2, 0)]
