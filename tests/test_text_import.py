"""Importing text files, on lines made up here."""

from __future__ import annotations

import os

from cinelytics.jobs.text_import import import_catalogue_files
from cinelytics.sources import RAW_SCHEMAS

NAMES = RAW_SCHEMAS["movies"].names


def line(**fields) -> str:
    return ",".join(fields.get(name, "") for name in NAMES) + "\n"


def test_quoted_fields_come_back_exactly(spark, tmp_path):
    films = tmp_path / "films"
    films.mkdir()
    header = ",".join(NAMES) + "\n"
    text = 'first ""line""\n\n  second, \\ line\r\n"",""\nend '
    (films / "a.csv").write_bytes((header + line(id="1", title=f'"{text}"', overview="  nan ", budget="5") + line(id="2", title='""', runtime="1.5")).encode())
    (films / "b.csv").write_bytes((header + line(id="3", title="日本 é", tagline="\\N", status='"""x"""', release_date="2013-02-30") + line(id="1")).encode())
    ratings = tmp_path / "ratings.dat"
    ratings.write_bytes(b"1::2::5::978300760\n1::2::5::978300760\n")
    rows = import_catalogue_files(spark, str(films), str(ratings), str(tmp_path / "out")).orderBy("id", "title").collect()
    assert [(r.id, r.title, r.overview, r.tagline, r.budget, r.runtime, r.status, r.release_date) for r in rows] == [
        (1, None, None, None, None, None, None, None),
        (1, text.replace('""', '"'), "  nan ", None, 5, None, None, None),
        (2, None, None, None, None, 1.5, None, None),
        (3, "日本 é", None, "\\N", None, None, '"x"', "2013-02-30"),
    ]
    written = spark.read.parquet(os.path.join(tmp_path, "out", "ratings.parquet"))
    assert [tuple(r) for r in written.collect()] == [(1, 2, 5, 978300760)] * 2
