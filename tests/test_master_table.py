"""The master film table: side rows that fit no film, and number text from the external lookup."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinelytics.functions import money
from cinelytics.jobs import sqlparts as q
from cinelytics.jobs.master_table import combine_all_sources
from compare import assert_same_rows, duck_rows, spark_rows
from conftest import duck

UNMATCHED_SQL = {
    "ml_movies": ("movie_id", f"""
        SELECT movie_id FROM ml_movies s WHERE NOT EXISTS (SELECT 1 FROM movies f WHERE {q.title_key('f.title')} = {q.title_key('s.title')}
          AND coalesce(abs({q.year('f.release_date')} - TRY_CAST(nullif(regexp_extract(s.title, '\\(([0-9]{{4}})\\)\\s*$', 1), '') AS INTEGER)), 0) <= 1)"""),
    "credits": ("id", "SELECT DISTINCT id FROM credits WHERE id NOT IN (SELECT id FROM movies)"),
    "omdb": ("imdb_id", "SELECT DISTINCT imdb_id FROM omdb WHERE title NOT IN (SELECT title FROM movies WHERE title IS NOT NULL)"),
    "box_office": ("title", f"""
        SELECT title FROM (SELECT DISTINCT * FROM box_office) b WHERE {q.simplified_title('b.title')} = '' OR NOT EXISTS (
          SELECT 1 FROM movies f WHERE {q.simplified_title('f.title')} = {q.simplified_title('b.title')} AND {q.year('f.release_date')} = b.year)"""),
}


def test_side_rows_that_fit_no_film_are_written(spark, data_dir, tmp_path):
    master = combine_all_sources(spark, data_dir, str(tmp_path))
    assert master.count() == master.select("id").distinct().count() == spark.read.parquet(os.path.join(data_dir, "movies.parquet")).select("id").distinct().count()
    for source, (key, sql) in UNMATCHED_SQL.items():
        found = spark.read.parquet(str(tmp_path / f"unmatched_{source}"))
        assert_same_rows(spark_rows(found.select(key)), duck_rows(duck(data_dir), sql))


def test_only_plain_decimal_text_is_a_number(spark):
    texts = ["7.1", " 8 ", "-3", ".5", "5.", "N/A", "NaN", "Infinity", "7.5d", "1e3", "", ".", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(money.text_to_double(F.col("t")).alias("n")).collect()
    assert [r.n for r in found] == [7.1, 8.0, -3.0, 0.5, 5.0] + [None] * 8
