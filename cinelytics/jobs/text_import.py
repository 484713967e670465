"""Importing the raw text files that a catalogue starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.sources import RAW_SCHEMAS, StageStore, read_csv_table, read_delimited


def import_catalogue_files(spark: SparkSession, films_path: str, ratings_path: str, output_root: str) -> DataFrame:
    """Write the films of comma-separated files and the ratings of '::' files as typed tables.

    ``films_path`` has a header line in each file; ``ratings_path`` has lines of user, film,
    rating and time in ISO-8859-1. The tables are ``movies`` and ``ratings`` under
    ``output_root``, with a row for every row of the files, repeats included. Returns the films.
    """
    store = StageStore(spark, output_root)
    store.save("ratings.parquet", read_delimited(spark, ratings_path, RAW_SCHEMAS["ratings"]))
    return store.save("movies.parquet", read_csv_table(spark, films_path, "movies"))
