"""Declared schemas of the raw film tables and readers that never infer types.

Raw rows arrive as the exporters wrote them: lists as text, dates as text,
sentinel strings ('N/A', '-') in numeric fields. The schema pins each column's
type so a bad file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _D, _I, _B = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(
        ("id", _L), ("title", _S), ("original_title", _S), ("original_language", _S), ("overview", _S),
        ("tagline", _S), ("homepage", _S), ("genres", _S), ("keywords", _S), ("production_companies", _S),
        ("production_countries", _S), ("spoken_languages", _S), ("release_date", _S), ("budget", _L),
        ("revenue", _L), ("runtime", _D), ("popularity", _D), ("vote_average", _D), ("vote_count", _L),
        ("status", _S),
    ),
    "credits": _schema(("id", _L), ("title", _S), ("cast", _S), ("crew", _S)),
    "ml_movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _I), ("ts", _L)),
    "omdb": _schema(
        ("imdb_id", _S), ("title", _S), ("imdb_rating", _S), ("imdb_votes", _S), ("metascore", _S),
        ("imdb_genres", _S), ("imdb_director", _S), ("imdb_actors", _S), ("imdb_plot", _S),
    ),
    "box_office": _schema(
        ("year", _I), ("rank", _I), ("title", _S), ("studio", _S), ("gross", _S), ("theaters", _S), ("release", _S),
    ),
    "step_runs": _schema(
        ("entry_id", _L), ("run_id", _L), ("step", _S), ("started_at", T.TimestampNTZType()), ("seconds", _D),
        ("success", _B), ("rows_in", _L), ("rows_out", _L), ("error", _S),
    ),
    "lexicon": _schema(("term", _S), ("score", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read comma-separated files with header lines as the raw table ``name``.

    Fields in quotes may hold commas, line breaks and doubled quotes. Empty fields are null,
    with or without quotes; other text comes exactly as it stands, white space included. Dates
    stay text. ``path`` is a file or a folder of files. A file is read by one task, since only
    reading from its start tells whether a line break is inside quotes, so large exports should
    come as several files.
    """
    schema = RAW_SCHEMAS[name]
    table = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("maxCharsPerColumn", "-1")
        .csv(path)
    )
    return table.withColumns({f.name: F.nullif(f.name, F.lit("")) for f in schema if isinstance(f.dataType, T.StringType)})


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::",
                   encoding: str = "ISO-8859-1") -> DataFrame:
    """Read header-less lines with a separator of several characters, e.g. the '::' rating dumps.

    Quotes have no special meaning, so every line is a row.
    """
    return spark.read.schema(schema).option("sep", sep).option("encoding", encoding).option("quote", "").csv(path)
