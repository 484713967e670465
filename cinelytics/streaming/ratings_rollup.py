"""Per-film rating rollup maintained by Structured Streaming.

Ratings are read as a file stream in arrival order. Each micro-batch keeps its
ratings as a table, without those that an earlier one has: redelivered rows
count once, and late rows, which are still genuine ratings, are never
discarded. It also adds one small table, its new ratings combined per film and
user. The rollup merges these tables. A batch that is repeated after a restart
replaces its own tables, so restarts never count twice.

Scale: a redelivered rating has the time of the first one, so a batch is compared
only with earlier ratings of its own time range. Nothing is held in memory
between batches. A micro-batch takes in many small files at once, since each batch
has a fixed cost.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.sources.catalog import RAW_SCHEMAS

#: Size of the files that a micro-batch takes in.
BATCH_BYTES = 256 * 1024**2


def ratings_stream(spark: SparkSession, source_dir: str, file_name: str = "ratings.parquet",
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMAS["ratings"])
        .option("maxBytesPerTrigger", batch_bytes).parquet(os.path.join(source_dir, f"{file_name}*"))
    )


def take_in_new(stream: DataFrame, add_batch: Callable[[DataFrame, int], None], root: str) -> None:
    """Give ``add_batch`` the ratings that have arrived since the last call with ``root``, each distinct one once."""
    kept, columns = os.path.join(root, "distinct_ratings"), stream.columns

    def add_new(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, batch.dropDuplicates()
        if batch_id:
            first, last = batch.agg(F.min("ts"), F.max("ts")).first()
            earlier = spark.read.schema(batch.schema.add("batch", "long")).parquet(kept).where(
                (F.col("batch") < batch_id) & (F.col("ts").between(first, last) | F.col("ts").isNull())).alias("earlier")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in columns]
            new = new.alias("new").join(earlier, same, "left_anti")
        own = os.path.join(kept, f"batch={batch_id}")
        new.write.mode("overwrite").parquet(own)
        add_batch(spark.read.schema(stream.schema).parquet(own), batch_id)

    stream.writeStream.foreachBatch(add_new).option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(
        availableNow=True).start().awaitTermination()


def run_rollup(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Take in the available input, going on from what ``root`` holds; return the rollup of all of it."""
    combined = os.path.join(root, "per_film_and_user")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("movie_id", "user_id").agg(
            F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated"),
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        ).write.mode("overwrite").parquet(os.path.join(combined, f"batch={batch_id}"))

    take_in_new(stream, add_batch, root)
    merged = [F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"), F.sum("rated").alias("rated"),
              F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    per_user = spark.read.parquet(combined).groupBy("movie_id", "user_id").agg(*merged)
    return per_user.groupBy("movie_id").agg(F.count("user_id").alias("users"), *merged).select(
        "movie_id", "ratings", "users", F.try_divide("rating_sum", "rated").alias("mean_rating"), "first_ts", "last_ts")
