"""Social features of films and actors.

Those of ``social_features`` are reproducible from names and titles alone: each is an MD5
digest of the UTF-8 text taken modulo a constant, computed inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions import lists
from cinelytics.functions.hashing import md5_mod
from cinelytics.jobs import sqlparts as q
from cinelytics.operators import films, shared_membership
from cinelytics.sources import read_table


def social_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: max/mean/sum of actor influence (md5 mod 100 + 1), cast size, title sentiment and engagement."""
    f = films.with_credits(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"), "left")
    infl = F.transform(lists.cast_names(F.col("cast")), lambda s: md5_mod(s, 100) + 1)
    f = f.select("id", "title", infl.alias("infl"))
    total = F.aggregate("infl", F.lit(0).cast("long"), lambda acc, x: acc + x)
    n = F.size("infl")
    return f.select(
        "id",
        F.coalesce(F.array_max("infl"), F.lit(0)).cast("int").alias("actor_influence_max"),
        F.when(n > 0, total / n).otherwise(0.0).alias("actor_influence_mean"),
        total.alias("actor_influence_sum"), n.alias("actor_count"),
        F.when(F.col("title").isNull(), 0.5).otherwise(0.3 + md5_mod(F.col("title"), 1000) / 1000.0 * 0.4).alias("title_sentiment"),
        F.coalesce(md5_mod(F.col("title"), 1_000_000), F.lit(0).cast("long")).alias("engagement"),
    )


SOCIAL_FEATURES_SQL = f"""
WITH f0 AS (SELECT DISTINCT * FROM movies), c AS (SELECT DISTINCT * FROM credits),
f AS (SELECT f0.id, f0.title, list_transform({q.object_names('c."cast"')}, lambda s: {q.md5_mod('s', 100)} + 1) AS infl
      FROM f0 LEFT JOIN c ON f0.id = c.id)
SELECT id, CAST(coalesce(list_max(infl), 0) AS INTEGER) AS actor_influence_max,
  CASE WHEN len(infl) > 0 THEN list_sum(infl) / len(infl) ELSE 0.0 END AS actor_influence_mean,
  CAST(coalesce(list_sum(infl), 0) AS BIGINT) AS actor_influence_sum, CAST(len(infl) AS INTEGER) AS actor_count,
  CASE WHEN title IS NULL THEN 0.5 ELSE 0.3 + ({q.md5_mod('title', 1000)}) / 1000.0 * 0.4 END AS title_sentiment,
  CAST(coalesce({q.md5_mod('title', 1000000)}, 0) AS BIGINT) AS engagement
FROM f
"""


def actor_network_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actor's number of films and influence in the network of films that actors share.

    A name counts once per film; influences are positive and sum to 1.
    """
    credits = films.distinct_credits(read_table(spark, data_dir, "credits"))
    casts = credits.select(F.col("id").alias("team"), F.explode(F.array_distinct(lists.cast_names(F.col("cast")))).alias("member"))
    found = shared_membership.influence(casts)
    return found.select(F.col("member").alias("actor"), F.col("groups").alias("films"), "influence")
