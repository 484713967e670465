"""Tables are grouped in tasks whose rows stay few however large the table is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelytics.jobs import quality, ratings
from cinelytics.operators import spreading


def test_partitions_follow_the_rows_and_equal_keys_meet(spark):
    rows = spark.range(40_000).select((F.col("id") % 20_000).alias("a"), (F.col("id") % 7).alias("b"))
    placed = spreading.spread(rows, "a", rows_per_task=1_000).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in placed.groupBy("part").count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 2_000
    assert placed.groupBy("a").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("job", [ratings.user_activity_stats, ratings.monthly_rating_trend, lambda s, d: quality.duplicate_report(s, d, ["ratings"])])
def test_rating_jobs_are_dealt_by_row_count(spark, tmp_path, monkeypatch, job):
    rows = spark.range(3_000).select((F.col("id") % 11).alias("user_id"), (F.col("id") % 500).alias("movie_id"), (F.col("id") % 5 + 1).cast("int").alias("rating"), (F.col("id") * 7_000).alias("ts"))
    rows.write.parquet(str(tmp_path / "ratings.parquet"))
    whole = sorted(job(spark, str(tmp_path)).collect())
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    dealt = job(spark, str(tmp_path))
    assert "30), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().toString()
    assert sorted(dealt.collect()) == whole


def test_user_activity_without_some_values(spark, tmp_path):
    given = [(1, 5, 4, 0), (1, 5, 4, 0), (1, None, None, 90_000), (None, 5, None, None), (None, 6, None, 10)]
    spark.createDataFrame(given, "user_id long, movie_id long, rating int, ts long").write.parquet(str(tmp_path / "ratings.parquet"))
    found = {tuple(r) for r in ratings.user_activity_stats(spark, str(tmp_path)).collect()}
    assert found == {(1, 2, 1, 4.0, 0, 90_000, 2), (None, 2, 2, None, 10, 10, 1)}
