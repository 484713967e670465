"""What films of different budgets bring back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.jobs.catalogue import typed_catalogue
from cinelytics.jobs.quality import CLEAN_CATALOGUE_SQL, clean_rows
from cinelytics.operators.quantiles import exact_quantiles
from cinelytics.sources import read_table
from cinelytics.sources.stages import written_once


def return_by_budget(spark: SparkSession, data_dir: str, implausible: float = 100.0) -> DataFrame:
    """Per budget band: films, mean and median return on investment, and the share of films that lost money.

    Bands start at 1, 2 and 5 times each power of ten. Films that returned ``implausible`` times their budget or
    more mostly have a budget in the wrong unit, so they are only counted, in ``left_out``.
    """
    budget, revenue = F.col("budget"), F.col("revenue")
    power = F.rpad(F.lit("1"), F.length(budget.cast("string")), F.lit("0")).cast("long")
    band = power * F.when(budget >= 5 * power, 5).when(budget >= 2 * power, 2).otherwise(1)
    roi = (revenue - budget) / budget
    films = written_once(clean_rows(typed_catalogue(read_table(spark, data_dir, "movies"))).select(
        band.alias("budget_from"), F.when(roi < implausible, roi).alias("roi")), "return_by_budget")
    medians = exact_quantiles(films, [0.5], ["budget_from"], "roi").select("budget_from", F.col("q")[0].alias("median_roi"))
    lost = F.avg(F.when(F.col("roi") < 0, 1.0).when(F.col("roi").isNotNull(), 0.0))
    bands = films.groupBy("budget_from").agg(
        F.count("roi").alias("films"), F.count_if(F.col("roi").isNull()).alias("left_out"), F.avg("roi").alias("mean_roi"), lost.alias("loss_share"))
    return bands.join(medians, "budget_from", "left").select("budget_from", "films", "left_out", "mean_roi", "median_roi", "loss_share")


RETURN_BY_BUDGET_SQL = f"""
WITH c AS ({CLEAN_CATALOGUE_SQL}),
s AS (SELECT m * CAST(10 ** e AS BIGINT) AS start FROM range(0, 18) t(e), (VALUES (1), (2), (5)) v(m)),
f AS (SELECT (SELECT max(start) FROM s WHERE start <= budget) AS budget_from, (revenue - budget) / budget::DOUBLE AS roi FROM c)
SELECT budget_from, count(*) FILTER (WHERE roi < 100) AS films, count(*) FILTER (WHERE roi >= 100) AS left_out,
  avg(roi) FILTER (WHERE roi < 100) AS mean_roi, median(roi) FILTER (WHERE roi < 100) AS median_roi,
  avg(CASE WHEN roi < 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE roi < 100) AS loss_share
FROM f GROUP BY budget_from
"""
