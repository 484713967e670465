"""Exploratory report over the cleaned films as one long table.

Each section is a small grouped aggregate over the same cleaned projection:
descriptive statistics, genre, year, director and studio aggregates, revenue
histogram, monthly box summary, pairwise correlations and k-means clusters.
Rows share the layout (section, item, metric, value), so the report can be
written as one table and filtered per section.

Scale notes: the cleaned projection is written once as a stage table and every
section reads that narrow table, so the raw catalogue is scanned and
de-duplicated a single time. All sections are grouped aggregates with partial
aggregation; no section gathers rows of a group together.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import lists
from cinelytics.jobs.quality import clean_rows
from cinelytics.jobs.catalogue import typed_catalogue
from cinelytics.operators import films, quantiles, stats
from cinelytics.sources import StageStore

NUMERIC = ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]
REPORT_SCHEMA = "section string, item string, metric string, value double"


def cleaned_projection(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Cleaned distinct films with the columns the report reads."""
    clean = clean_rows(typed_catalogue(movies))
    c = films.distinct_credits(credits).select("id", lists.director_or_unknown(F.col("crew")).alias("director"))
    return clean.join(c, "id", "left").select(
        "id", *[F.col(x).cast("double").alias(x) for x in NUMERIC],
        F.year("release_date").alias("year"), F.month("release_date").alias("month"),
        lists.first_or_unknown(lists.list_names(F.col("genres"))).alias("main_genre"),
        lists.first_or_unknown(lists.list_names(F.col("production_companies"))).alias("main_company"),
        F.coalesce(F.col("director"), F.lit("Unknown")).alias("director"),
    )


def _long(df: DataFrame, section: str, item: F.Column, metrics: list[str]) -> DataFrame:
    """Melt metric columns of a grouped result into (section, item, metric, value) rows."""
    return df.select(
        F.lit(section).alias("section"), item.cast("string").alias("item"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        .alias("kv"),
    ).select("section", "item", "kv.metric", "kv.value")


def describe_section(f: DataFrame) -> DataFrame:
    d = stats.describe(f, NUMERIC)
    return _long(d, "describe", F.col("column"), ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])


def grouped_section(f: DataFrame, key: str, section: str) -> DataFrame:
    g = f.groupBy(key).agg(
        F.count(F.lit(1)).alias("films"), F.avg("revenue").alias("mean_revenue"), F.sum("revenue").alias("total_revenue"),
        F.avg("budget").alias("mean_budget"), F.avg("vote_average").alias("mean_rating"),
    )
    return _long(g, section, F.col(key), ["films", "mean_revenue", "total_revenue", "mean_budget", "mean_rating"])


def director_section(f: DataFrame, min_films: int = 3) -> DataFrame:
    g = f.filter(F.col("director") != "Unknown").groupBy("director").agg(
        F.count(F.lit(1)).alias("films"), F.avg("revenue").alias("mean_revenue"), F.avg("vote_average").alias("mean_rating"))
    return _long(g.filter(F.col("films") >= min_films), "director", F.col("director"), ["films", "mean_revenue", "mean_rating"])


def histogram_section(f: DataFrame, column: str = "revenue", bins: int = 50) -> DataFrame:
    """Equal-width bins between the column's minimum and maximum; empty bins are left out."""
    b = stats.first_row(f.agg(F.min(column).alias("lo"), F.max(column).alias("hi")))
    lo, hi = b.get("lo"), b.get("hi")
    if lo is None:
        return f.sparkSession.createDataFrame([], REPORT_SCHEMA)
    width = (hi - lo) / bins
    x = F.col(column)
    idx = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1)) if width > 0 else F.lit(0)
    h = f.filter(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "lower", F.lit(lo) + F.col("bin") * F.lit(width))
    return _long(h, f"histogram_{column}", F.col("bin"), ["lower", "count"])


def box_section(f: DataFrame) -> DataFrame:
    m = f.filter(F.col("month").isNotNull())
    q = m.groupBy("month").agg(F.count(F.lit(1)).alias("films")).join(
        quantiles.exact_quantiles(m.select("month", F.col("revenue").alias("value")), [0.25, 0.5, 0.75], ["month"]),
        "month", "left")
    q = q.select("month", "films", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return _long(q, "box_revenue_by_month", F.col("month"), ["films", "q1", "median", "q3"])


def correlation_section(f: DataFrame) -> DataFrame:
    pairs = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:]]
    one = f.agg(*[F.corr(a, b).alias(f"{a}__{b}") for a, b in pairs])
    rows = [F.struct(F.lit(f"{a}~{b}").alias("item"), F.col(f"{a}__{b}").alias("value")) for a, b in pairs]
    return one.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit("correlation").alias("section"), "r.item", F.lit("pearson").alias("metric"), "r.value")


def cluster_section(f: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    cols = ["budget", "revenue", "runtime", "popularity", "vote_average"]
    rows = f.select(*cols).dropna()
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(rows)
    z = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    labelled = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(z).transform(z)
    g = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("films"), *[F.avg(c).alias(f"mean_{c}") for c in cols])
    return _long(g, "clusters", F.col("cluster"), ["films", *[f"mean_{c}" for c in cols]])


def eda_report(movies: DataFrame, credits: DataFrame, store: StageStore) -> DataFrame:
    f = store.run("eda_films", lambda: cleaned_projection(movies, credits))
    sections = [
        describe_section(f),
        grouped_section(f, "main_genre", "genre"),
        grouped_section(f, "year", "year"),
        grouped_section(f, "main_company", "studio"),
        director_section(f),
        histogram_section(f),
        box_section(f),
        correlation_section(f),
        cluster_section(f),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
