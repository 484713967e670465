"""Missing-value and outlier jobs over the film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.dates import valid_date
from cinelytics.jobs import sqlparts as q
from cinelytics.operators import films, missing, outliers
from cinelytics.operators.quantiles import column_quantiles
from cinelytics.session import fresh_path
from cinelytics.sources import read_table, write_table

TIERED_COLUMNS = ["runtime", "popularity", "vote_average", "vote_count", "budget", "revenue"]
MEAN_FILL_COLUMNS = ["runtime", "popularity", "vote_average", "vote_count"]
SEQUENTIAL_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_count"]
FLAG_COLUMNS = ["budget", "revenue", "runtime", "popularity"]
CAP_COLUMNS = ["budget", "revenue", "popularity"]
WINSOR_COLUMNS = ["budget", "revenue", "popularity", "vote_count"]


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


# ---------------------------------------------------------------- missing values


def tiered_numeric_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill numeric nulls by null-rate tier: median, release-year median, or -1 with a flag."""
    m = _movies(spark, data_dir).withColumn("year", F.year(valid_date(F.col("release_date"))))
    out = missing.tiered_fill(m, TIERED_COLUMNS, "year")
    return out.select("id", *TIERED_COLUMNS, *[f"{c}_missing" for c in TIERED_COLUMNS])


def _tiered_sql() -> str:
    cols = TIERED_COLUMNS
    stats = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) / count(*)::DOUBLE AS r_{c}, quantile_cont({c}::DOUBLE, 0.5) AS m_{c}"
                      for c in cols)
    gm = ", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS g_{c}" for c in cols)
    fill = ", ".join(
        f"""CASE WHEN {c} IS NOT NULL THEN {c}::DOUBLE WHEN s.r_{c} < 0.10 THEN s.m_{c}
              WHEN s.r_{c} < 0.30 THEN coalesce(g.g_{c}, s.m_{c}) ELSE -1.0 END AS {c}""" for c in cols)
    flags = ", ".join(f"CAST(CASE WHEN {c} IS NULL AND s.r_{c} >= 0.30 THEN 1 ELSE 0 END AS INTEGER) AS {c}_missing" for c in cols)
    return f"""
WITH m AS (SELECT *, {q.year('release_date')} AS yr FROM movies),
s AS (SELECT {stats} FROM m),
g AS (SELECT yr, {gm} FROM m WHERE yr IS NOT NULL GROUP BY yr)
SELECT m.id, {fill}, {flags} FROM m CROSS JOIN s LEFT JOIN g ON m.yr = g.yr
"""


TIERED_NUMERIC_FILL_SQL = _tiered_sql()


def mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean imputation of runtime, popularity, vote_average and vote_count (mostly-null columns untouched)."""
    return missing.mean_fill(_movies(spark, data_dir), MEAN_FILL_COLUMNS).select("id", *MEAN_FILL_COLUMNS)


MEAN_FILL_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS a_{c}, count(*) FILTER (WHERE {c} IS NULL) / count(*)::DOUBLE AS r_{c}" for c in MEAN_FILL_COLUMNS
) + " FROM movies) SELECT id, " + ", ".join(
    f"CASE WHEN s.r_{c} > 0.5 THEN {c}::DOUBLE ELSE coalesce({c}::DOUBLE, s.a_{c}) END AS {c}" for c in MEAN_FILL_COLUMNS
) + " FROM movies CROSS JOIN s"


def categorical_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical nulls -> mode (sparse gaps) or 'Unknown'; text nulls -> 'Unknown'."""
    cat, text = ["original_language", "status"], ["title", "overview", "tagline", "homepage"]
    return missing.categorical_fill(_movies(spark, data_dir), cat, text).select("id", *cat, *text)


CATEGORICAL_FILL_SQL = """
WITH r AS (SELECT count(*) FILTER (WHERE original_language IS NULL) / count(*)::DOUBLE AS rl,
                  count(*) FILTER (WHERE status IS NULL) / count(*)::DOUBLE AS rs FROM movies),
ml AS (SELECT original_language AS v FROM movies WHERE original_language IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
ms AS (SELECT status AS v FROM movies WHERE status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT id,
  coalesce(original_language, CASE WHEN r.rl < 0.2 THEN coalesce((SELECT v FROM ml), 'Unknown') ELSE 'Unknown' END) AS original_language,
  coalesce(status, CASE WHEN r.rs < 0.2 THEN coalesce((SELECT v FROM ms), 'Unknown') ELSE 'Unknown' END) AS status,
  coalesce(title, 'Unknown') AS title, coalesce(overview, 'Unknown') AS overview, coalesce(tagline, 'Unknown') AS tagline,
  coalesce(homepage, 'Unknown') AS homepage
FROM movies CROSS JOIN r
"""


def runtime_repair(spark: SparkSession, data_dir: str, min_runtime: float = 10.0) -> DataFrame:
    """Runtimes below ``min_runtime`` become the median of plausible runtimes; zero budget/revenue flags."""
    m = _movies(spark, data_dir)
    q = column_quantiles(m.filter(F.col("runtime") >= min_runtime), ["runtime"], [0.5])["runtime"]
    med = None if q is None else q[0]
    return m.select(
        "id", F.when(F.col("runtime") < min_runtime, F.lit(med).cast("double")).otherwise(F.col("runtime")).alias("runtime_fixed"),
        missing.zero_flag(F.col("budget")).alias("budget_zero"), missing.zero_flag(F.col("revenue")).alias("revenue_zero"),
    )


RUNTIME_REPAIR_SQL = """
WITH s AS (SELECT quantile_cont(runtime, 0.5) FILTER (WHERE runtime >= 10) AS m FROM movies)
SELECT id, CASE WHEN runtime < 10 THEN s.m ELSE runtime END AS runtime_fixed,
  CAST(coalesce(budget = 0, false) AS INTEGER) AS budget_zero, CAST(coalesce(revenue = 0, false) AS INTEGER) AS revenue_zero
FROM movies CROSS JOIN s
"""


def group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing runtimes from the release year's median runtime, else the overall median."""
    m = _movies(spark, data_dir).select("id", F.year(valid_date(F.col("release_date"))).alias("year"), "runtime")
    return missing.group_median_fill(m, "runtime", "year", "runtime_filled").select("id", "year", "runtime", "runtime_filled")


GROUP_MEDIAN_FILL_SQL = f"""
WITH m AS (SELECT id, {q.year('release_date')} AS year, runtime FROM movies),
g AS (SELECT year, quantile_cont(runtime, 0.5) AS gm FROM m WHERE year IS NOT NULL GROUP BY year),
s AS (SELECT quantile_cont(runtime, 0.5) AS om FROM m)
SELECT m.id, m.year, m.runtime, coalesce(m.runtime, g.gm, s.om) AS runtime_filled
FROM m LEFT JOIN g ON m.year = g.year CROSS JOIN s
"""


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing runtimes from the nearest earlier film by id, else the nearest later one."""
    f = films.distinct_films(_movies(spark, data_dir)).select("id", "runtime")
    return missing.fill_forward_backward(f, "id", "runtime", "runtime_filled").select("id", "runtime", "runtime_filled")


FILL_FORWARD_BACKWARD_SQL = """
WITH f AS (SELECT DISTINCT id, runtime FROM (SELECT DISTINCT * FROM movies))
SELECT id, runtime, coalesce(runtime,
  last_value(runtime IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(runtime IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS runtime_filled
FROM f
"""

# ---------------------------------------------------------------- outliers


def iqr_sequential_treatment(spark: SparkSession, data_dir: str, mode: str = "keep", report_path: str | None = None) -> DataFrame:
    """Column-by-column 1.5 IQR treatment (keep, remove or cap); writes the per-column outside counts."""
    m = _movies(spark, data_dir).select("id", *[F.col(c).cast("double").alias(c) for c in SEQUENTIAL_COLUMNS])
    treated, report = outliers.sequential_iqr(m, SEQUENTIAL_COLUMNS, mode)
    write_table(spark.createDataFrame([(c, n) for c, n in report.items()], "column string, outside bigint"),
                report_path or fresh_path(spark, f"reports/iqr_sequential_{mode}"))
    return treated


IQR_SEQUENTIAL_TREATMENT_SQL = "SELECT id, " + ", ".join(f"{c}::DOUBLE AS {c}" for c in SEQUENTIAL_COLUMNS) + " FROM movies"


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score (|z| > 3) and 1.5 IQR flags for budget, revenue, runtime and popularity."""
    out = outliers.flags(_movies(spark, data_dir), FLAG_COLUMNS)
    return out.select("id", *[f"{c}_z" for c in FLAG_COLUMNS], *[f"{c}_iqr" for c in FLAG_COLUMNS])


OUTLIER_FLAGS_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, stddev_samp({c}::DOUBLE) AS s_{c}, quantile_cont({c}::DOUBLE, 0.25) AS q1_{c}, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q3_{c}" for c in FLAG_COLUMNS
) + " FROM movies) SELECT id, " + ", ".join(
    f"CAST(CASE WHEN s.s_{c} IS NULL OR s.s_{c} = 0 THEN 0 ELSE coalesce(abs(({c} - s.m_{c}) / s.s_{c}) > 3, false) END AS INTEGER) AS {c}_z"
    for c in FLAG_COLUMNS
) + ", " + ", ".join(
    f"CAST(coalesce({c} < s.q1_{c} - 1.5 * (s.q3_{c} - s.q1_{c}) OR {c} > s.q3_{c} + 1.5 * (s.q3_{c} - s.q1_{c}), false) AS INTEGER) AS {c}_iqr"
    for c in FLAG_COLUMNS
) + " FROM movies CROSS JOIN s"


def outlier_split(spark: SparkSession, data_dir: str, method: str = "iqr", clean_path: str | None = None,
                  outlier_path: str | None = None) -> DataFrame:
    """Label each row clean or outlier (any column outside fences from the whole input); writes both parts."""
    m = _movies(spark, data_dir)
    cond = outliers.any_outside(outliers.fences(m, FLAG_COLUMNS, method))
    labelled = m.withColumn("part", F.when(cond, "outlier").otherwise("clean"))
    write_table(labelled.filter(F.col("part") == "clean").drop("part"), clean_path or fresh_path(spark, f"stages/outlier_split_{method}/clean"))
    write_table(labelled.filter(F.col("part") == "outlier").drop("part"), outlier_path or fresh_path(spark, f"stages/outlier_split_{method}/outlier"))
    return labelled.select("id", "part")


OUTLIER_SPLIT_SQL = "WITH s AS (SELECT " + ", ".join(
    f"quantile_cont({c}::DOUBLE, 0.25) AS q1_{c}, quantile_cont({c}::DOUBLE, 0.75) AS q3_{c}" for c in FLAG_COLUMNS
) + " FROM movies) SELECT id, CASE WHEN " + " OR ".join(
    f"coalesce({c} < s.q1_{c} - 1.5 * (s.q3_{c} - s.q1_{c}) OR {c} > s.q3_{c} + 1.5 * (s.q3_{c} - s.q1_{c}), false)"
    for c in FLAG_COLUMNS
) + " THEN 'outlier' ELSE 'clean' END AS part FROM movies CROSS JOIN s"


def cap_outliers(spark: SparkSession, data_dir: str, method: str = "z", side: str = "both") -> DataFrame:
    """Cap budget, revenue and popularity at mean -/+ 3 std or at IQR fences, on one or both sides."""
    return outliers.cap(_movies(spark, data_dir), CAP_COLUMNS, method, side).select("id", *CAP_COLUMNS)


CAP_OUTLIERS_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, stddev_samp({c}::DOUBLE) AS s_{c}" for c in CAP_COLUMNS
) + " FROM movies) SELECT id, " + ", ".join(
    f"CASE WHEN s.s_{c} IS NULL THEN {c}::DOUBLE ELSE greatest(least({c}::DOUBLE, s.m_{c} + 3 * s.s_{c}), s.m_{c} - 3 * s.s_{c}) END AS {c}"
    for c in CAP_COLUMNS
) + " FROM movies CROSS JOIN s"


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp budget, revenue, popularity and vote_count to their 1st and 99th percentiles."""
    return outliers.winsorize(_movies(spark, data_dir), WINSOR_COLUMNS).select("id", *WINSOR_COLUMNS)


WINSORIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"quantile_cont({c}::DOUBLE, 0.01) AS lo_{c}, quantile_cont({c}::DOUBLE, 0.99) AS hi_{c}" for c in WINSOR_COLUMNS
) + " FROM movies) SELECT id, " + ", ".join(
    f"least(greatest({c}::DOUBLE, s.lo_{c}), s.hi_{c}) AS {c}" for c in WINSOR_COLUMNS
) + " FROM movies CROSS JOIN s"


def outlier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column IQR outlier counts and ratios, plus rows with any outlier."""
    return outliers.outlier_counts(_movies(spark, data_dir), FLAG_COLUMNS)


OUTLIER_STATS_SQL = "WITH s AS (SELECT " + ", ".join(
    f"quantile_cont({c}::DOUBLE, 0.25) AS q1_{c}, quantile_cont({c}::DOUBLE, 0.75) AS q3_{c}" for c in FLAG_COLUMNS
) + " FROM movies), f AS (SELECT " + ", ".join(
    f"coalesce({c} < s.q1_{c} - 1.5 * (s.q3_{c} - s.q1_{c}) OR {c} > s.q3_{c} + 1.5 * (s.q3_{c} - s.q1_{c}), false) AS o_{c}"
    for c in FLAG_COLUMNS
) + " FROM movies CROSS JOIN s) " + " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE o_{c}) AS outliers, "
     f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE o_{c}) / count(*)::DOUBLE ELSE 0.0 END AS ratio FROM f" for c in FLAG_COLUMNS]
    + ["SELECT 'total', count(*) FILTER (WHERE " + " OR ".join(f"o_{c}" for c in FLAG_COLUMNS) + "), CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "
       + " OR ".join(f"o_{c}" for c in FLAG_COLUMNS) + ") / count(*)::DOUBLE ELSE 0.0 END FROM f"])
