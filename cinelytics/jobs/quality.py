"""Validation jobs: quality and missing-value reports, rule checks, cleaning, run-log summary, source coverage."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions import titles
from cinelytics.functions.dates import valid_date
from cinelytics.jobs import sqlparts as q
from cinelytics.jobs.catalogue import MOVIE_COLUMNS, typed_catalogue
from cinelytics.operators import films, quality
from cinelytics.operators.quantiles import exact_quantiles
from cinelytics.operators.spreading import spread
from cinelytics.operators.stats import with_single_row
from cinelytics.session import fresh_path
from cinelytics.sources import read_table, write_table

RAW_TABLES = ["movies", "credits", "ratings", "omdb", "box_office", "step_runs"]

def quality_report(spark: SparkSession, data_dir: str, table: str = "movies") -> DataFrame:
    """Per-column missing and distinct counts plus table-level repeated rows and quality scores."""
    return quality.quality_report(read_table(spark, data_dir, table))

def _quality_sql() -> str:
    cols = MOVIE_COLUMNS
    n = len(cols)
    per = "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", (SELECT count(*) FROM movies) AS rows, count(*) FILTER (WHERE "{c}" IS NULL) AS missing,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) ELSE 0.0 END AS missing_pct,
  count(DISTINCT "{c}") AS "distinct", NULL::BIGINT AS duplicate_rows, NULL::DOUBLE AS missing_score,
  NULL::DOUBLE AS duplicate_score, NULL::DOUBLE AS overall_score FROM movies""" for c in cols)
    nulls = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)
    return f"""{per}
UNION ALL
SELECT '__table__', t.rows, t.nulls, CASE WHEN t.rows > 0 THEN 100.0 * t.nulls / (t.rows * {n}) ELSE 0.0 END,
  d.dr, t.rows - d.dr,
  CASE WHEN t.rows > 0 THEN round(1 - t.nulls / (t.rows * {n}.0), 4) ELSE 1.0 END,
  CASE WHEN t.rows > 0 THEN round(1 - (t.rows - d.dr) / t.rows::DOUBLE, 4) ELSE 1.0 END,
  CASE WHEN t.rows > 0 THEN round(((1 - t.nulls / (t.rows * {n}.0)) + (1 - (t.rows - d.dr) / t.rows::DOUBLE)) / 2, 4) ELSE 1.0 END
FROM (SELECT count(*) AS rows, {nulls} AS nulls FROM movies) t, (SELECT count(*) AS dr FROM (SELECT DISTINCT * FROM movies)) d
"""

QUALITY_REPORT_SQL = _quality_sql()

def rule_checks(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Business rules of the catalogue, one row per rule with severity and violating rows."""
    m = read_table(spark, data_dir, "movies")
    d = valid_date(F.col("release_date"))
    b, r = F.col("budget"), F.col("revenue")
    ratio = r / b
    as_of_d = F.lit(datetime.date.fromisoformat(as_of))
    rules = [
        ("missing_id", "warning", F.col("id").isNull()),
        ("missing_title", "warning", F.col("title").isNull()),
        ("missing_release_date", "warning", F.col("release_date").isNull()),
        ("missing_budget", "warning", b.isNull()),
        ("missing_revenue", "warning", r.isNull()),
        ("invalid_release_date", "error", F.col("release_date").isNotNull() & d.isNull()),
        ("extreme_roi", "warning", (b != 0) & ((F.when(b != 0, ratio) > 100) | (F.when(b != 0, ratio) < 0.01))),
        ("negative_money", "error", (b < 0) | (r < 0)),
        ("low_votes_high_score", "warning", (F.col("vote_count") < 10) & (F.col("vote_average") > 8)),
        ("abnormal_runtime", "warning", (F.col("runtime") < 30) | (F.col("runtime") > 300)),
        ("future_release", "warning", d > as_of_d),
        ("pre_1900_release", "warning", d < F.lit(datetime.date(1900, 1, 1))),
        ("low_budget", "warning", (b > 0) & (b < 1000)),
    ]
    return quality.rule_table(m, rules)

RULE_CHECKS_SQL = f"""
WITH m AS (SELECT *, {q.valid_date('release_date')} AS d FROM movies)
SELECT rule, severity, violations FROM (
  SELECT 'missing_id' AS rule, 'warning' AS severity, count(*) FILTER (WHERE id IS NULL) AS violations FROM m UNION ALL
  SELECT 'missing_title', 'warning', count(*) FILTER (WHERE title IS NULL) FROM m UNION ALL
  SELECT 'missing_release_date', 'warning', count(*) FILTER (WHERE release_date IS NULL) FROM m UNION ALL
  SELECT 'missing_budget', 'warning', count(*) FILTER (WHERE budget IS NULL) FROM m UNION ALL
  SELECT 'missing_revenue', 'warning', count(*) FILTER (WHERE revenue IS NULL) FROM m UNION ALL
  SELECT 'invalid_release_date', 'error', count(*) FILTER (WHERE release_date IS NOT NULL AND d IS NULL) FROM m UNION ALL
  SELECT 'extreme_roi', 'warning', count(*) FILTER (WHERE budget <> 0 AND (revenue / budget::DOUBLE > 100 OR revenue / budget::DOUBLE < 0.01)) FROM m UNION ALL
  SELECT 'negative_money', 'error', count(*) FILTER (WHERE budget < 0 OR revenue < 0) FROM m UNION ALL
  SELECT 'low_votes_high_score', 'warning', count(*) FILTER (WHERE vote_count < 10 AND vote_average > 8) FROM m UNION ALL
  SELECT 'abnormal_runtime', 'warning', count(*) FILTER (WHERE runtime < 30 OR runtime > 300) FROM m UNION ALL
  SELECT 'future_release', 'warning', count(*) FILTER (WHERE d > DATE '2027-01-01') FROM m UNION ALL
  SELECT 'pre_1900_release', 'warning', count(*) FILTER (WHERE d < DATE '1900-01-01') FROM m UNION ALL
  SELECT 'low_budget', 'warning', count(*) FILTER (WHERE budget > 0 AND budget < 1000) FROM m)
"""

def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per column, ranking the five columns with most nulls."""
    counts = quality.null_counts(read_table(spark, data_dir, "movies"))
    rank = F.row_number().over(Window.partitionBy(F.col("missing") > 0).orderBy(F.desc("missing"), F.asc("column")))
    return counts.select(
        "column", F.col("missing").alias("missing_values"),
        F.when(F.col("rows") > 0, 100.0 * F.col("missing") / F.col("rows")).otherwise(0.0).alias("percentage"),
        F.when((F.col("missing") > 0) & (rank <= 5), rank).cast("int").alias("top5_rank"),
    )

MISSING_REPORT_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL) AS missing_values,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) ELSE 0.0 END AS percentage FROM movies"""
    for c in MOVIE_COLUMNS) + """)
SELECT "column", missing_values, percentage,
  CAST(CASE WHEN missing_values > 0 AND row_number() OVER (PARTITION BY missing_values > 0 ORDER BY missing_values DESC, "column") <= 5
       THEN row_number() OVER (PARTITION BY missing_values > 0 ORDER BY missing_values DESC, "column") END AS INTEGER) AS top5_rank
FROM c"""

def distinct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per column, constant columns, and unique vs repeated film ids."""
    m = read_table(spark, data_dir, "movies")
    cols = m.columns
    one = quality.distinct_counts(m)
    ids = m.filter(F.col("id").isNotNull()).groupBy("id").count().agg(
        F.count_if(F.col("count") == 1).alias("unique_ids"), F.count_if(F.col("count") > 1).alias("repeated_ids"))
    both = with_single_row(one, ids)
    rows = [F.struct(
        F.lit(c).alias("column"), F.col(c).alias("distinct_values"), (F.col(c) == 1).alias("is_constant"),
        (F.col("unique_ids") if c == "id" else F.lit(None).cast("long")).alias("unique_ids"),
        (F.col("repeated_ids") if c == "id" else F.lit(None).cast("long")).alias("repeated_ids"),
    ) for c in cols]
    return both.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

DISTINCT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(DISTINCT "{c}") AS distinct_values, count(DISTINCT "{c}") = 1 AS is_constant,
  {"(SELECT count(*) FROM (SELECT id FROM movies WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1))" if c == "id" else "NULL::BIGINT"} AS unique_ids,
  {"(SELECT count(*) FROM (SELECT id FROM movies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))" if c == "id" else "NULL::BIGINT"} AS repeated_ids
FROM movies""" for c in MOVIE_COLUMNS)

def duplicate_report(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Rows, distinct rows and fully repeated rows of each raw table."""
    out = None
    for t in tables or RAW_TABLES:
        rows = spread(quality.compact_rows(read_table(spark, data_dir, t)))
        grouped = rows.groupBy(*rows.columns).count()
        one = grouped.agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(t).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "distinct_rows")
        out = one if out is None else out.unionByName(one)
    return out.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows""" for t in RAW_TABLES)

def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 0.7,
                        output_path: str | None = None, always_keep: tuple[str, ...] = ("budget", "revenue")) -> DataFrame:
    """Filled share per column and the keep decision; writes the table with only the kept columns."""
    m = read_table(spark, data_dir, "movies")
    counts = quality.null_counts(m)
    report = counts.select(
        "column",
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("missing")) / F.col("rows")).otherwise(1.0).alias("filled_share"),
    ).withColumn("kept", (F.col("filled_share") >= threshold) | F.col("column").isin(list(always_keep)))
    report = report.cache()
    kept = {r["column"] for r in report.filter("kept").select("column").collect()}
    write_table(m.select(*[c for c in m.columns if c in kept]), output_path or fresh_path(spark, "stages/catalogue_dense"))
    return report

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CASE WHEN count(*) > 0 THEN count("{c}") / count(*)::DOUBLE ELSE 1.0 END AS filled_share,
  (CASE WHEN count(*) > 0 THEN count("{c}") / count(*)::DOUBLE ELSE 1.0 END >= 0.7 OR '{c}' IN ('budget', 'revenue')) AS kept
FROM movies""" for c in MOVIE_COLUMNS)

def clean_rows(typed: DataFrame) -> DataFrame:
    """Validation then cleaning rules, in order, over a catalogue with a typed release date."""
    b, r = F.col("budget"), F.col("revenue")
    keep = (
        (F.col("id").isNotNull() & (F.col("id") > 0))
        & F.col("title").isNotNull()
        & F.col("release_date").isNotNull()
        & ~F.coalesce((b < 100) & (r < 100), F.lit(False))
        & F.coalesce(F.col("vote_average").between(0, 10), F.lit(False))
        & F.coalesce((F.col("runtime") > 0) & (F.col("runtime") < 500), F.lit(False))
        & F.coalesce((r > 0) | (b > 0), F.lit(False))
        & F.coalesce((b >= 100) & (r >= 100), F.lit(False))
    )
    return films.distinct_films(typed.filter(keep))

def clean_catalogue(spark: SparkSession, data_dir: str, output_path: str | None = None,
                    report_path: str | None = None) -> DataFrame:
    """Report quality of the typed catalogue, then remove repeated and implausible rows; writes both."""
    typed = typed_catalogue(read_table(spark, data_dir, "movies"))
    write_table(quality.quality_report(typed), report_path or fresh_path(spark, "reports/catalogue_quality"))
    out = output_path or fresh_path(spark, "stages/catalogue_clean")
    write_table(clean_rows(typed), out)
    return spark.read.parquet(out)

CLEAN_CATALOGUE_SQL = f"""
SELECT {', '.join(c if c != 'release_date' else 'd AS release_date' for c in MOVIE_COLUMNS)}
FROM (SELECT DISTINCT *, {q.valid_date('release_date')} AS d FROM movies)
WHERE id IS NOT NULL AND id > 0 AND title IS NOT NULL AND d IS NOT NULL
  AND NOT coalesce(budget < 100 AND revenue < 100, false) AND coalesce(vote_average BETWEEN 0 AND 10, false)
  AND coalesce(runtime > 0 AND runtime < 500, false) AND coalesce(revenue > 0 OR budget > 0, false)
  AND coalesce(budget >= 100 AND revenue >= 100, false)
"""

def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: runs, successes, time totals/means/medians, time share, overall success rate, top-3 cost."""
    runs = read_table(spark, data_dir, "step_runs").dropDuplicates(["entry_id"])
    per = runs.groupBy("step").agg(
        F.count("*").alias("runs"), F.count_if(F.col("success")).alias("successes"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("total_seconds"), F.avg("seconds").alias("mean_seconds"),
    )
    medians = exact_quantiles(runs, [0.5], ["step"], "seconds").select(F.col("step").alias("__step"), F.col("q")[0].alias("median_seconds"))
    per = per.join(medians, F.col("step").eqNullSafe(F.col("__step")), "left")
    everything = Window.partitionBy()
    all_total = F.sum("total_seconds").over(everything)
    cost = F.row_number().over(Window.orderBy(F.desc("total_seconds"), F.asc("step")))
    return per.select(
        "step", "runs", "successes", "total_seconds", "mean_seconds", "median_seconds",
        F.when(all_total > 0, F.col("total_seconds") / all_total).otherwise(0.0).alias("share"),
        (100.0 * F.sum("successes").over(everything) / F.sum("runs").over(everything)).alias("success_pct"),
        F.when(cost <= 3, cost).cast("int").alias("cost_rank"),
    )

RUN_LOG_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM step_runs),
p AS (SELECT step, count(*) AS runs, count(*) FILTER (WHERE success) AS successes, coalesce(sum(seconds), 0.0) AS total_seconds,
        avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds FROM r GROUP BY step)
SELECT step, runs, successes, total_seconds, mean_seconds, median_seconds,
  CASE WHEN sum(total_seconds) OVER () > 0 THEN total_seconds / sum(total_seconds) OVER () ELSE 0.0 END AS share,
  100.0 * sum(successes) OVER () / sum(runs) OVER () AS success_pct,
  CAST(CASE WHEN row_number() OVER (ORDER BY total_seconds DESC, step) <= 3 THEN row_number() OVER (ORDER BY total_seconds DESC, step) END AS INTEGER) AS cost_rank
FROM p
"""

def source_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct films each side source matches under the rule its merge uses."""
    m = read_table(spark, data_dir, "movies").select("id", "title", "release_date")
    ids = m.select("id").distinct()
    credits = read_table(spark, data_dir, "credits").select("id").distinct()
    ml = read_table(spark, data_dir, "ml_movies").select(titles.title_key(F.col("title")).alias("k")).filter(
        F.col("k").isNotNull()).distinct()
    omdb = read_table(spark, data_dir, "omdb").select(F.col("title").alias("t")).filter(F.col("t").isNotNull()).distinct()
    box = read_table(spark, data_dir, "box_office").select(
        titles.simplified_title(F.col("title")).alias("sk"), F.col("year").alias("y")).filter(F.col("sk") != "").distinct()
    mk = m.select("id", titles.title_key(F.col("title")).alias("k"), F.col("title").alias("t"),
                  titles.simplified_title(F.col("title")).alias("sk"), F.year(valid_date(F.col("release_date"))).alias("y"))
    matched = {
        "credits": ids.join(credits, "id", "left_semi"),
        "ml_movies": mk.join(ml, "k", "left_semi").select("id"),
        "omdb": mk.join(omdb, "t", "left_semi").select("id"),
        "box_office": mk.filter((F.col("sk") != "") & F.col("y").isNotNull())
        .join(box, ["sk", "y"], "left_semi").select("id"),
    }
    n = ids.agg(F.count(F.lit(1)).alias("films"))
    out = None
    for name, df in matched.items():
        one = df.distinct().agg(F.count(F.lit(1)).alias("matched")).withColumn("source", F.lit(name))
        out = one if out is None else out.unionByName(one)
    return with_single_row(out, n).select(
        "source", "matched", "films", F.when(F.col("films") > 0, F.col("matched") / F.col("films")).otherwise(0.0).alias("share"))

SOURCE_COVERAGE_REPORT_SQL = f"""
WITH m AS (SELECT id, title, {q.title_key('title')} AS k, {q.simplified_title('title')} AS sk, {q.year('release_date')} AS y FROM movies),
n AS (SELECT count(DISTINCT id) AS films FROM movies),
s AS (
  SELECT 'credits' AS source, count(DISTINCT id) AS matched FROM m WHERE id IN (SELECT id FROM credits)
  UNION ALL SELECT 'ml_movies', count(DISTINCT id) FROM m WHERE k IN (SELECT {q.title_key('title')} FROM ml_movies WHERE title IS NOT NULL)
  UNION ALL SELECT 'omdb', count(DISTINCT id) FROM m WHERE title IN (SELECT title FROM omdb WHERE title IS NOT NULL)
  UNION ALL SELECT 'box_office', count(DISTINCT id) FROM m WHERE sk <> '' AND y IS NOT NULL AND EXISTS (
     SELECT 1 FROM box_office b WHERE {q.simplified_title('b.title')} = m.sk AND b.year = m.y))
SELECT source, matched, films, CASE WHEN films > 0 THEN matched / films::DOUBLE ELSE 0.0 END AS share FROM s, n
"""

