"""Exploratory aggregates over distinct films: grouped statistics, distributions and correlations."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions import lists, money
from cinelytics.functions.dates import valid_date
from cinelytics.jobs import sqlparts as q
from cinelytics.jobs.catalogue import MAJOR_STUDIOS
from cinelytics.operators import features, films, quantiles, ranking, stats
from cinelytics.sources import read_table

NUMERIC_COLUMNS = ["id", "budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]
CORRELATION_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return films.distinct_films(read_table(spark, data_dir, "movies"))


def _films_credits(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    return films.with_credits(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"), how)


# ---------------------------------------------------------------- grouped statistics


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main genre: films, mean revenue, mean ROI and mean rating, by mean revenue."""
    f = _films(spark, data_dir).select(
        films.main_genre(F.col("genres")).alias("main_genre"), "revenue", "vote_average",
        money.roi(F.col("revenue"), F.col("budget")).alias("roi"),
    )
    return (
        f.groupBy("main_genre")
        .agg(F.count("*").alias("films"), F.avg("revenue").alias("mean_revenue"), F.avg("roi").alias("mean_roi"),
             F.avg("vote_average").alias("mean_rating"))
        .orderBy(F.desc("mean_revenue"), F.asc("main_genre"))
    )


GENRE_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM movies)
SELECT {q.first_or_unknown(q.list_names('genres'))} AS main_genre, count(*) AS films, avg(revenue) AS mean_revenue,
  avg({q.roi()}) AS mean_roi, avg(vote_average) AS mean_rating
FROM f GROUP BY 1 ORDER BY mean_revenue DESC, main_genre
"""


def year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: films, mean/total revenue, mean/total budget, mean ROI."""
    f = _films(spark, data_dir).select(
        F.year(valid_date(F.col("release_date"))).alias("year"), "revenue", "budget",
        money.roi(F.col("revenue"), F.col("budget")).alias("roi"),
    ).filter(F.col("year").isNotNull())
    return (
        f.groupBy("year")
        .agg(F.count("*").alias("films"), F.avg("revenue").alias("mean_revenue"),
             F.sum("revenue").alias("total_revenue"), F.avg("budget").alias("mean_budget"),
             F.sum("budget").alias("total_budget"), F.avg("roi").alias("mean_roi"))
        .orderBy("year")
    )


YEAR_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM movies)
SELECT {q.year('release_date')} AS year, count(*) AS films, avg(revenue) AS mean_revenue,
  CAST(sum(revenue) AS BIGINT) AS total_revenue, avg(budget) AS mean_budget, CAST(sum(budget) AS BIGINT) AS total_budget,
  avg({q.roi()}) AS mean_roi
FROM f WHERE {q.year('release_date')} IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def top_values(spark: SparkSession, data_dir: str, column: str = "original_language", n: int = 10) -> DataFrame:
    """The n most frequent non-null values of a column (as text) with counts; ties by value."""
    m = read_table(spark, data_dir, "movies").select(F.col(column).cast("string").alias("value")).filter(
        F.col("value").isNotNull())
    top = features.top_values(m, "value", n)
    return top.select((F.col("position") + 1).cast("int").alias("rank"), "value", "count")


TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, original_language) AS INTEGER) AS rank,
  original_language AS value, count(*) AS count
FROM movies WHERE original_language IS NOT NULL GROUP BY original_language
ORDER BY count(*) DESC, original_language LIMIT 10
"""


def dominant_genre_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue by dominant genre flag: the alphabetically first genre a film has.

    With one 0/1 flag per genre in ascending name order, the first flag holding
    the row maximum is the smallest genre name in the film's list; a film with
    no genre falls to the first flag overall (the smallest name in the input).
    """
    f = _films(spark, data_dir).select("revenue", lists.list_names(F.col("genres")).alias("g"))
    first_overall = stats.first_row(f.select(F.explode("g").alias("name")).agg(F.min("name").alias("m"))).get("m")
    dominant = F.coalesce(F.array_min("g"), F.lit(first_overall).cast("string"))
    return f.groupBy(dominant.alias("genre")).agg(F.count("*").alias("films"), F.avg("revenue").alias("mean_revenue"))


DOMINANT_GENRE_REVENUE_SQL = f"""
WITH f AS (SELECT revenue, {q.list_names('genres')} AS g FROM (SELECT DISTINCT * FROM movies)),
m AS (SELECT min(x) AS first_name FROM (SELECT unnest(g) AS x FROM f))
SELECT coalesce(list_min(g), (SELECT first_name FROM m)) AS genre, count(*) AS films, avg(revenue) AS mean_revenue
FROM f GROUP BY 1
"""


def genre_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per genre name over all genres of each film (a name counts once per film)."""
    f = _films(spark, data_dir).select(F.explode(F.array_distinct(lists.list_names(F.col("genres")))).alias("genre"))
    return f.groupBy("genre").agg(F.count("*").alias("films")).orderBy(F.desc("films"), F.asc("genre"))


GENRE_FLAG_TOTALS_SQL = f"""
SELECT genre, count(*) AS films FROM (
  SELECT unnest(list_distinct({q.list_names('genres')})) AS genre FROM (SELECT DISTINCT * FROM movies))
GROUP BY genre ORDER BY films DESC, genre
"""


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films and mean revenue per (release year, main genre) with the genre's share of the year."""
    f = _films(spark, data_dir).select(
        F.year(valid_date(F.col("release_date"))).alias("year"), films.main_genre(F.col("genres")).alias("main_genre"),
        "revenue",
    ).filter(F.col("year").isNotNull())
    g = f.groupBy("year", "main_genre").agg(F.count("*").alias("films"), F.avg("revenue").alias("mean_revenue"))
    return g.withColumn("share", F.col("films") / F.sum("films").over(Window.partitionBy("year")))


GENRE_YEAR_TRENDS_SQL = f"""
WITH f AS (SELECT {q.year('release_date')} AS year, {q.first_or_unknown(q.list_names('genres'))} AS main_genre, revenue
           FROM (SELECT DISTINCT * FROM movies)),
g AS (SELECT year, main_genre, count(*) AS films, avg(revenue) AS mean_revenue FROM f WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT year, main_genre, films, mean_revenue, films / sum(films) OVER (PARTITION BY year) AS share FROM g
"""


def studio_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production companies ranked (dense) by total revenue of their films."""
    f = _films(spark, data_dir).select(
        "revenue", F.explode(F.array_distinct(lists.list_names(F.col("production_companies")))).alias("company"))
    g = f.groupBy("company").agg(F.count("*").alias("films"), F.sum("revenue").alias("total_revenue"),
                                 F.avg("revenue").alias("mean_revenue"))
    return ranking.global_dense_rank(g, ["total_revenue"], [False], "rank").withColumn("rank", F.col("rank").cast("int"))


STUDIO_REVENUE_RANKING_SQL = f"""
WITH f AS (SELECT revenue, unnest(list_distinct({q.list_names('production_companies')})) AS company
           FROM (SELECT DISTINCT * FROM movies)),
g AS (SELECT company, count(*) AS films, CAST(sum(revenue) AS BIGINT) AS total_revenue, avg(revenue) AS mean_revenue
      FROM f GROUP BY company)
SELECT company, films, total_revenue, mean_revenue,
  CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS rank FROM g
"""


def top_n_films(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n highest-grossing distinct films (ties by id), ranked 1..n."""
    f = _films(spark, data_dir).select("id", "title", "revenue", "budget")
    top = f.orderBy(F.desc("revenue"), F.asc("id")).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("id"))).cast("int")) \
        .select("rank", "id", "title", "revenue", "budget")


TOP_N_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, id) AS INTEGER) AS rank, id, title, revenue, budget
FROM (SELECT DISTINCT * FROM movies) ORDER BY revenue DESC, id LIMIT 100
"""

# ---------------------------------------------------------------- director and actor features


def director_profile(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Director revenue statistics, career start and experience, joined back to every film.

    Statistics are one grouped aggregate (partially aggregated per task, so a
    very prolific director or the 'Unknown' group does not sit in one task's
    memory) joined back on director; exact medians come from the distributed
    quantile operator, which spreads a large group over range partitions.
    """
    f = _films_credits(spark, data_dir).select(
        "id", "revenue", "budget", "vote_average", lists.director_or_unknown(F.col("crew")).alias("director"),
        F.year(valid_date(F.col("release_date"))).alias("year"),
        money.roi(F.col("revenue"), F.col("budget")).alias("roi"),
    )
    rev = F.col("revenue").cast("double")
    medians = None
    if approx:
        extra = [F.percentile_approx(rev, 0.5, 100_000).alias("dir_median_revenue")]
    else:
        extra = []
        medians = quantiles.exact_quantiles(f.select("director", rev.alias("value")), [0.5], ["director"]).select(
            "director", F.col("q")[0].alias("dir_median_revenue"))
    per_dir = f.groupBy("director").agg(
        F.count("*").alias("dir_films"), F.avg("revenue").alias("dir_mean_revenue"),
        *extra, F.stddev_samp("revenue").alias("dir_std_revenue"),
        F.avg("roi").alias("dir_mean_roi"), F.avg("budget").alias("dir_mean_budget"),
        F.avg("vote_average").alias("dir_mean_rating"), F.min("year").alias("dir_first_year"),
    )
    if medians is not None:
        per_dir = per_dir.join(medians, "director", "left")
    return f.join(per_dir, "director").select(
        "id", "director", "dir_films", "dir_mean_revenue", "dir_median_revenue", "dir_std_revenue", "dir_mean_roi",
        "dir_mean_budget", "dir_mean_rating", "dir_first_year",
        (F.col("year") - F.col("dir_first_year")).cast("int").alias("experience"),
    )


DIRECTOR_PROFILE_SQL = f"""
WITH f0 AS (SELECT DISTINCT * FROM movies), c AS (SELECT DISTINCT * FROM credits),
f AS (SELECT f0.id, f0.revenue, f0.budget, f0.vote_average, {q.director_or_unknown('c.crew')} AS director,
        {q.year('f0.release_date')} AS year, {q.roi('f0.revenue', 'f0.budget')} AS roi
      FROM f0 LEFT JOIN c ON f0.id = c.id),
d AS (SELECT director, count(*) AS dir_films, avg(revenue) AS dir_mean_revenue,
        quantile_cont(revenue, 0.5) AS dir_median_revenue, stddev_samp(revenue) AS dir_std_revenue,
        avg(roi) AS dir_mean_roi, avg(budget) AS dir_mean_budget, avg(vote_average) AS dir_mean_rating,
        CAST(min(year) AS INTEGER) AS dir_first_year FROM f GROUP BY director)
SELECT f.id, f.director, dir_films, dir_mean_revenue, dir_median_revenue, dir_std_revenue, dir_mean_roi, dir_mean_budget,
  dir_mean_rating, dir_first_year, CAST(f.year - dir_first_year AS INTEGER) AS experience
FROM f JOIN d ON f.director = d.director
"""


def actor_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over a film's top three actors of each actor's mean film revenue, and their count."""
    f = _films_credits(spark, data_dir).select("id", "revenue", lists.top_actors(F.col("cast"), 3).alias("top"))
    per_actor = (
        f.select("id", "revenue", F.explode(F.array_distinct("top")).alias("actor"))
        .groupBy("actor").agg(F.avg("revenue").alias("actor_mean"))
    )
    per_film = (
        f.select("id", F.posexplode("top").alias("pos", "actor"))
        .join(per_actor, "actor")
        .groupBy("id").agg(F.avg("actor_mean").alias("actor_revenue"))
    )
    return f.join(per_film, "id", "left").select(
        "id", F.coalesce(F.col("actor_revenue"), F.lit(0.0)).alias("actor_revenue"),
        F.size("top").alias("top_actor_count"),
    )


ACTOR_MEAN_REVENUE_SQL = f"""
WITH f0 AS (SELECT DISTINCT * FROM movies), c AS (SELECT DISTINCT * FROM credits),
f AS (SELECT f0.id, f0.revenue, {q.object_names('c."cast"')}[1:3] AS top FROM f0 LEFT JOIN c ON f0.id = c.id),
a AS (SELECT actor, avg(revenue) AS actor_mean FROM (SELECT revenue, unnest(list_distinct(top)) AS actor FROM f) GROUP BY actor),
p AS (SELECT e.id, avg(a.actor_mean) AS actor_revenue FROM (SELECT id, unnest(top) AS actor FROM f) e
      JOIN a ON e.actor = a.actor GROUP BY e.id)
SELECT f.id, coalesce(p.actor_revenue, 0.0) AS actor_revenue, CAST(len(coalesce(f.top, [])) AS INTEGER) AS top_actor_count
FROM f LEFT JOIN p ON f.id = p.id
"""


def distinct_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct genre name and actor name with the number of films listing it."""
    g = read_table(spark, data_dir, "movies").select(
        "id", F.explode(lists.list_names(F.col("genres"))).alias("name")).withColumn("kind", F.lit("genre"))
    a = read_table(spark, data_dir, "credits").select(
        "id", F.explode(lists.cast_names(F.col("cast"))).alias("name")).withColumn("kind", F.lit("actor"))
    return g.unionByName(a).groupBy("kind", "name").agg(F.countDistinct("id").alias("films"))


DISTINCT_LIST_ELEMENTS_SQL = f"""
SELECT kind, name, count(DISTINCT id) AS films FROM (
  SELECT 'genre' AS kind, id, unnest({q.list_names('genres')}) AS name FROM movies
  UNION ALL
  SELECT 'actor' AS kind, id, unnest({q.object_names('"cast"')}) AS name FROM credits)
GROUP BY kind, name
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget x genre/studio flags, director revenue x budget, rating x votes, year offset x genre code."""
    f = _films_credits(spark, data_dir).select(
        "id", "budget", "revenue", "vote_average", "vote_count",
        lists.list_names(F.col("genres")).alias("g"),
        lists.list_names(F.col("production_companies")).alias("companies"),
        lists.director_or_unknown(F.col("crew")).alias("director"),
        F.year(valid_date(F.col("release_date"))).alias("year"),
    ).withColumn("main_genre", lists.first_or_unknown(F.col("g")))
    dir_avg = f.groupBy("director").agg(F.avg("revenue").alias("director_avg_revenue"))
    f = features.sorted_codes(f.join(dir_avg, "director"), {"main_genre": "genre_code"})
    studio = features.has_any(F.col("companies"), MAJOR_STUDIOS)
    return f.select(
        "id",
        *[(F.col("budget") * F.array_contains("g", g).cast("long")).alias(f"budget_genre_{g.lower()}")
          for g in ("Action", "Adventure", "Fantasy")],
        (F.col("budget") * studio.cast("long")).alias("budget_major_studio"),
        (F.col("director_avg_revenue") * F.col("budget")).alias("director_revenue_budget"),
        (F.col("vote_average") * F.col("vote_count")).alias("rating_vote_interaction"),
        ((F.col("year") - 2000) * F.col("genre_code")).cast("int").alias("year_genre_difference"),
    )


INTERACTION_FEATURES_SQL = f"""
WITH f0 AS (SELECT DISTINCT * FROM movies), c AS (SELECT DISTINCT * FROM credits),
f AS (SELECT f0.id, f0.budget, f0.revenue, f0.vote_average, f0.vote_count, {q.list_names('f0.genres')} AS g,
        {q.list_names('f0.production_companies')} AS companies, {q.director_or_unknown('c.crew')} AS director,
        {q.year('f0.release_date')} AS year FROM f0 LEFT JOIN c ON f0.id = c.id),
f2 AS (SELECT *, {q.first_or_unknown('g')} AS main_genre, avg(revenue) OVER (PARTITION BY director) AS director_avg_revenue FROM f),
codes AS (SELECT main_genre, CAST(row_number() OVER (ORDER BY main_genre) - 1 AS INTEGER) AS genre_code
          FROM (SELECT DISTINCT main_genre FROM f2))
SELECT id, budget * CAST(list_contains(g, 'Action') AS BIGINT) AS budget_genre_action,
  budget * CAST(list_contains(g, 'Adventure') AS BIGINT) AS budget_genre_adventure,
  budget * CAST(list_contains(g, 'Fantasy') AS BIGINT) AS budget_genre_fantasy,
  budget * CAST(len(list_intersect(companies, ['Warner Bros. Pictures', 'Universal Pictures', 'Paramount Pictures',
    '20th Century Fox', 'Walt Disney Pictures', 'Sony Pictures', 'Columbia Pictures', 'Lionsgate', 'DreamWorks SKG'])) > 0 AS BIGINT)
    AS budget_major_studio,
  director_avg_revenue * budget AS director_revenue_budget, vote_average * vote_count AS rating_vote_interaction,
  CAST((year - 2000) * genre_code AS INTEGER) AS year_genre_difference
FROM f2 JOIN codes USING (main_genre)
"""

# ---------------------------------------------------------------- distributions


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric catalogue column."""
    return stats.describe(read_table(spark, data_dir, "movies"), NUMERIC_COLUMNS)


def _union_per_column(columns: list[str], select_sql: str) -> str:
    return "\nUNION ALL\n".join(select_sql.format(c=c) for c in columns)


DESCRIBE_COLUMNS_SQL = _union_per_column(NUMERIC_COLUMNS, """
SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
  min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
  quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max FROM movies""")


def range_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, max, mean, median and sample std of each numeric catalogue column."""
    return stats.range_checks(read_table(spark, data_dir, "movies"), NUMERIC_COLUMNS)


RANGE_CHECK_REPORT_SQL = _union_per_column(NUMERIC_COLUMNS, """
SELECT '{c}' AS "column", min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max, avg({c}::DOUBLE) AS mean,
  quantile_cont({c}::DOUBLE, 0.5) AS median, stddev_samp({c}::DOUBLE) AS std FROM movies""")


DEFAULT_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def column_quantiles(spark: SparkSession, data_dir: str, table: str = "ratings", column: str = "rating",
                     probabilities: list[float] | None = None) -> DataFrame:
    """Exact linear-interpolation quantiles of one column at the given probabilities."""
    probs = probabilities or DEFAULT_PROBABILITIES
    values = read_table(spark, data_dir, table).select(F.lit(1).alias("k"), F.col(column).cast("double").alias("value"))
    anchor = spark.createDataFrame([(1,)], "k int")
    one = anchor.join(quantiles.exact_quantiles(values, probs, ["k"]), "k", "left").select(F.col("q").alias("qs"))
    return one.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                             F.coalesce(F.col("qs"), F.array(*[F.lit(None).cast("double")] * len(probs)))
                                             .alias("quantile"))).alias("z")).select("z.p", "z.quantile")


COLUMN_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT {p}::DOUBLE AS p, quantile_cont(rating::DOUBLE, {p}) AS quantile FROM ratings" for p in DEFAULT_PROBABILITIES)


def correlation_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.15, target: str = "revenue") -> DataFrame:
    """Pairwise Pearson correlations (pairwise-complete), a display mask and the top correlations with revenue."""
    cols = CORRELATION_COLUMNS
    f = _films(spark, data_dir)
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"sd__{a}"))
        for b in cols[i + 1:]:
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r__{a}__{b}"))
    one = f.agg(*aggs)
    pairs = []
    for a in cols:
        for b in cols:
            if a == b:
                r = F.when(F.col(f"sd__{a}") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                r = F.col(f"r__{x}__{y}")
                r = F.when(~F.isnan(r), r)
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    long = one.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    shown = (F.col("a") == F.col("b")) | F.coalesce(F.abs("r") >= threshold, F.lit(False))
    is_target = (F.col("b") == target) & (F.col("a") != target)
    rank = F.row_number().over(Window.partitionBy(is_target).orderBy(F.desc_nulls_last("r"), F.asc("a")))
    return long.select(
        "a", "b", "r", shown.alias("shown"),
        F.when(is_target & (rank <= 5), rank).cast("int").alias("target_rank"),
    )


def _corr_sql() -> str:
    cols = CORRELATION_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            r = (f"CASE WHEN stddev_samp({a}::DOUBLE) > 0 THEN 1.0 END" if a == b
                 else f"CASE WHEN isnan(corr({a}::DOUBLE, {b}::DOUBLE)) THEN NULL ELSE corr({a}::DOUBLE, {b}::DOUBLE) END")
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r FROM f")
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH f AS (SELECT DISTINCT * FROM movies), m AS ({body})
SELECT a, b, r, (a = b OR coalesce(abs(r) >= 0.15, false)) AS shown,
  CASE WHEN b = 'revenue' AND a <> 'revenue' THEN
    CAST(CASE WHEN row_number() OVER (PARTITION BY (b = 'revenue' AND a <> 'revenue') ORDER BY r DESC NULLS LAST, a) <= 5
         THEN row_number() OVER (PARTITION BY (b = 'revenue' AND a <> 'revenue') ORDER BY r DESC NULLS LAST, a) END AS INTEGER)
  END AS target_rank
FROM m
"""


CORRELATION_MATRIX_SQL = _corr_sql()


def value_histogram(spark: SparkSession, data_dir: str, column: str = "revenue", bins: int = 50,
                    scale: str = "linear") -> DataFrame:
    """Equal-width histogram of one column of distinct films, on a linear or log10 scale."""
    f = _films(spark, data_dir)
    x = F.col(column).cast("double")
    if scale == "log":
        v = f.filter(x > 0).select(F.log10(x).alias("v"))
    else:
        v = f.filter(x.isNotNull()).select(x.alias("v"))
    bounds = stats.first_row(v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    lo, hi = bounds.get("lo"), bounds.get("hi")
    spark_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spark_bins.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                                 F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = v.groupBy(b.alias("bin")).count()
    return spark_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT revenue::DOUBLE AS v FROM (SELECT DISTINCT * FROM movies) WHERE revenue IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v),
c AS (SELECT CASE WHEN s.w > 0 THEN least(CAST(floor((v.v - s.lo) / s.w) AS INTEGER), 49) ELSE 0 END AS bin, count(*) AS n
      FROM v, s GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, s.lo + r.bin * s.w AS lower, s.lo + r.bin * s.w + s.w AS upper, coalesce(c.n, 0) AS count
FROM range(50) r(bin) CROSS JOIN s LEFT JOIN c ON c.bin = r.bin
"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot summary of revenue by release month: quartiles, 1.5 IQR whiskers, outlier count."""
    f = _films(spark, data_dir).select(F.month(valid_date(F.col("release_date"))).alias("month"),
                                       F.col("revenue").cast("double").alias("v")).filter(F.col("month").isNotNull())
    q3 = f.groupBy("month").agg(F.count("*").alias("films")).join(
        quantiles.exact_quantiles(f.withColumnRenamed("v", "value"), [0.25, 0.5, 0.75], ["month"]), "month", "left")
    q3 = q3.select("month", "films", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q3 = q3.withColumn("lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = f.join(F.broadcast(q3.select("month", "lo", "hi")), "month")
    whiskers = j.groupBy("month").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("outliers"),
    )
    return q3.join(whiskers, "month").select("month", "films", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                             "outliers")


BOX_SUMMARY_SQL = f"""
WITH f AS (SELECT CAST(month({q.valid_date('release_date')}) AS INTEGER) AS month, revenue::DOUBLE AS v
           FROM (SELECT DISTINCT * FROM movies) WHERE {q.valid_date('release_date')} IS NOT NULL),
s AS (SELECT month, count(*) AS films, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM f GROUP BY month)
SELECT s.month, s.films, s.q1, s.median, s.q3,
  min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
  max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM f JOIN s ON f.month = s.month GROUP BY s.month, s.films, s.q1, s.median, s.q3
"""

