"""Full feature engineering for revenue models, as one chain of DataFrame steps.

encode -> director -> actor -> text -> keywords -> interactions -> seasons ->
scale -> select. The result holds ``id``, the raw ``revenue`` target and the
chosen standardised features.

Scale notes: per-director and per-actor means are grouped aggregates with
map-side partial aggregation, so a director or actor that appears on a third of
all films is combined inside each task before the shuffle; the join back to
films uses Spark's adaptive skew-join splitting. The candidate columns are
written once as a stage table; scaling and selection are then one aggregate
pass each over that table (a few numbers per candidate reach the driver), and
the joins never run more than once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import lists
from cinelytics.jobs.catalogue import IMPORTANT_KEYWORDS, MAJOR_STUDIOS
from cinelytics.operators import features, films
from cinelytics.operators.stats import first_row
from cinelytics.sources import StageStore

TARGET = "revenue"
# Columns derived from the target; they never enter the candidate set.
LEAKAGE = {"revenue", "profit", "return_on_investment", "revenue_per_dollar", "estimated_tickets"}
INTERACTION_GENRES = ["Action", "Adventure", "Fantasy"]


def base_films(movies: DataFrame, credits: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Distinct films with credits, parsed lists and calendar parts."""
    df = films.with_credits(movies, credits, "left")
    df = features.list_columns(df)
    df = df.withColumn("director", lists.director_or_unknown(F.col("crew")))
    df = df.withColumn("top_cast", F.coalesce(lists.top_actors(F.col("cast"), 3), F.array().cast("array<string>")))
    return features.date_features(df, as_of_year, "release_date")


def encode(df: DataFrame, top_directors: int = 100) -> DataFrame:
    """Sorted-position codes for main genre, country, language and top directors ('Other' for the rest)."""
    out = df.withColumn("director_group", F.col("director"))
    out = features.keep_top_values(out, "director_group", top_directors, "Other")
    out = features.sorted_codes(out, {"main_genre": "genre_code", "main_country": "country_code",
                                      "main_language": "language_code", "director_group": "director_code"})
    out = out.withColumn("has_major_studio", features.has_any(F.col("companies_list"), MAJOR_STUDIOS))
    return out.select("*", *features.multi_hot(F.col("genres_list"), INTERACTION_GENRES, "genre_"))


def director_features(df: DataFrame) -> DataFrame:
    """Films per director and the director's mean revenue, budget and rating."""
    d = df.groupBy("director").agg(
        F.count(F.lit(1)).alias("director_film_count"),
        F.avg("revenue").alias("director_avg_revenue"),
        F.avg("budget").alias("director_avg_budget"),
        F.avg("vote_average").alias("director_avg_rating"),
    )
    return df.join(d, "director", "left")


def actor_features(df: DataFrame) -> DataFrame:
    """Mean over a film's top three actors of each actor's mean film revenue, and the actor count."""
    pairs = df.select("id", "revenue", F.explode(F.array_distinct("top_cast")).alias("actor"))
    per_actor = pairs.groupBy("actor").agg(F.avg("revenue").alias("actor_mean"))
    per_film = pairs.join(per_actor, "actor").groupBy("id").agg(F.avg("actor_mean").alias("actor_revenue"))
    return df.join(per_film, "id", "left").withColumn(
        "actor_revenue", F.coalesce(F.col("actor_revenue"), F.lit(0.0))).withColumn("top_actor_count", F.size("top_cast"))


def text_features(df: DataFrame) -> DataFrame:
    """Lengths and word counts of title, overview and tagline (0 for missing text)."""
    cols = {}
    for c in ("title", "overview", "tagline"):
        t = F.col(c)
        cols[f"{c}_length"] = F.coalesce(F.length(t), F.lit(0))
        cols[f"{c}_words"] = F.coalesce(F.size(F.filter(F.split(t, r"\s+"), lambda w: w != "")), F.lit(0))
    cols["has_tagline"] = F.col("tagline").isNotNull().cast("int")
    return df.withColumns(cols)


def keyword_features(df: DataFrame) -> DataFrame:
    lowered = F.transform(F.col("keywords_list"), lambda x: F.lower(x))
    return df.select("*", *[F.array_contains(lowered, k).cast("int").alias("has_keyword_" + k.replace(" ", "_"))
                            for k in IMPORTANT_KEYWORDS])


def interactions(df: DataFrame) -> DataFrame:
    cols = {f"budget_genre_{g.lower()}": F.col("budget") * F.col(features.flag_name("genre_", g))
            for g in INTERACTION_GENRES}
    cols.update({
        "budget_major_studio": F.col("budget") * F.col("has_major_studio"),
        "director_revenue_budget": F.col("director_avg_revenue") * F.col("budget"),
        "rating_vote_interaction": F.col("vote_average") * F.col("vote_count"),
        "year_genre_difference": (F.col("year") - 2000) * F.col("genre_code"),
    })
    return df.withColumns(cols)


def numeric_candidates(df: DataFrame, exclude: set[str]) -> list[str]:
    keep = ("int", "bigint", "double", "float", "smallint", "tinyint")
    return [c for c, t in df.dtypes if t in keep and c not in exclude and c != "id"]


def scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean-fill then z-score each column (0 when it is constant).

    The spread is that of the filled column: filling with the mean adds no
    squared deviation, so its population variance is the raw variance times the
    non-null share. One aggregate pass gives every statistic.
    """
    s = first_row(df.agg(F.count(F.lit(1)).alias("__n"),
                         *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                         *[F.var_pop(F.col(c).cast("double")).alias(f"v_{c}") for c in columns],
                         *[F.count(F.col(c)).alias(f"c_{c}") for c in columns]))
    n = s.get("__n") or 0
    cols = []
    for c in columns:
        mean, var = s.get(f"m_{c}"), s.get(f"v_{c}")
        sd = math.sqrt(var * s[f"c_{c}"] / n) if var else 0.0
        x = F.coalesce(F.col(c).cast("double"), F.lit(mean if mean is not None else 0.0))
        cols.append((F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)).alias(c))
    rest = [c for c in df.columns if c not in set(columns)]
    return df.select(*rest, *cols)


def select_by_f_score(df: DataFrame, columns: list[str], k: int) -> list[tuple[str, float]]:
    """The ``k`` columns with the largest univariate regression F statistic against the target."""
    y = F.col(TARGET).cast("double")
    r = first_row(df.filter(y.isNotNull()).agg(F.count(F.lit(1)).alias("__n"), *[F.corr(F.col(c), y).alias(c) for c in columns]))
    n = r.get("__n") or 0
    scored = []
    for c in columns:
        v = r.get(c)
        if v is None or math.isnan(v):
            score = 0.0
        elif abs(v) >= 1.0:
            score = float("inf")
        else:
            score = v * v / (1 - v * v) * (n - 2)
        scored.append((c, score))
    scored.sort(key=lambda t: (-t[1], t[0]))
    return scored[:k]


def engineer_features(movies: DataFrame, credits: DataFrame, store: StageStore, k: int = 25,
                      as_of_year: int = 2026) -> DataFrame:
    """Build every candidate once into a stage table; scaling and selection then read that table."""

    def candidates_table() -> DataFrame:
        df = base_films(movies, credits, as_of_year)
        df = encode(df)
        df = director_features(df)
        df = actor_features(df)
        df = text_features(df)
        df = keyword_features(df)
        df = interactions(df)
        return df.select("id", TARGET, *numeric_candidates(df, LEAKAGE))

    table = store.run("candidates", candidates_table)
    candidates = numeric_candidates(table, LEAKAGE)
    scaled = scale(table, candidates)
    chosen = [c for c, _ in select_by_f_score(scaled, candidates, k)]
    return scaled.select("id", F.col(TARGET).cast("double").alias(TARGET), *chosen)
