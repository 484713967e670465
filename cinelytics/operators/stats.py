"""Column statistics in one pass, returned in long (one row per column) form.

All per-column statistics of a report are computed by a single aggregate, so
a report costs one scan whatever the number of columns. Exact quantiles use
Spark's ``percentile``, whose partial aggregation keeps a value->count map per
task; ``approx=True`` switches to ``percentile_approx`` for columns with very
many distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.quantiles import column_quantiles, exact_quantiles, stacked


def quantile_expr(c: Column, probs: list[float], approx: bool = False, accuracy: int = 100_000) -> Column:
    if approx:
        return F.percentile_approx(c, [float(p) for p in probs], accuracy)
    return F.percentile(c, F.array(*[F.lit(float(p)) for p in probs]))


def long_form(one_row: DataFrame, columns: list[str], metrics: list[str], label: str = "column") -> DataFrame:
    """Turn a one-row frame with ``<column>__<metric>`` fields into one row per column."""
    rows = [
        F.struct(F.lit(c).alias(label), *[F.col(f"{c}__{m}").alias(m) for m in metrics]) for c in columns
    ]
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _with_exact_quantiles(base: DataFrame, df: DataFrame, columns: list[str], names: list[str],
                          probs: list[float]) -> DataFrame:
    """Join exact distributed quantiles of each column onto a per-column frame keyed by ``column``."""
    q = exact_quantiles(stacked(df, columns), probs, ["column"])
    return base.join(q, "column", "left").select(
        *base.columns, *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def describe(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75, max per column (values as doubles).

    Exact quartiles come from the distributed quantile operator; ``approx=True``
    uses ``percentile_approx`` inside the single aggregate instead.
    """
    names = ["q25", "q50", "q75"]
    order = ["column", "count", "mean", "std", "min", *names, "max"]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
        if approx:
            aggs.append(quantile_expr(x, [0.25, 0.5, 0.75], True).alias(f"{c}__q"))
    one = df.agg(*aggs)
    if approx:
        one = one.withColumns({f"{c}__{n}": F.col(f"{c}__q")[i] for c in columns for i, n in enumerate(names)})
        return long_form(one, columns, order[1:])
    base = long_form(one, columns, ["count", "mean", "std", "min", "max"])
    return _with_exact_quantiles(base, df, columns, names, [0.25, 0.5, 0.75]).select(*order)


def range_checks(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """min, max, mean, median and sample std per column."""
    order = ["column", "min", "max", "mean", "median", "std"]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std")]
        if approx:
            aggs.append(F.percentile_approx(x, 0.5, 100_000).alias(f"{c}__median"))
    if approx:
        return long_form(df.agg(*aggs), columns, order[1:])
    base = long_form(df.agg(*aggs), columns, ["min", "max", "mean", "std"])
    return _with_exact_quantiles(base, df, columns, ["median"], [0.5]).select(*order)


def with_single_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key; the one-row side is broadcast, a size bound
    that holds for any input because a global aggregate yields exactly one row.
    """
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one.withColumn("__one", F.lit(1))), "__one").drop("__one")


def first_row(df: DataFrame) -> dict:
    """Collect a one-row statistics frame to the driver (a bounded, single-row result)."""
    row = df.first()
    return row.asDict() if row is not None else {}


def quartile_fences(df: DataFrame, columns: list[str], k: float = 1.5) -> dict[str, tuple[float | None, float | None]]:
    """IQR fences (q1 - k*iqr, q3 + k*iqr) per column from one exact distributed quantile pass."""
    stats = column_quantiles(df, columns, [0.25, 0.75])
    out = {}
    for c in columns:
        qs = stats.get(c)
        if qs is None or qs[0] is None:
            out[c] = (None, None)
        else:
            iqr = qs[1] - qs[0]
            out[c] = (qs[0] - k * iqr, qs[1] + k * iqr)
    return out


def zscore_bounds(df: DataFrame, columns: list[str], t: float = 3.0) -> dict[str, tuple[float | None, float | None, float | None, float | None]]:
    """(mean, sample std, mean - t*std, mean + t*std) per column from one aggregate."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_samp(x).alias(f"{c}__s")]
    stats = first_row(df.agg(*aggs))
    out = {}
    for c in columns:
        m, s = stats.get(f"{c}__m"), stats.get(f"{c}__s")
        if m is None or s is None:
            out[c] = (m, s, None, None)
        else:
            out[c] = (m, s, m - t * s, m + t * s)
    return out


def outside(c: Column, lo: float | None, hi: float | None) -> Column:
    """True when a non-null value lies outside [lo, hi]; false for nulls or missing fences."""
    if lo is None or hi is None:
        return F.lit(False)
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))
