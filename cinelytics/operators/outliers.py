"""Outlier detection and treatment: IQR and z-score fences, flags, splits, caps, winsorising.

Fences come from one statistics aggregate over the input (a single small row
collected to the driver); the treatment is then a projection or filter. The
sequential variant recomputes fences after each column's removal, one
statistics job per column, because later fences depend on the remaining rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.quantiles import column_quantiles
from cinelytics.operators.stats import first_row, outside, quartile_fences, zscore_bounds


def sequential_iqr(df: DataFrame, columns: list[str], mode: str = "keep", k: float = 1.5) -> tuple[DataFrame, dict[str, int]]:
    """Treat columns in order; with 'remove', each column's fences use the rows left by earlier columns.

    Returns the treated frame and the per-column number of rows outside the fences.
    """
    if mode not in ("keep", "remove", "cap"):
        raise ValueError(f"mode must be keep, remove or cap, not {mode!r}")
    if mode != "remove":
        # Keeping or capping a column leaves the other columns' values, and so their
        # fences, unchanged: every fence comes from one pass and every count from one aggregate.
        bounds = quartile_fences(df, columns, k)
        counts = first_row(df.agg(*[F.count_if(outside(F.col(c), *bounds[c])).alias(c) for c in columns]))
        report = {c: int(counts.get(c) or 0) for c in columns}
        if mode == "keep":
            return df, report
        return df.withColumns({c: F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi)))
                               for c, (lo, hi) in bounds.items() if lo is not None}), report
    current = df
    report = {}
    for c in columns:
        lo, hi = quartile_fences(current, [c], k)[c]
        flag = outside(F.col(c), lo, hi)
        report[c] = int(first_row(current.agg(F.count_if(flag).alias("n"))).get("n") or 0)
        current = current.filter(~flag)
    return current, report


def fences(df: DataFrame, columns: list[str], method: str = "iqr", k: float = 1.5, t: float = 3.0) -> dict:
    if method == "iqr":
        return quartile_fences(df, columns, k)
    if method == "z":
        return {c: (v[2], v[3]) for c, v in zscore_bounds(df, columns, t).items()}
    raise ValueError(f"method must be iqr or z, not {method!r}")


def flags(df: DataFrame, columns: list[str], t: float = 3.0, k: float = 1.5) -> DataFrame:
    """``<c>_z`` (|z| > t with sample std; 0 when std is 0) and ``<c>_iqr`` flags."""
    z = zscore_bounds(df, columns, t)
    q = quartile_fences(df, columns, k)
    new_cols = {}
    for c in columns:
        m, s, _, _ = z[c]
        if s is None or s == 0 or m is None:
            zf = F.lit(0)
        else:
            zf = F.coalesce((F.abs((F.col(c) - F.lit(m)) / F.lit(s)) > t).cast("int"), F.lit(0))
        new_cols[f"{c}_z"] = zf.cast("int")
        new_cols[f"{c}_iqr"] = outside(F.col(c), *q[c]).cast("int")
    return df.withColumns(new_cols)


def any_outside(bounds: dict) -> "F.Column":
    cond = F.lit(False)
    for c, (lo, hi) in bounds.items():
        cond = cond | outside(F.col(c), lo, hi)
    return cond


def cap(df: DataFrame, columns: list[str], method: str = "z", side: str = "both", k: float = 1.5, t: float = 3.0) -> DataFrame:
    if side not in ("both", "upper", "lower"):
        raise ValueError(f"side must be both, upper or lower, not {side!r}")
    b = fences(df, columns, method, k, t)
    out = df
    for c in columns:
        lo, hi = b[c]
        x = F.col(c).cast("double")
        if hi is not None and side in ("both", "upper"):
            x = F.least(x, F.lit(hi))
        if lo is not None and side in ("both", "lower"):
            x = F.greatest(x, F.lit(lo))
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), x))
    return out


def winsorize(df: DataFrame, columns: list[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    s = column_quantiles(df, columns, [lower, upper])
    out = df
    for c in columns:
        qs = s.get(c)
        x = F.col(c).cast("double")
        if qs is not None and qs[0] is not None:
            x = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(qs[0])), F.lit(qs[1])))
        out = out.withColumn(c, x)
    return out


def outlier_counts(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Per column: values outside IQR fences and their ratio to rows; plus a 'total' row for any-column outliers."""
    b = quartile_fences(df, columns, k)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(outside(F.col(c), *b[c])).alias(c) for c in columns]
    aggs.append(F.count_if(any_outside(b)).alias("__total"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(src).alias("outliers"),
                     F.when(F.col("__rows") > 0, F.col(src) / F.col("__rows")).otherwise(0.0).alias("ratio"))
            for c, src in [(c, c) for c in columns] + [("total", "__total")]]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
