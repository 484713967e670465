"""Exact quantiles without gathering a column, or a large group, into one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
in one buffer. Here distinct values are counted with a grouped aggregate, range
partitioned on (group, value), and given cumulative counts: a running sum inside
each range partition plus the totals of the earlier partitions of the same
group. The values at the two ranks around each requested position are then
picked and linearly interpolated, as ``percentile`` does. A hot group is spread
over many range partitions, and the only data combined per group is one
subtotal per partition and two values per requested quantile.

Several columns are handled in one pass by stacking them under a ``column``
key that acts as one more grouping column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.sources.stages import written_once


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond).drop(*[f"__r_{k}" for k in keys])


def stacked(df: DataFrame, columns: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """(group..., column, value) rows: one per input row and column, values as doubles, nulls dropped."""
    g = list(group_cols or [])
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(*g, F.explode(F.array(*items)).alias("__kv")).select(*g, "__kv.column", "__kv.value").filter(
        F.col("value").isNotNull())


def exact_quantiles(values: DataFrame, probs: list[float], group_cols: list[str], value_col: str = "value",
                    partitions: int | None = None) -> DataFrame:
    """Per group: ``q`` = array of interpolated quantiles at ``probs`` over the non-null ``value_col``.

    Groups with no non-null value have no output row.
    """
    g = list(group_cols)
    n_parts = partitions or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vc = values.filter(F.col(value_col).isNotNull()).groupBy(*g, F.col(value_col).alias("__v")).agg(
        F.count(F.lit(1)).alias("__c"))
    # Written once: Spark samples new boundaries each time it runs a range exchange, and the
    # running sums and the subtotals below must agree on them.
    ranged = written_once(vc.repartitionByRange(n_parts, *[F.col(k).asc_nulls_first() for k in g], F.col("__v").asc())
                          .withColumn("__pid", F.spark_partition_id()), "quantiles")
    keys = ["__pid", *g]
    running = ranged.withColumn("__run", F.sum("__c").over(
        Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_part = ranged.groupBy(*keys).agg(F.sum("__c").alias("__pt"))
    earlier = Window.partitionBy(*g).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*keys, F.coalesce(F.sum("__pt").over(earlier), F.lit(0)).alias("__off"),
                              F.sum("__pt").over(Window.partitionBy(*g)).alias("__n"))
    cum = _join_null_safe(running, offsets, keys).withColumn("__hi", F.col("__off") + F.col("__run")).withColumn(
        "__lo", F.col("__hi") - F.col("__c"))
    # This value holds the 0-based ranks [__lo, __hi) of its group.
    pos = [(F.col("__n") - 1) * F.lit(float(p)) for p in probs]
    lo_r, hi_r = [F.floor(x) for x in pos], [F.ceil(x) for x in pos]

    def holds(r):
        return (F.col("__lo") <= r) & (r < F.col("__hi"))

    hit = reduce(lambda a, b: a | b, [holds(r) for r in lo_r + hi_r])
    picked = cum.filter(hit).groupBy(*g).agg(
        F.max("__n").alias("__n"),
        *[F.max(F.when(holds(r), F.col("__v"))).alias(f"__a{i}") for i, r in enumerate(lo_r)],
        *[F.max(F.when(holds(r), F.col("__v"))).alias(f"__b{i}") for i, r in enumerate(hi_r)],
    )
    qs = []
    for i, x in enumerate(pos):
        a, b, lo, hi = F.col(f"__a{i}"), F.col(f"__b{i}"), F.floor(x), F.ceil(x)
        qs.append(F.when(lo == hi, a).otherwise((hi - x) * a + (x - lo) * b))
    return picked.select(*g, F.array(*qs).alias("q"))


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float] | None]:
    """Exact quantiles of several columns in one pass; a column with no values maps to None."""
    rows = exact_quantiles(stacked(df, columns), probs, ["column"]).collect()
    found = {r["column"]: list(r["q"]) for r in rows}
    return {c: found.get(c) for c in columns}
