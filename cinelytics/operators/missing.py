"""Missing-value treatment: column statistics (exact medians without a single-task merge), then one fill projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.quantiles import column_quantiles, exact_quantiles, stacked
from cinelytics.operators.stats import first_row


def null_rates_and_medians(df: DataFrame, columns: list[str]) -> dict:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"), F.avg(x).alias(f"{c}__mean")]
    out = first_row(df.agg(*aggs))
    for c, q in column_quantiles(df, columns, [0.5]).items():
        out[f"{c}__median"] = None if q is None else q[0]
    return out


def group_medians(df: DataFrame, columns: list[str], group_col: str, prefix: str) -> DataFrame:
    """One row per non-null group with ``<prefix><column>`` = the group's exact median of each column."""
    q = exact_quantiles(stacked(df.filter(F.col(group_col).isNotNull()), columns, [group_col]), [0.5],
                        [group_col, "column"])
    return q.groupBy(group_col).pivot("column", list(columns)).agg(F.first(F.col("q")[0])).select(
        group_col, *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def tiered_fill(df: DataFrame, columns: list[str], group_col: str, low: float = 0.10, high: float = 0.30) -> DataFrame:
    """Fill by the column's null rate: <low -> median, <high -> group median then median, else -1 + flag.

    Group medians come from one grouped aggregate joined back on the group key.
    """
    s = null_rates_and_medians(df, columns)
    rows = s.get("__rows") or 0
    rate = {c: (s[f"{c}__nulls"] / rows if rows else 0.0) for c in columns}
    grouped = [c for c in columns if low <= rate[c] < high]
    out = df
    if grouped:
        out = out.join(group_medians(df, grouped, group_col, "__gm_"), group_col, "left")
    # One projection, so every flag reads the column before it is filled.
    new_cols = {}
    for c in columns:
        x = F.col(c).cast("double")
        med = F.lit(s[f"{c}__median"]).cast("double")
        r = rate[c]
        if r == 0:
            filled, flag = x, F.lit(0)
        elif r < low:
            filled, flag = F.coalesce(x, med), F.lit(0)
        elif r < high:
            filled, flag = F.coalesce(x, F.col(f"__gm_{c}"), med), F.lit(0)
        else:
            filled, flag = F.coalesce(x, F.lit(-1.0)), x.isNull().cast("int")
        new_cols[c] = filled
        new_cols[f"{c}_missing"] = flag.cast("int")
    return out.withColumns(new_cols).drop(*[f"__gm_{c}" for c in grouped])


def mean_fill(df: DataFrame, columns: list[str], max_null_share: float = 0.5) -> DataFrame:
    """Nulls become the column mean; columns with more than ``max_null_share`` nulls are left as they are."""
    s = null_rates_and_medians(df, columns)
    rows = s.get("__rows") or 0
    out = df
    for c in columns:
        x = F.col(c).cast("double")
        share = s[f"{c}__nulls"] / rows if rows else 0.0
        out = out.withColumn(c, x if share > max_null_share else F.coalesce(x, F.lit(s[f"{c}__mean"]).cast("double")))
    return out


def mode_value(df: DataFrame, c: str) -> str | None:
    """Most frequent non-null value, ties to the smallest in binary order (a top-1 query)."""
    row = df.filter(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), F.asc(c)).limit(1).first()
    return None if row is None else row[c]


def categorical_fill(df: DataFrame, categorical: list[str], text: list[str], max_rate: float = 0.2,
                     unknown: str = "Unknown") -> DataFrame:
    s = first_row(df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in categorical]))
    rows = s.get("__rows") or 0
    out = df
    for c in categorical:
        rate = s[c] / rows if rows else 0.0
        value = mode_value(df, c) if rate < max_rate else unknown
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value if value is not None else unknown)))
    for c in text:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(unknown)))
    return out


def group_median_fill(df: DataFrame, c: str, group_col: str, out_col: str) -> DataFrame:
    q = column_quantiles(df, [c], [0.5])[c]
    overall = None if q is None else q[0]
    gm = group_medians(df, [c], group_col, "__gm_").withColumnRenamed(f"__gm_{c}", "__gm")
    return df.join(gm, group_col, "left").withColumn(
        out_col, F.coalesce(F.col(c).cast("double"), F.col("__gm"), F.lit(overall).cast("double"))).drop("__gm")


def fill_forward_backward(df: DataFrame, order_col: str, c: str, out_col: str, blocks: int | None = None) -> DataFrame:
    """Forward then backward fill of ``c`` in ``order_col`` order, without a single-partition window.

    Rows are range-partitioned into ordered blocks. Inside a block, windows find
    the nearest non-null value before and after each row; across blocks, each
    block's last and first non-null values (one small row per block) carry the
    fill over block borders. ``blocks`` is the session's shuffle partition count by default.
    """
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(blocks, order_col).withColumn("__blk", F.spark_partition_id())
    ranged = ranged.cache()
    w_before = Window.partitionBy("__blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    w_after = Window.partitionBy("__blk").orderBy(order_col).rowsBetween(0, Window.unboundedFollowing)
    local = ranged.withColumn("__fwd", F.last(c, ignorenulls=True).over(w_before)).withColumn(
        "__bwd", F.first(c, ignorenulls=True).over(w_after))
    edges = ranged.filter(F.col(c).isNotNull()).groupBy("__blk").agg(
        F.max_by(F.col(c), F.col(order_col)).alias("__last"), F.min_by(F.col(c), F.col(order_col)).alias("__first"))
    w_prev = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.orderBy("__blk").rowsBetween(1, Window.unboundedFollowing)
    # one row per block: a bounded table (at most ``blocks`` rows)
    all_blocks = ranged.select("__blk").distinct().join(edges, "__blk", "left")
    carry = all_blocks.select(
        "__blk", F.last("__last", ignorenulls=True).over(w_prev).alias("__carry_fwd"),
        F.first("__first", ignorenulls=True).over(w_next).alias("__carry_bwd"))
    filled = local.join(F.broadcast(carry), "__blk", "left").withColumn(
        out_col, F.coalesce(F.col(c), F.col("__fwd"), F.col("__carry_fwd"), F.col("__bwd"), F.col("__carry_bwd")))
    return filled.drop("__blk", "__fwd", "__bwd", "__carry_fwd", "__carry_bwd")


def zero_flag(c: Column) -> Column:
    return F.coalesce((c == 0).cast("int"), F.lit(0))
