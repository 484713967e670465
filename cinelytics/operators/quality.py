"""Integrity and quality reports: nulls, distinct values, repeated rows, scores and rule checks.

Each report is one aggregate over the table (plus one distinct-row count),
returned as a tidy frame with one row per column or per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.operators.stats import first_row, with_single_row


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``missing`` null count, with the table's ``rows``."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"{c}__missing") for c in cols])
    return one.select(F.col("__rows").alias("rows"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__missing").alias("missing")) for c in cols
        ])).alias("r")).select("r.column", "rows", "r.missing")


def short_values(df: DataFrame) -> list[Column]:
    """For each column, at most 32 bytes that are equal where the values are; null for null.

    Long texts are replaced by 256-bit digests, so that counting them doesn't shuffle them.
    """
    def short(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.when(value.isNotNull(), F.to_json(F.struct(value)))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            # Zero has two signs.
            value = (value + F.lit(0.0)).cast("string")
        raw = value.cast("string").cast("binary")
        return F.when(F.length(raw) > 32, F.unhex(F.sha2(raw, 256))).otherwise(raw)

    return [short(field) for field in df.schema]


def compact_rows(df: DataFrame) -> DataFrame:
    """Rows that are equal where those of ``df`` are, with a 256-bit digest in place of all texts and lists."""
    wide = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)
    own = {f"v{i}": (F.col(f"`{field.name}`"), isinstance(field.dataType, wide)) for i, field in enumerate(df.schema)}
    texts = [value.alias(name) for name, (value, is_wide) in own.items() if is_wide]
    digest = [F.unhex(F.sha2(F.to_json(F.struct(*texts)), 256)).alias("texts")] if texts else []
    return df.select(*(value.alias(name) for name, (value, is_wide) in own.items() if not is_wide), *digest)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One-row frame with the number of distinct rows (nulls equal to nulls)."""
    return compact_rows(df).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def distinct_counts(df: DataFrame, suffix: str = "") -> DataFrame:
    """One-row frame with the number of distinct non-null values of each column."""
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("at"), value.alias("value")) for i, value in enumerate(short_values(df)))))
    pairs = df.select(values.alias("own")).select("own.*").filter(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(*(F.coalesce(F.max(F.when(F.col("at") == i, F.col("n"))), F.lit(0)).alias(f"{c}{suffix}") for i, c in enumerate(df.columns)))


def score(value: Column) -> Column:
    return F.round(value, 4)


def quality_report(df: DataFrame) -> DataFrame:
    """Per-column missing/distinct counts and a '__table__' row with repeated rows and scores."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__missing") for c in cols]
    table = with_single_row(with_single_row(df.agg(*aggs), distinct_counts(df, "__distinct")), distinct_rows(df))
    cells = F.col("__rows") * F.lit(len(cols))
    missing_all = sum((F.col(f"{c}__missing") for c in cols), F.lit(0))
    dup = F.col("__rows") - F.col("distinct_rows")
    missing_score = F.when(cells > 0, score(1 - missing_all / cells)).otherwise(1.0)
    duplicate_score = F.when(F.col("__rows") > 0, score(1 - dup / F.col("__rows"))).otherwise(1.0)
    overall = F.when(F.col("__rows") > 0, score(((1 - missing_all / cells) + (1 - dup / F.col("__rows"))) / 2)).otherwise(1.0)
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")
    per_col = [
        F.struct(
            F.lit(c).alias("column"), F.col("__rows").alias("rows"), F.col(f"{c}__missing").alias("missing"),
            F.when(F.col("__rows") > 0, 100.0 * F.col(f"{c}__missing") / F.col("__rows")).otherwise(0.0).alias("missing_pct"),
            F.col(f"{c}__distinct").alias("distinct"), null_l.alias("duplicate_rows"), null_d.alias("missing_score"),
            null_d.alias("duplicate_score"), null_d.alias("overall_score"),
        ) for c in cols
    ]
    table_row = F.struct(
        F.lit("__table__").alias("column"), F.col("__rows").alias("rows"), missing_all.cast("long").alias("missing"),
        F.when(cells > 0, 100.0 * missing_all / cells).otherwise(0.0).alias("missing_pct"),
        F.col("distinct_rows").alias("distinct"), dup.alias("duplicate_rows"), missing_score.alias("missing_score"),
        duplicate_score.alias("duplicate_score"), overall.alias("overall_score"),
    )
    return table.select(F.explode(F.array(*per_col, table_row)).alias("r")).select("r.*")


def quality_scores(df: DataFrame) -> dict:
    """Row count, missing cells, repeated rows and the three scores as a dict (one small job)."""
    row = first_row(quality_report(df).filter(F.col("column") == "__table__"))
    return {
        "rows": row.get("rows"), "missing_cells": row.get("missing"), "duplicate_rows": row.get("duplicate_rows"),
        "missing_score": row.get("missing_score"), "duplicate_score": row.get("duplicate_score"),
        "overall_score": row.get("overall_score"),
    }


def rule_table(df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (rule, severity) with the count of rows where the rule's condition is true."""
    one = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"), F.col(f"r{i}").alias("violations"))
        for i, (name, sev, _) in enumerate(rules)
    ])).alias("r")).select("r.*")
