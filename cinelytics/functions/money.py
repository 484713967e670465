"""Financial ratios and cleanup of numbers scraped as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def roi(revenue: Column, budget: Column) -> Column:
    """(revenue - budget) / budget when budget > 0, else 0; null when budget is null."""
    return F.when(budget > 0, (revenue - budget) / budget).when(budget.isNotNull(), F.lit(0.0))


def revenue_per_dollar(revenue: Column, budget: Column) -> Column:
    return F.when(budget > 0, revenue / budget).when(budget.isNotNull(), F.lit(0.0))


def text_to_long(text: Column, strip: str = "[$,]") -> Column:
    """'$12,345' -> 12345; '-', 'N/A' or junk -> null."""
    return F.regexp_replace(text, strip, "").try_cast("bigint")


def text_to_double(text: Column) -> Column:
    """Plain decimal text such as '7.1' as a number; words like 'NaN' and anything else -> null."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"), text.try_cast("double"))
