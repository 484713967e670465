"""Parsing of text-encoded lists into ``array<string>`` columns.

Catalogue exports hold lists in three shapes: JSON arrays of objects, the same
arrays written in Python literal style (single quotes, ``None``), and plain
comma lists. The rule applied everywhere: text that starts with '[' (leading
spaces ignored) is an array of objects and yields the ``name`` fields in order,
null names dropped, and nothing when it does not parse; any other text is split
on commas with items trimmed and empty items dropped; null yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python literal ``None`` as a value (not inside a quoted string) becomes JSON null.
_PY_NONE_VALUE = r":\s*None\s*(?=[,}\]])"

def empty_strings() -> Column:
    return F.array().cast("array<string>")


def _fix_literal_style(text: Column) -> Column:
    return F.regexp_replace(F.ltrim(text), _PY_NONE_VALUE, ": null")


def json_objects(text: Column, fields_ddl: str) -> Column:
    """Parse an array of objects (JSON or single-quoted literal style); null when it does not parse."""
    schema = f"array<struct<{fields_ddl}>>"
    return F.coalesce(F.from_json(text, schema), F.from_json(_fix_literal_style(text), schema))


def object_names(text: Column, field: str = "name") -> Column:
    """``field`` values of an array-of-objects text, in order, nulls dropped; empty when unparseable."""
    names = F.transform(json_objects(text, f"`{field}`:string"), lambda x: x[field])
    return F.coalesce(F.filter(names, lambda x: x.isNotNull()), empty_strings())


def comma_items(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")


def list_names(text: Column) -> Column:
    """The catalogue list rule: array-of-objects names, else trimmed comma items."""
    return (
        F.when(text.isNull(), empty_strings())
        .when(F.ltrim(text).startswith("["), object_names(text))
        .otherwise(comma_items(text))
    )


def first_or_unknown(arr: Column) -> Column:
    return F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit("Unknown"))


def director(crew: Column) -> Column:
    """Name of the first crew element whose job is exactly 'Director', else null."""
    members = json_objects(crew, "job:string,name:string")
    first = F.try_element_at(F.filter(members, lambda x: x["job"] == F.lit("Director")), F.lit(1))
    return first["name"]


def director_or_unknown(crew: Column) -> Column:
    return F.coalesce(director(crew), F.lit("Unknown"))


def cast_names(cast: Column) -> Column:
    """Names of the cast array in billing order, null names dropped; empty for null/unparseable."""
    return F.when(cast.isNull(), empty_strings()).otherwise(object_names(cast))


def top_actors(cast: Column, n: int = 3) -> Column:
    return F.slice(cast_names(cast), 1, n)
