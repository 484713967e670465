"""Release-date handling: strict yyyy-MM-dd text to DATE, everything else to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_date(text: Column) -> Column:
    """DATE for text of the exact form yyyy-MM-dd naming a real calendar day, else null.

    No white space is accepted and impossible days (2013-02-30, 2019-13-01) give null.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def iso_text_between(text: Column, start: str | None = None, end: str | None = None) -> Column:
    """Bounds on the raw yyyy-MM-dd text that Parquet can check against row-group statistics.

    Valid dates sort as their text does, and text that is not a valid date parses
    to null, so applying this before the typed comparison removes no row that the
    typed comparison keeps. Bounds are ISO dates ``yyyy-MM-dd``.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (text >= F.lit(start))
    if end is not None:
        cond = cond & (text <= F.lit(end))
    return cond


def release_year(text: Column) -> Column:
    return F.year(valid_date(text))


def weekday_monday0(d: Column) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(d)


def epoch_to_utc_ntz(seconds: Column) -> Column:
    """Epoch seconds to a timestamp without time zone holding the UTC wall clock.

    Built by adding seconds to the NTZ epoch, so the session time zone plays no part.
    """
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
