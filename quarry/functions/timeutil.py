"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def compact_utc_timestamp(text: Column) -> Column:
    """Parse the first 17 characters ``yyyyMMddHHmmssSSS`` of ``text`` as a UTC instant.

    NULL when they are not 17 digits or not a valid calendar time.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    seconds = F.substring(text, 13, 5).try_cast("decimal(8,3)") / F.lit(1000)
    stamp = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                 part(11, 2), seconds.cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(text.rlike(r"^[0-9]{12}[0-5][0-9]{4}"), stamp)
