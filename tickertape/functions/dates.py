"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of the form YYYY-MM-DD, ASCII digits only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MILLIS_PER_DAY = 86_400_000
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896

# 1970-01-05 was a Monday; week numbers count Monday-to-Sunday weeks from it.
EPOCH_MONDAY = "1970-01-05"


def parse_iso_date(text: Column) -> Column:
    """Date of ``YYYY-MM-DD`` text naming a real calendar day, else null.

    ``2025-02-30``, ``20240117`` and ``2024-1-5`` are all null: the shape is
    checked first and the parser then rejects impossible days.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def week_start(day: Column) -> Column:
    """Monday on or before ``day``, as a date (2025-01-02 gives 2024-12-30)."""
    return F.trunc(day, "week")


def week_index(monday: Column) -> Column:
    """Whole weeks between ``EPOCH_MONDAY`` and the Monday ``monday``."""
    return F.floor(F.datediff(monday, F.lit(EPOCH_MONDAY).cast("date")) / 7).cast("long")


def epoch_millis_to_date(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session zone; null outside the years 1 to 9999."""
    day = F.floor(millis / F.lit(MILLIS_PER_DAY))
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.try_cast("int")))
