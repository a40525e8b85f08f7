"""Plain number text for report details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def plain_number(value: Column, places: int) -> Column:
    """Text of ``value`` rounded half up to ``places`` decimals.

    The number prints plainly (no exponent), trailing zeros are trimmed and at
    least one digit follows the point: 10 gives ``10.0``, 168.590 gives
    ``168.59`` and 12345678.9 gives ``12345678.9``.
    """
    text = value.cast(DecimalType(38, places)).cast("string")
    if places == 0:
        return F.concat(text, F.lit(".0"))
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
