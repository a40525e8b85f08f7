"""Exact fixed-point money.

Amounts are decimals with 4 places; the reinvestment fold works on whole
units of 0.0001 held in ``long`` columns so that integer division is exact
(7000 at 0.07 buys exactly 100000 shares).  Amounts that can exceed a ``long``,
above about 9.2e14, are held in wide units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(38, 4)
UNITS_TYPE = DecimalType(38, 0)
UNITS_PER_CURRENCY = 10_000


def money(amount: Column) -> Column:
    """``amount`` rounded half up to 4 places, as ``decimal(38,4)``."""
    return amount.cast(MONEY_TYPE)


def money_units(amount: Column) -> Column:
    """Whole 0.0001 units of a money amount, as ``long``."""
    return wide_money_units(amount).cast("long")


def wide_money_units(amount: Column) -> Column:
    """Whole 0.0001 units of a money amount, as ``decimal(38,0)``."""
    return (money(amount) * F.lit(UNITS_PER_CURRENCY)).cast(UNITS_TYPE)


def money_from_units(units: Column) -> Column:
    """``decimal(38,4)`` amount of whole 0.0001 units."""
    return (units.cast(UNITS_TYPE) / F.lit(UNITS_PER_CURRENCY)).cast(MONEY_TYPE)
