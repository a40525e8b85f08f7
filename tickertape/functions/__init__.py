"""Column expressions shared by the operators: parsing, dates, money and text."""

from tickertape.functions.dates import (
    epoch_millis_to_date,
    parse_iso_date,
    week_index,
    week_start,
)
from tickertape.functions.money import (
    MONEY_TYPE,
    UNITS_PER_CURRENCY,
    money,
    money_from_units,
    money_units,
)
from tickertape.functions.numbers import is_usable_close, parse_decimal_text
from tickertape.functions.text import plain_number

__all__ = [
    "MONEY_TYPE",
    "UNITS_PER_CURRENCY",
    "epoch_millis_to_date",
    "is_usable_close",
    "money",
    "money_from_units",
    "money_units",
    "parse_decimal_text",
    "parse_iso_date",
    "plain_number",
    "week_index",
    "week_start",
]
