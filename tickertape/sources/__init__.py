"""Readers and writers: company lists, renames, prices, landed payloads, CSV."""

from tickertape.sources.company_lists import (
    company_names,
    list_entries,
    listed_symbols,
    read_company_list_csv,
)
from tickertape.sources.csv_io import read_text_csv, write_csv
from tickertape.sources.payloads import (
    decode_daily_bars,
    latest_bars,
    latest_of_bars,
    parse_payloads,
    validate_payloads,
)
from tickertape.sources.prices import (
    clean_prices,
    read_price_csv,
    typed_price_rows,
    write_prices,
)
from tickertape.sources.renames import normalize_requested, normalize_symbols
from tickertape.sources.tables import read_table

__all__ = [
    "clean_prices",
    "company_names",
    "decode_daily_bars",
    "latest_bars",
    "latest_of_bars",
    "list_entries",
    "listed_symbols",
    "normalize_requested",
    "normalize_symbols",
    "parse_payloads",
    "read_company_list_csv",
    "read_price_csv",
    "read_table",
    "read_text_csv",
    "typed_price_rows",
    "validate_payloads",
    "write_csv",
    "write_prices",
]
