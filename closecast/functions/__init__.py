"""Column-level helpers: symbol, date and number parsing for raw quote text."""

from closecast.functions.dates import parse_trade_date, valid_stamp
from closecast.functions.numbers import nan_to_null, parse_price, parse_volume, whole_volume
from closecast.functions.symbols import normalize_symbol, parse_symbol_list, ticker_column_prefix

__all__ = [
    "nan_to_null",
    "normalize_symbol",
    "parse_price",
    "parse_symbol_list",
    "parse_trade_date",
    "parse_volume",
    "ticker_column_prefix",
    "valid_stamp",
    "whole_volume",
]
