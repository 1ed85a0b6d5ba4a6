"""Feed queries compared row for row with their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from closecast.plans import feed
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark

CASES = {
    "parse_quote_dates": (feed.parse_quote_dates, feed.PARSE_QUOTE_DATES_SQL),
    "normalize_feed_symbols": (feed.normalize_feed_symbols, feed.NORMALIZE_FEED_SYMBOLS_SQL),
    "coerce_quote_values": (feed.coerce_quote_values, feed.COERCE_QUOTE_VALUES_SQL),
    "fill_adj_close": (feed.fill_adj_close, feed.FILL_ADJ_CLOSE_SQL),
    "drop_incomplete_quotes": (feed.drop_incomplete_quotes, feed.DROP_INCOMPLETE_QUOTES_SQL),
    "dedupe_quotes": (feed.dedupe_quotes, feed.DEDUPE_QUOTES_SQL),
    "clean_quote_batches": (feed.clean_quote_batches, feed.CLEAN_QUOTE_BATCHES_SQL),
    "scan_quotes": (feed.scan_quotes, feed.SCAN_QUOTES_SQL),
    "rejected_quotes": (feed.rejected_quotes, feed.REJECTED_QUOTES_SQL),
    "quote_revisions": (feed.quote_revisions, feed.QUOTE_REVISIONS_SQL),
    "late_quotes": (feed.late_quotes, feed.LATE_QUOTES_SQL),
    "feed_symbol_profile": (feed.feed_symbol_profile, feed.FEED_SYMBOL_PROFILE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    base = os.path.join(data_root(), scale)
    fn, sql = CASES[name]
    df = fn(spark, base)
    got = rows_of_spark(df)
    want = rows_of_duck(duck_for(base), sql, df.columns)
    assert_same_rows(got, want, f"{name}@{scale}")
