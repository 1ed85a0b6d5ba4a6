"""Shared pieces of the DuckDB statements that state what queries return.

The statements are independent restatements of each query in plain SQL over
the same tables (registered as views under their names); tests run both and
compare rows.  They are written for DuckDB, whose regular expressions are
RE2 (its `\\s` is ASCII only, hence the explicit white-space class).
NaN and infinity tests go through the value's text (see `non_finite`):
DuckDB propagates Parquet column statistics, which do not record NaN, and
folds a plain `isnan(x)` to false or prunes it away in the scan.
"""

# Unicode White_Space characters, as an RE2 class body.
WS = r"\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

STAMP_RE = r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?([+-]\d{2}:\d{2}|Z)?"
DECIMAL_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def non_finite(x: str) -> str:
    """True for NaN and infinities, tested on the text so statistics cannot fold it."""
    return f"(lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity'))"


def norm(x: str) -> str:
    """Normalized ticker: upper case, surrounding white space removed, empty as null."""
    return f"NULLIF(upper(regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')), '')"


def trade_date(x: str) -> str:
    """Date written at the start of a valid stamp, else null."""
    return (f"(CASE WHEN regexp_full_match({x}, '{STAMP_RE}') AND substr({x}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def price(x: str) -> str:
    """Double from decimal text, null otherwise (and for infinities)."""
    return f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"


def volume(x: str) -> str:
    """Bigint from decimal text holding a whole value."""
    d = price(x)
    return f"(CASE WHEN floor({d}) = {d} THEN TRY_CAST({d} AS BIGINT) END)"


def typed_feed(source: str = "quote_feed") -> str:
    """Distinct quotes with parsed values (copies of one quote are verbatim)."""
    return f"""SELECT quote_id, fetch_id, fetched_at, ts AS raw_ts, symbol AS raw_symbol,
      {trade_date('ts')} AS trade_date, {norm('symbol')} AS symbol,
      {price('open')} AS open, {price('high')} AS high, {price('low')} AS low,
      {price('close')} AS close, {price('adj_close')} AS adj_close, {volume('volume')} AS volume,
      adj_close IS NOT NULL AS adj_present
    FROM (SELECT DISTINCT * FROM {source}) q"""


def cleaned(typed: str, batch: str = "fetch_id", order: str = "quote_id", carry: str = "fetched_at") -> str:
    """Cleaned batches from typed rows: fill, drop incomplete, keep the first per key."""
    return f"""SELECT {batch}, {carry}, symbol, trade_date, {order}, open, high, low, close, adj_close, volume FROM (
      SELECT t.{batch}, t.{carry}, t.symbol, t.trade_date, t.{order}, t.open, t.high, t.low, t.close,
             CASE WHEN f.n_adj = 0 THEN t.close ELSE t.adj_close END AS adj_close, t.volume,
             row_number() OVER (PARTITION BY t.{batch}, t.symbol, t.trade_date ORDER BY t.{order}) AS rn
      FROM ({typed}) t
      JOIN (SELECT {batch}, symbol, count(*) FILTER (WHERE trade_date IS NOT NULL AND adj_present) AS n_adj
            FROM ({typed}) GROUP BY {batch}, symbol) f
        ON f.{batch} = t.{batch} AND f.symbol = t.symbol
      WHERE t.trade_date IS NOT NULL AND t.symbol IS NOT NULL AND t.close IS NOT NULL
    ) WHERE rn = 1"""


CLEAN_FEED = cleaned(typed_feed())

PRICE_COLS = "trade_date, symbol, open, high, low, close, adj_close, volume"


def apply_batches(cleaned_sql: str, batch: str, run_ts: str, target: str = "stock_prices") -> str:
    """Stored prices after upserting cleaned batches in order (fetched_at, batch id)."""
    return f"""WITH c AS ({cleaned_sql}),
    w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, {batch} DESC) rn FROM c) WHERE rn = 1)
    SELECT {PRICE_COLS}, load_ts FROM {target} s
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.symbol = s.symbol AND w.trade_date = s.trade_date)
    UNION ALL
    SELECT {PRICE_COLS}, TIMESTAMP '{run_ts}' AS load_ts FROM w"""


def watched_symbols() -> str:
    """Distinct parsed watchlist entries."""
    return f"SELECT DISTINCT symbol FROM ({parsed_watchlists()}) p, unnest(p.symbols) AS u(symbol)"


def parsed_watchlists() -> str:
    """Watchlists with parsed, normalized ticker lists and effective settings."""
    entries = f"""CASE
        WHEN symbols_raw IS NULL THEN []::VARCHAR[]
        WHEN json_valid(symbols_raw) AND json_type(symbols_raw::JSON) = 'ARRAY'
          THEN list_transform(range(CAST(json_array_length(symbols_raw::JSON) AS BIGINT)),
                 lambda i: CASE WHEN json_type(symbols_raw::JSON, '$[' || i || ']') = 'VARCHAR'
                           THEN json_extract_string(symbols_raw::JSON, '$[' || i || ']')
                           WHEN json_type(symbols_raw::JSON, '$[' || i || ']') = 'NULL' THEN NULL
                           ELSE json_extract(symbols_raw::JSON, '$[' || i || ']')::VARCHAR END)
        ELSE string_split(symbols_raw, ',') END"""
    return f"""SELECT watchlist_id,
        list_filter(list_transform({entries}, lambda e: {norm('e')}), lambda e: e IS NOT NULL) AS symbols,
        CAST(coalesce(lookback_days, 365) AS INTEGER) AS lookback_days,
        CAST(coalesce(horizon_days, 14) AS INTEGER) AS horizon_days
      FROM watchlists"""


def training(as_of: str = "2025-01-01", lookback: int = 365, bounded: bool = True, prices: str = "stock_prices") -> str:
    """Stored rows of watched symbols in the lookback window with a non-null close."""
    upper = f"AND trade_date < DATE '{as_of}'" if bounded else ""
    return f"""SELECT * FROM {prices}
      WHERE trade_date >= DATE '{as_of}' - {int(lookback)} {upper} AND close IS NOT NULL
        AND symbol IN ({watched_symbols()})"""


def summary(rows: str, series: str = "symbol") -> str:
    """Per-series counts, flags, end points and unfit reason."""
    return f"""SELECT {series}, count(*) AS n_rows, count(DISTINCT trade_date) AS n_points,
        min(trade_date) AS first_date, arg_min(close, trade_date) AS first_close,
        max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close,
        CASE WHEN count(DISTINCT trade_date) < 2 THEN 'too_few_points'
             WHEN count(*) > count(DISTINCT trade_date) THEN 'repeated_date'
             WHEN bool_or({non_finite('close')}) THEN 'non_finite_close' END AS reason
      FROM ({rows}) GROUP BY {series}"""


def fit(rows: str, series: str = "symbol") -> str:
    """Drift fit of every fit series."""
    return f"""SELECT {series}, first_date, first_close, last_date, last_close, n_points,
        (last_close - first_close) / CAST(last_date - first_date AS DOUBLE) AS slope
      FROM ({summary(rows, series)}) WHERE reason IS NULL"""


def drift_daily(fit_sql: str, horizon: int = 14, series: str = "symbol") -> str:
    return f"""SELECT {series}, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS ts, CAST(h AS INTEGER) AS step,
        last_close + slope * h AS forecast
      FROM ({fit_sql}) f, range(1, {int(horizon) + 1}) r(h)"""


def drift_weekdays(fit_sql: str, horizon: int = 14, series: str = "symbol") -> str:
    wd = "(isodow(last_date) - 1)"
    k = f"(least({wd}, 4) + h)"
    ts = f"CAST(last_date + CAST(-{wd} + 7 * ({k} // 5) + {k} % 5 AS INTEGER) AS DATE)"
    return f"""SELECT {series}, {ts} AS ts, CAST(h AS INTEGER) AS step,
        last_close + slope * CAST({ts} - last_date AS DOUBLE) AS forecast
      FROM ({fit_sql}) f, range(1, {int(horizon) + 1}) r(h)"""


def latest_batch_rows(cleaned_sql: str, batch: str = "fetch_id") -> str:
    """One row per key from the last batch holding it (fetched_at, then batch id)."""
    return f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
        ORDER BY fetched_at DESC, {batch} DESC) AS rn FROM ({cleaned_sql})) WHERE rn = 1"""


def merge(batch_sql: str, run_ts: str, target: str = "price_forecasts") -> str:
    """Forecast history after merging a batch on (symbol, ts, model_name)."""
    on = "b.symbol = t.symbol AND b.ts = t.ts AND b.model_name = t.model_name"
    return f"""WITH b AS ({batch_sql})
    SELECT t.symbol, t.ts, t.predicted_close, t.model_name, t.trained_at, t.horizon_d, t.load_ts FROM {target} t
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE {on})
    UNION ALL
    SELECT b.symbol, b.ts, b.predicted_close, b.model_name, b.trained_at, b.horizon_d, TIMESTAMP '{run_ts}' FROM b JOIN {target} t ON {on}
    UNION ALL
    SELECT b.symbol, b.ts, b.predicted_close, b.model_name, b.trained_at, b.horizon_d, TIMESTAMP '{run_ts}' FROM b
      WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {on})"""


def drift_batch(as_of: str, run_ts: str, horizon: int = 14, prices: str = "stock_prices") -> str:
    """Forecast rows of one drift run, shaped for the history."""
    return f"""SELECT symbol, ts, forecast AS predicted_close, 'DRIFT' AS model_name,
        TIMESTAMP '{run_ts}' AS trained_at, CAST({int(horizon)} AS INTEGER) AS horizon_d
      FROM ({drift_daily(fit(training(as_of, 365, True, prices)), horizon)})"""


def final_rows(run_ts: str, prices: str = "stock_prices", forecasts: str = "price_forecasts") -> str:
    """Published rows of watched symbols, stamped."""
    return f"""SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, CAST(NULL AS VARCHAR) AS model_name,
        TIMESTAMP '{run_ts}' AS load_ts FROM {prices} WHERE symbol IN ({watched_symbols()})
      UNION ALL
      SELECT symbol, ts, predicted_close AS close, 'FORECAST' AS source, model_name, TIMESTAMP '{run_ts}' AS load_ts
      FROM {forecasts} WHERE symbol IN ({watched_symbols()})"""
