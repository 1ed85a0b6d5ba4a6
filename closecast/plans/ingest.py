"""Price ingest jobs: landed quotes into the stored price table.

Every job cleans each landed download as one batch and applies the batches
in landing order (fetched_at, then batch id) with delete-then-insert upsert
semantics.  Applying many batches one after another is computed in a single
pass ("last batch holding a key wins"), then written once through a staged
copy, so the cost does not grow with the number of batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closecast.functions import nan_to_null, parse_trade_date, whole_volume
from closecast.operators import cleaning, reshape, upsert
from closecast.operators.quality import assert_clean, constraint_report
from closecast.operators.sequence import sequence_rows
from closecast.operators.watchlists import parse_watchlists, watched_symbols
from closecast.plans import sqlparts as _q
from closecast.sources.store import TableStore, work_root
from closecast.sources.tables import PRICE_KEY, PRICE_REQUIRED, STOCK_PRICES, read_table, table_path

RUN_TS = "2025-01-11 06:00:00"

# Tickers requested from the wide and nested multi-ticker downloads.
DOWNLOAD_TICKERS = ["K3VD", "Q7RT", "Z9XL", "M4PW", "B8NQ", "T2HJ", "R6GY.B", "W5CF-P"]

BATCH_VALUES = ["trade_date", "symbol", "open", "high", "low", "close", "adj_close", "volume"]

# Partition column of a month-partitioned price table (yyyy-MM of trade_date).
MONTH_COLUMN = "trade_month"
MONTHLY_PRICES = T.StructType(STOCK_PRICES.fields + [T.StructField(MONTH_COLUMN, T.StringType(), True)])


@dataclass
class LoadResult:
    """Outcome of an ingest: batches applied, rows loaded, rows stored after."""

    status: str
    batches: int
    rows_loaded: int
    total_rows: int


def seeded_store(spark: SparkSession, base_dir: str, name: str, tables=("stock_prices",)) -> TableStore:
    """A fresh store whose first versions are the given tables under base_dir (read only)."""
    store = TableStore(spark, work_root(spark, name))
    for t in tables:
        store.seed(t, table_path(base_dir, t))
    return store


def batch_load_summary(target: DataFrame, batches: DataFrame, batch_col: str, n_target: int) -> DataFrame:
    """Per applied batch: its place in the apply order, rows loaded, rows stored after.

    After batch b the table holds the stored rows of keys no batch up to b
    held, plus one row per key held by a batch up to b.  So each key changes
    the row count once, at the first batch holding it, by 1 minus its stored
    copies; a running sum of those changes in apply order gives the sizes.
    """
    per_batch = batches.groupBy(batch_col, "fetched_at").agg(F.count(F.lit(1)).alias("rows_loaded"))
    first = batches.groupBy(*PRICE_KEY).agg(F.min_by(F.col(batch_col), F.struct("fetched_at", batch_col)).alias(batch_col))
    stored = target.groupBy(*PRICE_KEY).agg(F.count(F.lit(1)).alias("_stored"))
    delta = first.join(stored, list(PRICE_KEY), "left").select(batch_col, (F.lit(1) - F.coalesce(F.col("_stored"), F.lit(0))).alias("_d"))
    per_batch_delta = delta.groupBy(batch_col).agg(F.sum("_d").alias("_delta"))
    joined = per_batch.join(per_batch_delta, batch_col, "left").withColumn("_delta", F.coalesce(F.col("_delta"), F.lit(0)))
    seq = sequence_rows(joined, ["fetched_at", batch_col], value_col="_delta")
    return seq.select(
        batch_col, "seq", "rows_loaded", (F.lit(n_target) + F.col("running_total")).cast("bigint").alias("total_rows")
    )


def check_batch(batch: DataFrame, key=PRICE_KEY) -> None:
    """Refuse incoming prices that lack a required value or hold a key twice; stored rows aren't looked at."""
    assert_clean(constraint_report(batch, not_null=PRICE_REQUIRED, key=key), "incoming price batch")


def ingest_batches(store: TableStore, cleaned: DataFrame, run_ts, batch_col: str, report: bool = True) -> LoadResult:
    """Upsert cleaned batches into the store's stock_prices, in landing order.

    The cleaned batches are staged once (they feed both the upsert and the
    load report).  One aggregate over the stage gives the batch and row
    counts and the required-column check; an empty set of batches writes
    nothing, and a violated check refuses the write.
    """
    staged = store.stage("clean_batches", cleaned)
    stats = staged.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(batch_col).alias("b"),
    ).first()
    if stats["n"] == 0:
        store.drop_stage("clean_batches")
        return LoadResult("empty", 0, 0, store.read("stock_prices").count())
    check_batch(staged, (batch_col, *PRICE_KEY))
    target = store.read("stock_prices", schema=STOCK_PRICES)
    n_target = target.count()
    total = None
    if report:
        summary = store.stage("load_summary", batch_load_summary(target, staged, batch_col, n_target))
        store.replace(f"load_summary_{batch_col}", summary)
        total = summary.agg(F.max_by("total_rows", "seq")).first()[0]
        store.drop_stage("load_summary")
    if store.partitions("stock_prices") == [MONTH_COLUMN]:
        # Month-partitioned table: rewrite only the months the batches touch.
        winners = upsert.latest_per_key(staged, PRICE_KEY, ["fetched_at", batch_col]).select(*BATCH_VALUES)
        monthly = store.read("stock_prices", schema=MONTHLY_PRICES)
        store.replace_partitions("stock_prices", upsert.upsert_touched_months(monthly, winners, run_ts), MONTH_COLUMN)
    else:
        new = upsert.apply_batches(target, staged, run_ts, ["fetched_at", batch_col])
        store.replace("stock_prices", new.select(*[f.name for f in STOCK_PRICES.fields]))
    store.drop_stage("clean_batches")
    if total is None:
        total = store.read("stock_prices").count()
    return LoadResult("loaded", int(stats["b"]), int(stats["n"]), int(total))


# -- landed layouts into typed long rows ------------------------------------------------------

def _single(symbols: list[str]) -> bool:
    """Whether a download is of one ticker, whose columns then need no prefix."""
    return len(reshape.requested_symbols(symbols)) == 1


def typed_wide_rows(wide: DataFrame, symbols: list[str]) -> DataFrame:
    """Wide text downloads as typed long rows; columns resolved once per run."""
    wide = reshape.plain_names(wide)
    resolution = reshape.resolve_columns(wide.columns, symbols, bare_fallback=_single(symbols))
    long = reshape.unpivot_wide(wide, symbols, resolution=resolution)
    return cleaning.typed_feed_quotes(long)


def typed_nested_rows(nested: DataFrame, symbols: list[str]) -> DataFrame:
    """Nested struct downloads as typed long rows; NaN counts as null everywhere."""
    flat = reshape.plain_names(reshape.flatten_nested(nested))
    resolution = reshape.resolve_columns(flat.columns, symbols, bare_fallback=_single(symbols))
    long = reshape.unpivot_wide(flat, symbols, resolution=resolution, value_type=T.DoubleType())
    return typed_number_rows(long.withColumn("raw_symbol", F.col("symbol")))


def typed_number_rows(long: DataFrame) -> DataFrame:
    """Long rows whose measures are numbers already; NaN counts as null."""
    return long.select(
        "download_id", "row_no", "fetched_at",
        F.col("ts").alias("raw_ts"),
        "raw_symbol",
        parse_trade_date("ts").alias("trade_date"),
        "symbol",
        *[nan_to_null(m).alias(m) for m in cleaning.MEASURES],
        whole_volume("volume").alias("volume"),
        nan_to_null("adj_close").isNotNull().alias("adj_present"),
    )


def clean_download_batches(typed: DataFrame) -> DataFrame:
    """Clean each download (download_id) as one batch; input order is row_no."""
    return cleaning.clean_batches(typed, "download_id", "row_no", carry=("fetched_at",))


def ingest_prices(store: TableStore, quotes: DataFrame, run_ts, layout: str = "long", mode: str = "upsert",
                  symbols: list[str] | None = None, window: tuple | None = None) -> LoadResult:
    """Landed quotes into the store's stock_prices: the ingest job in one call.

    `layout` is "long" (the quote feed: one row per symbol and stamp), "wide"
    (flat `<t>_<field>` columns per ticker) or "nested" (one struct per
    ticker); wide and nested layouts need the requested `symbols`.  With
    `symbols` and/or `window` = (first_date, end_date) on a long feed, only
    those rows are requested before cleaning, as a download would return
    them.  `mode="upsert"` replaces stored rows by key and keeps the rest;
    `mode="replace"` rebuilds the table from the batches alone (an empty
    result keeps the old table).
    """
    if layout == "long":
        typed = cleaning.quotes_by_batch(quotes)
        if window is not None:
            lo, hi = (F.lit(str(x)[:10]).cast("date") for x in window)
            typed = typed.where((F.col("trade_date") >= lo) & (F.col("trade_date") < hi))
        if symbols is not None:
            wanted = [s.strip().upper() for s in symbols if s and s.strip()]
            typed = typed.where(F.col("symbol").isin(wanted))
        cleaned = cleaning.clean_batches(typed, "fetch_id", "quote_id", carry=("fetched_at",))
        batch_col = "fetch_id"
    elif layout in ("wide", "nested"):
        if not symbols:
            raise ValueError(f"a {layout} download needs the requested symbols")
        typed = typed_wide_rows(quotes, symbols) if layout == "wide" else typed_nested_rows(quotes, symbols)
        cleaned = clean_download_batches(typed)
        batch_col = "download_id"
    else:
        raise ValueError(f"unknown layout {layout!r}; use 'long', 'wide' or 'nested'")
    if mode == "upsert":
        return ingest_batches(store, cleaned, run_ts, batch_col)
    if mode != "replace":
        raise ValueError(f"unknown mode {mode!r}; use 'upsert' or 'replace'")
    winners = upsert.latest_per_key(cleaned, PRICE_KEY, ["fetched_at", batch_col])
    staged = store.stage("snapshot", winners.select(*BATCH_VALUES, F.lit(run_ts).cast("timestamp_ntz").alias("load_ts")))
    n = staged.count()
    if n:
        check_batch(staged)
        if store.partitions("stock_prices") == [MONTH_COLUMN]:
            store.partition_table("stock_prices", staged.withColumn(MONTH_COLUMN, upsert.month_of("trade_date")), MONTH_COLUMN)
        else:
            store.replace("stock_prices", staged)
    store.drop_stage("snapshot")
    return LoadResult("replaced" if n else "empty", 0, n, n if n else store.read("stock_prices").count())


# -- registered jobs ------------------------------------------------------------------------

def ingest_quote_feed(spark: SparkSession, base_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Every landed fetch upserted into stock_prices; returns the table after."""
    store = seeded_store(spark, base_dir, "ingest-feed")
    cleaned = cleaning.clean_quote_batches(read_table(spark, base_dir, "quote_feed"))
    ingest_batches(store, cleaned, run_ts, "fetch_id")
    return store.read("stock_prices")


def fetch_load_summary(spark: SparkSession, base_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Per applied fetch: apply order, rows loaded and stored rows right after."""
    store = seeded_store(spark, base_dir, "ingest-feed-report")
    cleaned = cleaning.clean_quote_batches(read_table(spark, base_dir, "quote_feed"))
    ingest_batches(store, cleaned, run_ts, "fetch_id", report=True)
    return store.read("load_summary_fetch_id", schema=None)


def ingest_wide_quotes(spark: SparkSession, base_dir: str, run_ts=RUN_TS, symbols: list[str] | None = None) -> DataFrame:
    """Flat wide downloads upserted into stock_prices, one batch per download."""
    store = seeded_store(spark, base_dir, "ingest-wide")
    typed = typed_wide_rows(read_table(spark, base_dir, "wide_quotes"), symbols or DOWNLOAD_TICKERS)
    ingest_batches(store, clean_download_batches(typed), run_ts, "download_id")
    return store.read("stock_prices")


def ingest_nested_quotes(spark: SparkSession, base_dir: str, run_ts=RUN_TS, symbols: list[str] | None = None) -> DataFrame:
    """Nested struct downloads upserted into stock_prices, one batch per download."""
    store = seeded_store(spark, base_dir, "ingest-nested")
    typed = typed_nested_rows(read_table(spark, base_dir, "nested_quotes"), symbols or DOWNLOAD_TICKERS)
    ingest_batches(store, clean_download_batches(typed), run_ts, "download_id")
    return store.read("stock_prices")


SNAPSHOT_AS_OF = "2025-01-01"
SNAPSHOT_RUN_TS = "2025-01-01 06:00:00"


def refresh_price_snapshot(spark: SparkSession, base_dir: str, as_of=SNAPSHOT_AS_OF, lookback_days: int = 365, run_ts=SNAPSHOT_RUN_TS) -> DataFrame:
    """Rebuild stock_prices from the feed alone as a rolling lookback snapshot.

    Old contents are discarded; an empty result writes nothing and keeps the
    old table.
    """
    store = seeded_store(spark, base_dir, "snapshot")
    cleaned = cleaning.clean_quote_batches(read_table(spark, base_dir, "quote_feed"))
    as_of_date = F.lit(str(as_of)[:10]).cast("date")
    window = cleaned.where((F.col("trade_date") >= F.date_sub(as_of_date, int(lookback_days))) & (F.col("trade_date") < as_of_date))
    winners = upsert.latest_per_key(window, PRICE_KEY, ["fetched_at", "fetch_id"])
    snapshot = winners.select(*BATCH_VALUES, F.lit(run_ts).cast("timestamp_ntz").alias("load_ts"))
    staged = store.stage("snapshot", snapshot)
    if not staged.isEmpty():
        check_batch(staged)
        store.replace("stock_prices", staged)
    store.drop_stage("snapshot")
    return store.read("stock_prices")


WINDOW_AS_OF = "2025-01-11"


def ingest_watched_window(spark: SparkSession, base_dir: str, as_of=WINDOW_AS_OF, lookback_days: int = 365, run_ts=RUN_TS) -> DataFrame:
    """Ingest only watched symbols within the lookback window, as a download requests them.

    Rows outside the request are removed before cleaning, so the
    adjusted-close test and first-row rule see only what the download would
    have returned.
    """
    store = seeded_store(spark, base_dir, "ingest-window")
    symbols = watched_symbols(parse_watchlists(read_table(spark, base_dir, "watchlists")))
    typed = cleaning.typed_feed_quotes(cleaning.distinct_quotes(read_table(spark, base_dir, "quote_feed")), cluster_by=cleaning.BATCH_CLUSTER)
    as_of_date = F.lit(str(as_of)[:10]).cast("date")
    requested = typed.where((F.col("trade_date") >= F.date_sub(as_of_date, int(lookback_days))) & (F.col("trade_date") < as_of_date))
    requested = requested.join(symbols, "symbol", "left_semi")
    cleaned = cleaning.clean_batches(requested, "fetch_id", "quote_id", carry=("fetched_at",))
    ingest_batches(store, cleaned, run_ts, "fetch_id")
    return store.read("stock_prices")


# -- single-batch table operations ---------------------------------------------------------

BATCH_RUN_TS = "2025-01-01 06:00:00"
BATCH_MONTH_START, BATCH_MONTH_END = "2024-12-01", "2025-01-01"


def december_batch(spark: SparkSession, base_dir: str, start=BATCH_MONTH_START, end=BATCH_MONTH_END, unread: tuple[str, ...] = ()) -> DataFrame:
    """One incoming batch: fetches landed in [start, end), one row per key, latest fetch wins.

    Measures named in `unread` are left null, so that the scan needn't read them.
    """
    feed = read_table(spark, base_dir, "quote_feed")
    landed = feed.where((F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("fetched_at") < F.lit(end).cast("timestamp_ntz")))
    landed = landed.withColumns({c: F.lit(None).cast("string") for c in unread})
    cleaned = cleaning.clean_quote_batches(landed)
    return upsert.latest_per_key(cleaned, PRICE_KEY, ["fetched_at", "fetch_id"]).select(*BATCH_VALUES)


def delete_batch_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows whose (symbol, trade_date) the incoming batch does not hold."""
    keys = december_batch(spark, base_dir, unread=("open", "high", "low", "adj_close", "volume"))
    return upsert.delete_matching(read_table(spark, base_dir, "stock_prices"), keys)


def upsert_prices(spark: SparkSession, base_dir: str, run_ts=BATCH_RUN_TS) -> DataFrame:
    """Stored prices after upserting the incoming batch through a staged copy."""
    store = seeded_store(spark, base_dir, "upsert")
    batch = store.stage("batch", december_batch(spark, base_dir))
    if not batch.isEmpty():
        check_batch(batch)
        store.replace("stock_prices", upsert.upsert_replace(store.read("stock_prices"), batch, run_ts))
    store.drop_stage("batch")
    return store.read("stock_prices")


def add_prices(store: TableStore, batch: DataFrame, run_ts) -> None:
    """Add a batch to stock_prices in new files, without a key check."""
    rows = upsert.stamped_rows(batch, run_ts)
    if store.partitions("stock_prices") == [MONTH_COLUMN]:
        rows = rows.withColumn(MONTH_COLUMN, upsert.month_of("trade_date"))
    store.append("stock_prices", rows)


def append_prices(spark: SparkSession, base_dir: str, run_ts=BATCH_RUN_TS) -> DataFrame:
    """Stored prices plus the incoming batch, stamped, without a key check."""
    store = seeded_store(spark, base_dir, "append")
    batch = store.stage("batch", december_batch(spark, base_dir))
    if not batch.isEmpty():
        check_batch(batch, key=())
        add_prices(store, batch, run_ts)
    store.drop_stage("batch")
    return store.read("stock_prices")


def upsert_prices_by_month(spark: SparkSession, base_dir: str, run_ts=BATCH_RUN_TS) -> DataFrame:
    """The same upsert on a table stored in trade-month partitions.

    Only months present in the batch are rewritten, each with its surviving
    rows plus its batch rows; other months keep their files.
    """
    store = TableStore(spark, work_root(spark, "upsert-by-month"))
    prices = read_table(spark, base_dir, "stock_prices")
    store.partition_table("stock_prices", prices.withColumn("trade_month", upsert.month_of("trade_date")), "trade_month")
    batch = store.stage("batch", december_batch(spark, base_dir))
    if not batch.isEmpty():
        check_batch(batch)
        target = store.read("stock_prices", schema=MONTHLY_PRICES)
        store.replace_partitions("stock_prices", upsert.upsert_touched_months(target, batch, run_ts), "trade_month")
    store.drop_stage("batch")
    return store.read("stock_prices", schema=MONTHLY_PRICES)




#: What decides which of a key's stored rows stays, most important first; the largest does.
REPAIR_ORDER = ["load_ts", "close", "adj_close", "open", "high", "low", "volume"]


def repair_price_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices with one row per symbol and trade date, that of the latest load.

    The other rows go to the table `removed_prices`, and `price_key_repair`
    tells how many rows stayed and went.
    """
    store = seeded_store(spark, base_dir, "repair-keys")
    stored, columns = store.read("stock_prices"), [f.name for f in STOCK_PRICES.fields]
    best = stored.groupBy(*PRICE_KEY).agg(F.max(F.struct(*REPAIR_ORDER)).alias("best")).select(*PRICE_KEY, "best.*")
    kept = store.stage("kept_prices", best.select(*columns))
    removed = store.stage("removed_prices", stored.select(*columns).exceptAll(kept))
    store.replace("removed_prices", removed)
    store.replace("price_key_repair", spark.createDataFrame([(kept.count(), removed.count())], "kept long, removed long"))
    store.replace("stock_prices", kept)
    for name in ("kept_prices", "removed_prices"):
        store.drop_stage(name)
    return store.read("stock_prices")


# -- DuckDB statements of what each query returns -------------------------------------------

INGEST_QUOTE_FEED_SQL = _q.apply_batches(_q.CLEAN_FEED, "fetch_id", RUN_TS)

FETCH_LOAD_SUMMARY_SQL = f"""
WITH c AS ({_q.CLEAN_FEED}),
b AS (SELECT fetch_id, fetched_at, count(*) AS rows_loaded FROM c GROUP BY fetch_id, fetched_at),
s AS (SELECT *, row_number() OVER (ORDER BY fetched_at, fetch_id) AS seq FROM b),
k AS (SELECT symbol, trade_date, arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM c GROUP BY symbol, trade_date),
st AS (SELECT symbol, trade_date, count(*) AS n FROM stock_prices GROUP BY symbol, trade_date),
d AS (SELECT k.fetch_id, sum(1 - coalesce(st.n, 0)) AS delta FROM k LEFT JOIN st USING (symbol, trade_date) GROUP BY k.fetch_id)
SELECT s.fetch_id, s.seq, s.rows_loaded,
       CAST((SELECT count(*) FROM stock_prices) + sum(coalesce(d.delta, 0)) OVER (ORDER BY s.seq) AS BIGINT) AS total_rows
FROM s LEFT JOIN d USING (fetch_id)
"""

REFRESH_PRICE_SNAPSHOT_SQL = f"""
SELECT {_q.PRICE_COLS}, TIMESTAMP '{SNAPSHOT_RUN_TS}' AS load_ts
FROM ({_q.latest_batch_rows(f"SELECT * FROM ({_q.CLEAN_FEED}) WHERE trade_date >= DATE '{SNAPSHOT_AS_OF}' - 365 AND trade_date < DATE '{SNAPSHOT_AS_OF}'")})
"""

INGEST_WATCHED_WINDOW_SQL = _q.apply_batches(
    _q.cleaned(f"""SELECT * FROM ({_q.typed_feed()}) WHERE trade_date >= DATE '{WINDOW_AS_OF}' - 365
        AND trade_date < DATE '{WINDOW_AS_OF}' AND symbol IN ({_q.watched_symbols()})"""),
    "fetch_id", RUN_TS)

_DECEMBER_BATCH = _q.latest_batch_rows(_q.cleaned(_q.typed_feed(
    f"(SELECT * FROM quote_feed WHERE fetched_at >= TIMESTAMP '{BATCH_MONTH_START}' AND fetched_at < TIMESTAMP '{BATCH_MONTH_END}')")))

DELETE_BATCH_KEYS_SQL = f"""
SELECT * FROM stock_prices s WHERE NOT EXISTS (SELECT 1 FROM ({_DECEMBER_BATCH}) b WHERE b.symbol = s.symbol AND b.trade_date = s.trade_date)
"""

UPSERT_PRICES_SQL = f"""
{DELETE_BATCH_KEYS_SQL}
UNION ALL
SELECT {_q.PRICE_COLS}, TIMESTAMP '{BATCH_RUN_TS}' AS load_ts FROM ({_DECEMBER_BATCH})
"""

APPEND_PRICES_SQL = f"""
SELECT * FROM stock_prices
UNION ALL
SELECT {_q.PRICE_COLS}, TIMESTAMP '{BATCH_RUN_TS}' AS load_ts FROM ({_DECEMBER_BATCH})
"""

UPSERT_PRICES_BY_MONTH_SQL = f"SELECT *, strftime(trade_date, '%Y-%m') AS trade_month FROM ({UPSERT_PRICES_SQL})"


def _typed_unpivot(unpivot_sql: str) -> str:
    return f"""SELECT download_id, row_no, fetched_at, {_q.trade_date('ts')} AS trade_date, {_q.norm('symbol')} AS symbol,
        {_q.price('open')} AS open, {_q.price('high')} AS high, {_q.price('low')} AS low, {_q.price('close')} AS close,
        {_q.price('adj_close')} AS adj_close, {_q.volume('volume')} AS volume, adj_close IS NOT NULL AS adj_present
      FROM ({unpivot_sql})"""


def _nested_unpivot() -> str:
    def val(x):
        return f"(CASE WHEN NOT {_q.non_finite(x)} THEN {x} END)"
    parts = []
    for t in DOWNLOAD_TICKERS:
        p = t.lower().replace(".", "_").replace("-", "_")
        adj = f"{p}.adj_close" if p != "r6gy_b" else "CAST(NULL AS DOUBLE)"
        parts.append(f"""SELECT download_id, row_no, fetched_at, {_q.trade_date('ts')} AS trade_date, '{t}' AS symbol,
            {val(p + '.open')} AS open, {val(p + '.high')} AS high, {val(p + '.low')} AS low, {val(p + '.close')} AS close,
            {val(adj)} AS adj_close,
            CASE WHEN floor({val(p + '.volume')}) = {val(p + '.volume')} THEN CAST({val(p + '.volume')} AS BIGINT) END AS volume,
            {val(adj)} IS NOT NULL AS adj_present
          FROM nested_quotes""")
    return "\nUNION ALL\n".join(parts)


def _download_sql(typed: str) -> str:
    return _q.apply_batches(_q.cleaned(typed, batch="download_id", order="row_no"), "download_id", RUN_TS)


def wide_unpivot_sql(tickers: list[str]) -> str:
    """Statement of the wide unpivot for the download's known column layout.

    T2HJ spells its adjusted close `adjclose`, R6GY.B has none and W5CF-P has
    no volume column.
    """
    parts = []
    for t in tickers:
        p = t.lower().replace(".", "_").replace("-", "_")
        adj = {"t2hj": "t2hj_adjclose", "r6gy_b": "NULL"}.get(p, f"{p}_adj_close")
        vol = "NULL" if p == "w5cf_p" else f"{p}_volume"
        parts.append(
            f"SELECT download_id, row_no, fetched_at, ts, '{t}' AS symbol, {p}_open AS open, {p}_high AS high, "
            f"{p}_low AS low, {p}_close AS close, CAST({adj} AS VARCHAR) AS adj_close, CAST({vol} AS VARCHAR) AS volume FROM wide_quotes"
        )
    return "\nUNION ALL\n".join(parts)


INGEST_WIDE_QUOTES_SQL = _download_sql(_typed_unpivot(wide_unpivot_sql(DOWNLOAD_TICKERS)))

INGEST_NESTED_QUOTES_SQL = _download_sql(_nested_unpivot())
REPAIR_PRICE_KEYS_SQL = f"""
SELECT * FROM stock_prices QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
    ORDER BY {", ".join(c + " DESC NULLS LAST" for c in REPAIR_ORDER)}) = 1
"""
