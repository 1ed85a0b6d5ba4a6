"""The ingest cleaning chain for long quote batches.

A batch is one download (a fetch of the quote feed, or one wide download).
Cleaning is decided per batch, in this order, because the order changes the
result:

1. stamps become trade dates; unreadable stamps make a row unusable;
2. symbols are normalized;
3. adjusted close is taken from close for a symbol whose batch carries no
   adjusted close at all (counting rows with a valid date, even rows without
   a close, and any delivered text as present);
4. rows without trade date, symbol or a readable close are dropped;
5. the first row per symbol and trade date, in input order, survives.

Verbatim repeated deliveries are removed first.  Only quotes whose id repeats
are compared whole, by an aggregate that combines copies map-side: however
many copies of one quote land, each map task forwards one.  All others go
straight to the one shuffle that the five steps run over:
rows are clustered by (batch, symbol), which also serves the
per-(batch, symbol, trade_date) choice of survivor.  Once copies are gone a
(batch, symbol) group is bounded by the dates one download covers, so no
group grows with the table, and a hot ticker is spread over its batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions import normalize_symbol, parse_price, parse_trade_date, parse_volume
from closecast.sources.store import work_root

MEASURES = ("open", "high", "low", "close", "adj_close")
PRICE_COLUMNS = ("trade_date", "symbol", "open", "high", "low", "close", "adj_close", "volume")

# Reasons a landed quote is not kept, in the order they are tested.
REJECT_REASONS = ("bad_date", "no_symbol", "no_close", "duplicate")

# Clustering of the cleaning chain: one batch and ticker per group.
BATCH_CLUSTER = ("fetch_id", "symbol")

# Up to so many repeated quote ids are sent to every task (some 100 MB there).
MAX_REPEATED_IDS = 2_000_000

# Quotes that a task gets on average: some 200 MB while they are sorted, so that none has to go to disk.
QUOTES_A_TASK = 500_000


def tasks_for(feed: DataFrame) -> int:
    """How many tasks share the quotes of a feed: more of them, not larger ones, as it grows."""
    return max(feed.sparkSession.sparkContext.defaultParallelism, -(-feed.count() // QUOTES_A_TASK))


def quotes_by_batch(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed quotes without copies, those of one fetch and ticker together in one task."""
    tasks = tasks_for(feed)
    return typed_feed_quotes(without_copies(feed, tasks), cluster_by=BATCH_CLUSTER, keep_raw=keep_raw, tasks=tasks)


def typed_feed_quotes(feed: DataFrame, cluster_by: tuple[str, ...] = (), keep_raw: bool = False, tasks: int | None = None) -> DataFrame:
    """Parse the raw texts of long quotes into typed columns.

    Adds `trade_date`, normalized `symbol`, double measures, bigint `volume`
    and `adj_present` (whether any adjusted-close text was delivered).  The
    raw stamp and symbol stay available as `raw_ts` and `raw_symbol`.

    With `cluster_by`, rows are first hash-partitioned on those columns
    (the normalized `symbol` may be one of them) and the parsing runs after
    the exchange: the shuffle a later window or aggregate needs anyway also
    spreads the parsing over every task, however few files the scan has.
    `tasks` fixes their number; otherwise Spark chooses it.
    With `keep_raw`, the raw measure texts are carried as `raw_<name>`.
    """
    others = [c for c in feed.columns if c not in (*MEASURES, "volume", "ts", "symbol")]
    base = feed.select(
        *others,
        F.col("ts").alias("raw_ts"),
        F.col("symbol").alias("raw_symbol"),
        normalize_symbol("symbol").alias("symbol"),
        *MEASURES,
        "volume",
    )
    if cluster_by:
        base = base.repartition(*([tasks] if tasks else []), *cluster_by)
    raw = [F.col(m).alias(f"raw_{m}") for m in (*MEASURES, "volume")] if keep_raw else []
    return base.select(
        *others,
        "raw_ts",
        "raw_symbol",
        *raw,
        parse_trade_date("raw_ts").alias("trade_date"),
        "symbol",
        *[parse_price(m).alias(m) for m in MEASURES],
        parse_volume("volume").alias("volume"),
        F.col("adj_close").isNotNull().alias("adj_present"),
    )


def classify_quotes(typed: DataFrame, batch_col: str, order_col: str) -> DataFrame:
    """Decide the fate of every typed quote row within its batch.

    Adds `adj_filled` (the batch's symbol carries no adjusted close),
    `adj_close` filled from close where so, `reason` (null for usable rows,
    else the first reject reason) and `kept` (the one surviving row of its
    batch, symbol and trade date).  Verbatim repeated deliveries of the
    survivor have `reason` null and `kept` false: they are neither kept twice
    nor rejected.

    Both windows ask for the same order, so rows are sorted once.
    """
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_symbol = Window.partitionBy(batch_col, "symbol").orderBy("trade_date", "_unusable", order_col).rowsBetween(*everything)
    by_key = Window.partitionBy(batch_col, "symbol", "trade_date").orderBy("_unusable", order_col)
    dated = F.col("trade_date").isNotNull()
    candidate = dated & F.col("symbol").isNotNull() & F.col("close").isNotNull()
    n_adj = F.sum(F.when(dated & F.col("adj_present"), 1).otherwise(0)).over(by_symbol)
    first_order = F.min(F.when(candidate, F.col(order_col))).over(by_key.rowsBetween(*everything))
    rank = F.row_number().over(by_key)
    reason = (
        F.when(~dated, F.lit("bad_date"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.col("close").isNull(), F.lit("no_close"))
        .when(F.col(order_col) > F.col("_first_order"), F.lit("duplicate"))
    )
    return (
        typed.withColumn("_unusable", F.when(candidate, 0).otherwise(1))
        .withColumn("_n_adj", n_adj)
        .withColumn("_first_order", first_order)
        .withColumn("_rank", rank)
        .withColumn("adj_filled", F.col("_n_adj") == 0)
        .withColumn("adj_close", F.when(F.col("adj_filled"), F.col("close")).otherwise(F.col("adj_close")))
        .withColumn("reason", reason)
        .withColumn("kept", F.col("reason").isNull() & (F.col("_rank") == 1))
        .drop("_unusable", "_n_adj", "_first_order", "_rank")
    )


def clean_batches(typed: DataFrame, batch_col: str, order_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Long price frame of each batch: one row per batch, symbol and trade date."""
    return classify_quotes(typed, batch_col, order_col).where(F.col("kept")).select(
        batch_col, *carry, "symbol", "trade_date", *([order_col] if order_col not in carry else []),
        *MEASURES, "volume",
    )


def clean_quote_batches(feed: DataFrame) -> DataFrame:
    """Clean every fetch of the long quote feed as one batch (input order: quote_id)."""
    return clean_batches(quotes_by_batch(feed), "fetch_id", "quote_id", carry=("fetched_at",)).select(
        "fetch_id", "fetched_at", "symbol", "trade_date", "quote_id", *MEASURES, "volume"
    )


def rejected_quotes(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every landed quote_id the cleaning chain does not keep, with its reason.

    A quote delivered twice is one row.  With `keep_raw` the rejected row's
    landed columns (raw texts) are carried along for the quarantine table.
    """
    rejects = classify_quotes(quotes_by_batch(feed, keep_raw), "fetch_id", "quote_id").where(F.col("reason").isNotNull())
    if not keep_raw:
        return rejects.select("quote_id", "fetch_id", "reason")
    raw = [F.col(f"raw_{m}").alias(m) for m in (*MEASURES, "volume")]
    return rejects.select("quote_id", "fetch_id", "reason", "fetched_at",
                          F.col("raw_ts").alias("ts"), F.col("raw_symbol").alias("symbol"), *raw)


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Keep rows with a trade date, a symbol and a readable close."""
    return typed.where(F.col("trade_date").isNotNull() & F.col("symbol").isNotNull() & F.col("close").isNotNull())


def distinct_quotes(feed: DataFrame) -> DataFrame:
    """One row per quote_id; repeated deliveries are verbatim copies.

    An aggregate with map-side combining: a quote delivered many times is
    reduced to one row per map task before the shuffle, so a huge group of
    copies never reaches one task.
    """
    return feed.distinct()


def without_copies(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """The rows of `distinct_quotes`, moving only those whose quote_id repeats.

    The repeated ids are found first, in a job that reads no other column, and
    kept as a file under the shared checkpoint folder.  Nearly all ids differ,
    so they are dealt out to `tasks` before they are counted: no task then holds
    a count for each row that it read.  Where the repeated ids are too many to
    send to every task, all rows are compared.
    """
    spark = feed.sparkSession
    path = work_root(spark, "repeated-quotes")
    ids = feed.select("quote_id").repartition(tasks or tasks_for(feed), "quote_id")
    ids.groupBy("quote_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(F.col("quote_id").alias("_id")).write.parquet(path)
    repeated = spark.read.schema("_id bigint").parquet(path)
    if repeated.count() > MAX_REPEATED_IDS:
        return distinct_quotes(feed)
    same_id = F.col("quote_id").eqNullSafe(F.col("_id"))
    repeated = F.broadcast(repeated)
    return feed.join(repeated, same_id, "left_anti").unionByName(distinct_quotes(feed.join(repeated, same_id, "left_semi")))


def adj_close_fill_report(feed: DataFrame) -> DataFrame:
    """Per fetch and symbol: rows, delivered adjusted closes and the fill decision."""
    typed = typed_feed_quotes(without_copies(feed))
    usable = typed.where(F.col("trade_date").isNotNull() & F.col("symbol").isNotNull())
    return (
        usable.groupBy("fetch_id", "symbol")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("adj_present")).alias("n_adj_present"))
        .withColumn("filled", F.col("n_adj_present") == 0)
    )


def dedupe_report(feed: DataFrame) -> DataFrame:
    """First quote per fetch, symbol and trade date, with the number discarded."""
    complete = drop_incomplete(quotes_by_batch(feed))
    return complete.groupBy("fetch_id", "symbol", "trade_date").agg(
        F.min_by(F.struct("quote_id", "close"), F.col("quote_id")).alias("first"),
        (F.count(F.lit(1)) - 1).alias("n_dropped"),
    ).select("fetch_id", "symbol", "trade_date", "first.quote_id", "first.close", "n_dropped")

