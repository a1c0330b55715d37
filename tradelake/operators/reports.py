"""Inspection reports: counts, previews, newest rows, rankings and audit listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.time import MICROS_PER_MINUTE, utc_date, utc_hour, utc_minute
from tradelake.session import scratch_root
from tradelake.operators.clean import conform_trades, drop_malformed, explode_trades

WATERMARK_DELAY_SECONDS = 120
# Newest commits listed per table by the history report.
HISTORY_DEPTH = {"bronze": 10, "silver": 5}


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Total rows and exact distinct counts per column, NULL counting as a value.

    Wrapping the column in a struct makes a NULL value a non-NULL struct, so it
    is counted like ``SELECT DISTINCT`` would.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_distinct(F.struct(F.col(c))).alias(name) for name, c in columns.items()],
    )


def trades_per_symbol(trades: DataFrame) -> DataFrame:
    """Row count per exact symbol text, NULL as one group, in symbol order (NULL first)."""
    return trades.groupBy("symbol").count().orderBy(F.col("symbol").asc_nulls_first())


# Report orders of the stored tables: (column, descending), NULLs first ascending and last descending.
REPORT_ORDERS = {
    "revenue_per_minute": [("minute", False), ("symbol", False)],
    "symbol_metrics": [("symbol", False)],
    "trades_per_symbol": [("symbol", False)],
    "hourly_volume": [("hour", True), ("symbol", False)],
}


def ordered_report(df: DataFrame, table: str) -> DataFrame:
    """A stored table in its report order; aggregates are stored unordered and sorted on read."""
    keys = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in REPORT_ORDERS[table]]
    return df.orderBy(*keys)


def global_rank(df: DataFrame, order: Sequence[Column], rank_type: str = "bigint", partitions: int | None = None) -> DataFrame:
    """All rows in ``order`` with a 1-based ``rank`` first, numbered without funnelling them into one task.

    Rows are range-partitioned on the order and sorted within each partition;
    ``monotonically_increasing_id`` then carries the partition id in its high
    bits and the row's place in the partition in its low 33 bits, with no
    further shuffle. A checkpoint fixes those ids, and each partition's offset
    is the number of rows before it, from a table with one row per partition
    that is small enough to broadcast.
    """
    spark = df.sparkSession
    scratch_root(spark)
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    n = partitions or (int(configured) if configured.isdigit() else spark.sparkContext.defaultParallelism)
    row_id = F.monotonically_increasing_id()
    local = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", row_id)
        .select(
            "*",
            F.shiftright("_id", 33).alias("_part"),
            (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local"),
        )
        .checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    )
    rank = (F.col("_offset") + F.col("_local")).cast(rank_type).alias("rank")
    return local.join(F.broadcast(offsets), "_part").select(rank, *df.columns)


def ranked(df: DataFrame, order: Sequence[Column], n: int, rank_type: str = "int") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column first.

    Spark takes a per-partition top-n before numbering, so only ``n`` rows per
    partition reach the single task that numbers them.
    """
    body = df.orderBy(*order).limit(n)
    numbered = body.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))
    return numbered.select("rank", *df.columns).orderBy("rank")


def latest_trades(trades: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest trades by event time (NULL times last, ties by smaller id), ranked."""
    cols = trades.select("trade_id", "symbol", "side", "price", "qty", "event_ts")
    return ranked(cols, [F.col("event_ts").desc_nulls_last(), F.col("trade_id").asc_nulls_last()], n)


def latest_minutes(revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows of revenue per minute: rows, not distinct minutes."""
    cols = revenue.select("symbol", "minute", "notional_volume", "trade_count", "total_qty")
    return ranked(cols, [F.col("minute").desc_nulls_last(), F.col("symbol").asc_nulls_first()], n)


def top_trades_report(top: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the top-trades table in its order, ranked."""
    cols = top.select("trade_id", "symbol", "side", "price", "qty", "notional", "event_ts")
    return ranked(cols, [F.col("notional").desc_nulls_last(), F.col("trade_id").asc_nulls_last()], n)


def hourly_volume_report(hourly: DataFrame) -> DataFrame:
    """The hourly volume mart, newest hour first (NULL last), then symbol (NULL first), ranked.

    The whole mart is ranked, so rows are numbered in parallel by ``global_rank``.
    """
    return global_rank(hourly, [F.col("hour").desc_nulls_last(), F.col("symbol").asc_nulls_first()]).orderBy("rank")


def preview(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Any ``n`` rows of the given columns."""
    return df.select(*columns).limit(n)


def table_history(commits: DataFrame, depth: Mapping[str, int] = HISTORY_DEPTH) -> DataFrame:
    """The newest commits of each listed table: ``table_name, version, timestamp, operation``."""
    limit = F.create_map(*[F.lit(x) for kv in depth.items() for x in kv])
    window = Window.partitionBy("table_name").orderBy(F.col("version").desc())
    return (
        commits.where(F.col("table_name").isin(*depth))
        .withColumn("_n", F.row_number().over(window))
        .where(F.col("_n") <= max(depth.values()))  # a plain number, which Spark applies before the shuffle as well
        .where(F.col("_n") <= F.element_at(limit, F.col("table_name")))
        .select("table_name", "version", F.col("commit_ts").alias("timestamp"), "operation")
    )


def write_counts(tables: Mapping[str, DataFrame], history: DataFrame) -> DataFrame:
    """Per named table: the rows it holds, the rows its writes added, its commits, and their distinct versions.

    Rows that an upsert replaced were not added. A table without commits has
    zeros.
    """
    metric = lambda name: F.get_json_object("operation_metrics", f"$.{name}").cast("bigint")
    commits = history.groupBy("table_name").agg(
        F.coalesce(F.sum(F.coalesce(metric("numTargetRowsInserted"), metric("numOutputRows"))), F.lit(0)).alias("rows_added"),
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("version").alias("versions"),
    )
    return table_row_counts(tables).join(commits, "table_name", "left").fillna(0, ["rows_added", "commits", "versions"])


def late_trade_arrivals(trades: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Trades whose broker time is more than ``delay_seconds`` after their event time."""
    delay = (F.unix_micros("kafka_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (
        trades.where(F.col("event_ts").isNotNull())
        .select("trade_id", "symbol", "event_ts", "kafka_ts", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > delay_seconds)
    )


def malformed_messages(bronze: DataFrame) -> DataFrame:
    """Raw rows that yield no usable trade: NULL or empty data, or no element with id and price."""
    usable = F.exists("data", lambda t: t.getField("trade_id").isNotNull() & t.getField("price").isNotNull())
    return bronze.where(~F.coalesce(usable, F.lit(False))).select(
        "json_str", "kafka_ts", "ingested_at", "channel", "type"
    )


def trade_id_symbol_conflicts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Trade ids seen under two or more distinct symbols across raw and cleaned trades.

    The set of symbols per id is bounded by the number of symbols, so hot ids
    are safe; Spark merges partial sets on the map side.
    """
    raw = drop_malformed(conform_trades(explode_trades(bronze))).select("trade_id", "symbol")
    pooled = raw.unionByName(silver.select("trade_id", "symbol"))
    return (
        pooled.groupBy("trade_id")
        .agg(F.array_sort(F.collect_set("symbol")).alias("symbols"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("symbols") >= 2)
    )


def broker_lag_by_hour(trades: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Per symbol and UTC hour of event time: how late trades reach the broker.

    ``trade_count`` counts trades with an event time; ``late_count`` those
    more than ``delay_seconds`` late, which a watermark of that delay could
    drop; ``mean_lag_seconds`` and ``max_lag_seconds`` describe broker time
    minus event time. It tells whether the watermark delay fits the feed.
    """
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return (
        trades.where(F.col("event_ts").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("symbol", utc_hour("event_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            F.count_if(F.col("_lag") > delay_seconds).alias("late_count"),
            (F.sum(F.unix_micros("kafka_ts") - F.unix_micros("event_ts")) / F.count(F.lit(1)) / F.lit(1_000_000.0)).alias("mean_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Broker messages whose exact bytes were published more than once.

    One row per repeated payload: its text, the number of copies, and the
    first and last broker time. Copies are harmless to the cleaned table,
    which keeps one row per trade, but a rising count points at a producer
    replaying its feed. Messages are counted by a hash of their bytes first, so
    that only payloads which may have a copy are compared and shuffled whole.
    """
    key = F.xxhash64("value")
    repeated = messages.groupBy(key.alias("_hash")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select("_hash")
    return (
        messages.withColumn("_hash", key)
        .join(repeated, "_hash", "left_semi")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") > 1)
        .select(F.col("value").cast("string").alias("json_str"), "copies", "first_seen", "last_seen")
    )


GAP_MINUTES = 15


def trading_gaps(trades: DataFrame, min_missing: int = GAP_MINUTES) -> DataFrame:
    """Per symbol, stretches of at least ``min_missing`` minutes without a trade between two active minutes.

    ``last_active_minute`` and ``next_active_minute`` bound the stretch and
    ``missing_minutes`` counts the empty minutes in between. Only trades with
    a symbol and an event time count. Consecutive active minutes are paired
    within each symbol and UTC day (a window over at most 1,440 rows), and
    across days from one first/last row per symbol and day, so no symbol's
    whole history goes through one task.
    """
    active = (
        trades.where(F.col("symbol").isNotNull() & F.col("event_ts").isNotNull())
        .select("symbol", utc_minute("event_ts").alias("minute"))
        .distinct()
        .withColumn("_day", utc_date("minute"))
    )
    in_day = Window.partitionBy("symbol", "_day").orderBy("minute")
    marked = active.select(
        "symbol",
        "minute",
        F.lead("minute").over(in_day).alias("_next"),
        F.lag("minute").over(in_day).alias("_prev"),
    )
    within = marked.select("symbol", "minute", "_next")
    # Each day's first and last active minutes, in minute order per symbol, alternate
    # first, last, first, ...: the row after a day's last is the next day's first.
    bounds = marked.where(F.col("_next").isNull() | F.col("_prev").isNull())
    by_symbol = Window.partitionBy("symbol").orderBy("minute")
    across = (
        bounds.select("symbol", "minute", "_next", F.lead("minute").over(by_symbol).alias("_following"))
        .where(F.col("_next").isNull())
        .select("symbol", "minute", F.col("_following").alias("_next"))
    )
    missing = ((F.unix_micros("_next") - F.unix_micros("minute")) / F.lit(MICROS_PER_MINUTE)).cast("bigint") - 1
    return (
        within.unionByName(across)
        .where(F.col("_next").isNotNull())
        .select(
            "symbol",
            F.col("minute").alias("last_active_minute"),
            F.col("_next").alias("next_active_minute"),
            missing.alias("missing_minutes"),
        )
        .where(F.col("missing_minutes") >= min_missing)
    )
