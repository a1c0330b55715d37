"""Gold build: recompute the aggregate tables from the whole cleaned table and replace them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.time import utc_minute
from tradelake.operators import metrics
from tradelake.operators.quality import skip_if_empty
from tradelake.session import scratch_path
from tradelake.sources.tables import overwrite_table, record_commit

GOLD_TABLES = ("revenue_per_minute", "symbol_metrics", "top_trades")


def gold_frames(silver: DataFrame, now: dt.datetime | None = None, rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three aggregate tables as lazy DataFrames over one cleaned-trades input."""
    rollup = metrics.minute_rollup(silver) if rollup is None else rollup
    return {
        "revenue_per_minute": metrics.revenue_from_rollup(rollup, now),
        "symbol_metrics": metrics.symbol_metrics_from_rollup(rollup, now),
        "top_trades": metrics.top_trades(silver, now),
    }


def build_gold(silver: DataFrame, base: str, history: str | None = None, now: dt.datetime | None = None,
               write: Callable[[DataFrame, str], None] = overwrite_table) -> DataFrame:
    """Replace ``base/<table>`` for each gold table and return ``table_name, row_count``.

    An empty cleaned table writes nothing and returns no rows, leaving the old
    tables in place. Each table is written in its own commit, one after the
    other, all stamped with one run time; no write spans tables atomically. A
    table whose new rows cannot be completed keeps its old ones, and the run fails.
    ``write`` stores one table.
    """
    spark = silver.sparkSession
    if skip_if_empty(silver, "gold build"):
        return spark.createDataFrame([], "table_name string, row_count bigint")
    stamp = now or dt.datetime.now(dt.timezone.utc)
    # The per-minute rollup feeds two of the tables; keeping it spares a second
    # scan of the trades, and a lost cached block is simply recomputed.
    rollup = metrics.minute_rollup(silver).persist(StorageLevel.MEMORY_AND_DISK)
    counts = []
    try:
        frames = gold_frames(silver, stamp, rollup)
        for name, df in frames.items():
            path = f"{base}/{name}"
            write(df, path)
            n = spark.read.parquet(path).count()
            counts.append((name, n))
            if history:
                record_commit(spark, history, f"gold_{name}", "CREATE OR REPLACE TABLE AS SELECT",
                              {"mode": "Overwrite"}, {"numOutputRows": n})
    finally:
        rollup.unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint").withColumn(
        "row_count", F.col("row_count").cast("bigint")
    )


def refresh_revenue(before: DataFrame, arrivals: DataFrame, merged: DataFrame, revenue: DataFrame, out: str,
                    now: dt.datetime | None = None) -> DataFrame:
    """Bring the stored revenue per minute up to date after ``arrivals`` were merged into the cleaned trades.

    Only groups of symbol and minute that an arrived trade leaves, joins or stays
    in are computed again; all others are taken over from ``revenue``. The new
    table is written to ``out``, another folder than the old one's.

    ``before`` and ``merged`` are the cleaned trades before and after, and
    ``arrivals`` has one row per trade id. Returns the recomputed groups with their
    old and new values; a group without trades is no longer in the table.
    """
    spark = merged.sparkSession
    group = ["symbol", "minute"]
    grouped = lambda trades: trades.withColumn("minute", utc_minute("event_ts"))
    left = grouped(before.join(arrivals.select("trade_id"), "trade_id", "left_semi"))
    affected = left.select(*group).union(grouped(arrivals).select(*group)).distinct()
    place = scratch_path(spark, "affected")
    affected.write.parquet(place)
    affected = spark.read.schema(affected.schema).parquet(place)
    same = lambda a, b: a["symbol"].eqNullSafe(b["symbol"]) & a["minute"].eqNullSafe(b["minute"])
    trades = grouped(merged.select("symbol", "event_ts", "price", "qty", "side"))
    again = metrics.revenue_per_minute(trades.join(affected, same(trades, affected), "left_semi"), now)
    overwrite_table(revenue.join(affected, same(revenue, affected), "left_anti").unionByName(again), out)
    new = spark.read.schema(revenue.schema).parquet(out)
    old = revenue.select(*group, F.col("notional_volume").alias("old_notional_volume"), F.col("trade_count").alias("old_trade_count"))
    listed = affected.join(old, same(affected, old), "left").select(affected["symbol"], affected["minute"], "old_notional_volume", "old_trade_count")
    return listed.join(new, same(listed, new), "left").select(
        listed["symbol"], listed["minute"], "old_notional_volume", "old_trade_count", "notional_volume",
        F.coalesce("trade_count", F.lit(0).cast("bigint")).alias("trade_count"), "total_qty")
