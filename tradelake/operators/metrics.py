"""Aggregates over cleaned trades: notional, per-minute revenue, per-symbol metrics, top trades.

All of them are single-pass ``groupBy`` aggregations over built-in
expressions, so Spark combines partial results on the map side before the
shuffle: a symbol carrying a third of all trades still sends one partial row
per input partition, not its trades.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numeric import safe_divide
from tradelake.functions.time import run_time, utc_minute

TOP_TRADES = 100


def notional() -> Column:
    """``price * qty``, unrounded: NULL when qty is NULL, NaN when price is NaN."""
    return F.col("price") * F.col("qty")


def with_notional(trades: DataFrame) -> DataFrame:
    """Add the unrounded ``notional`` of each trade."""
    return trades.withColumn("notional", notional())


def notional_sum() -> Column:
    """Aggregate: summed notional of the rows with a quantity; NaN if any of them has a NaN price."""
    return F.sum(notional())


def qty_sum() -> Column:
    """Aggregate: summed quantity; NULL when every quantity is NULL."""
    return F.sum("qty")


def vwap() -> Column:
    """Aggregate: volume-weighted average price, ``sum(price*qty) / sum(qty)``; NULL for zero volume."""
    return safe_divide(notional_sum(), qty_sum())


def side_counts() -> list[Column]:
    """Aggregates: rows whose side is exactly ``buy`` and exactly ``sell``."""
    return [
        F.count_if(F.col("side") == "buy").alias("buy_count"),
        F.count_if(F.col("side") == "sell").alias("sell_count"),
    ]


def buy_sell_ratio() -> Column:
    """Buy count over sell count as a double (a count ratio); NULL with no sells."""
    return safe_divide(F.col("buy_count"), F.col("sell_count"))


def minute_rollup(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC minute: mergeable partial measures of the trades.

    Revenue per minute, the per-symbol metrics and the symbol summary mart
    can all be finished from it, so a job that needs several of them scans
    and shuffles the trades once: the summary mart aggregates it further in
    the same plan, and the gold build keeps it cached for its two tables.
    """
    return trades.groupBy("symbol", utc_minute("event_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        notional_sum().alias("notional_volume"),
        qty_sum().alias("total_qty"),
        *side_counts(),
    )


def revenue_from_rollup(rollup: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Revenue per minute finished from ``minute_rollup``."""
    return rollup.select(
        "symbol",
        "minute",
        "notional_volume",
        "trade_count",
        "total_qty",
        run_time(now).alias("gold_processed_at"),
    )


def metrics_from_merged(merged: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Symbol metrics finished from per-symbol merged parts (summed notional, quantity and counts)."""
    return merged.select(
        "symbol",
        "trade_count",
        "notional_volume",
        "total_qty",
        safe_divide("notional_volume", "total_qty").alias("vwap"),
        "buy_count",
        "sell_count",
        buy_sell_ratio().alias("buy_sell_ratio"),
        run_time(now).alias("gold_processed_at"),
    )


def symbol_metrics_from_rollup(rollup: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Symbol metrics finished from ``minute_rollup``, equal to ``symbol_metrics`` of the trades."""
    merged = rollup.groupBy("symbol").agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("notional_volume").alias("notional_volume"),
        F.sum("total_qty").alias("total_qty"),
        F.sum("buy_count").alias("buy_count"),
        F.sum("sell_count").alias("sell_count"),
    )
    return metrics_from_merged(merged, now)


def revenue_per_minute(trades: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per symbol and UTC minute of ``event_ts``: summed notional, row count and summed quantity.

    NULL symbols and NULL times form their own groups; minutes without trades
    have no row.
    """
    return revenue_from_rollup(minute_rollup(trades), now)


def _symbol_measures(trades: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    n = notional_sum()
    q = qty_sum()
    return (
        trades.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            n.alias("notional_volume"),
            q.alias("total_qty"),
            safe_divide(n, q).alias("vwap"),
            *side_counts(),
        )
        .withColumn("buy_sell_ratio", buy_sell_ratio())
    )


def symbol_metrics(trades: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per symbol over all history: count, notional, quantity, VWAP, buy/sell counts and ratio."""
    return _symbol_measures(trades, ["symbol"]).withColumn("gold_processed_at", run_time(now))


def daily_symbol_metrics(trades: DataFrame) -> DataFrame:
    """The symbol metrics per symbol and ``event_date``."""
    return _symbol_measures(trades, ["symbol", "event_date"])


def vwap_by_symbol_minute(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price and summed quantity per symbol and UTC minute."""
    return trades.groupBy("symbol", utc_minute("event_ts").alias("minute")).agg(
        vwap().alias("vwap"), qty_sum().alias("total_qty")
    )


def top_trades(trades: DataFrame, now: dt.datetime | None = None, k: int = TOP_TRADES) -> DataFrame:
    """The ``k`` largest trades by notional: NaN first, NULL last, ties by the smaller ``trade_id``.

    ``orderBy`` directly followed by ``limit`` plans as a per-partition top-k
    and a merge of ``k`` rows per partition; the input is never fully sorted.
    """
    return (
        trades.select("trade_id", "symbol", "side", "price", "qty", notional().alias("notional"), "event_ts")
        .orderBy(F.col("notional").desc_nulls_last(), F.col("trade_id").asc_nulls_last())
        .limit(k)
        .withColumn("gold_processed_at", run_time(now))
    )


OUTLIER_LOOKBACK_MINUTES = 15
OUTLIER_THRESHOLD = 0.05


def price_outliers(
    trades: DataFrame,
    lookback_minutes: int = OUTLIER_LOOKBACK_MINUTES,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Trades whose price is more than ``threshold`` away from the symbol's recent VWAP.

    The reference VWAP of a trade is that of its symbol over the
    ``lookback_minutes`` whole minutes before the trade's minute. Each
    per-minute rollup row is sent to the minutes it is history for, so the
    rolling sums are plain grouped sums: no symbol's history goes through one
    task. Trades with no reference (no earlier volume) or a zero reference are
    not listed; a NaN price always is, and never enters a reference.
    """
    minutes = trades.groupBy("symbol", utc_minute("event_ts").alias("minute")).agg(
        F.min("price").alias("_low"), F.max("price").alias("_high"), F.count_if(F.isnan("price")).alias("_nan"),
        *[F.sum(F.when(~F.isnan(notional()), value)).alias(name) for name, value in (("notional_volume", notional()), ("total_qty", F.col("qty")))])
    known = minutes.where(F.col("symbol").isNotNull() & F.col("minute").isNotNull())
    ahead = F.explode(F.sequence(F.lit(1), F.lit(lookback_minutes))).alias("_ahead")
    history = (
        known.select("symbol", "minute", "notional_volume", "total_qty", ahead)
        .withColumn("minute", F.col("minute") + F.make_interval(mins=F.col("_ahead")))
        .groupBy("symbol", "minute")
        .agg(safe_divide(F.sum("notional_volume"), F.sum("total_qty")).alias("reference_vwap"))
    )
    off = lambda price: safe_divide(F.col(price), F.col("reference_vwap")) - 1
    # A minute whose lowest and highest prices are near the reference has no outlier; the trades of the few others are read again.
    outlying = (F.col("_nan") > 0) | (F.abs(off("_low")) > threshold) | (F.abs(off("_high")) > threshold)
    suspect = known.join(history, ["symbol", "minute"], "left").where(outlying).select("symbol", "minute", "reference_vwap")
    priced = trades.select("trade_id", "symbol", "event_ts", "price", utc_minute("event_ts").alias("minute"))
    apart = priced.where(F.isnan("price") & (F.col("symbol").isNull() | F.col("minute").isNull()))
    return (
        priced.join(suspect, ["symbol", "minute"])
        .unionByName(apart.withColumn("reference_vwap", F.lit(None).cast("double")))
        .select("trade_id", "symbol", "event_ts", "price", "reference_vwap", off("price").alias("deviation"))
        .where(F.isnan("price") | (F.abs(F.col("deviation")) > threshold))
    )
