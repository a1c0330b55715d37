"""Staging views and reporting marts built on the aggregate tables.

Money columns are rounded in staging and the marts add up those rounded
values, so a mart total can differ by cents from the unrounded aggregate;
that two-stage rounding is part of what the marts report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numeric import round_half_up, round_sum, safe_divide
from tradelake.functions.time import run_time, utc_hour


def stg_trades(silver: DataFrame) -> DataFrame:
    """Cleaned trades with price rounded to 4 places and quantity to 8; rows without id left out."""
    return silver.where(F.col("trade_id").isNotNull()).select(
        "trade_id",
        "symbol",
        "side",
        round_half_up("price", 4).alias("price"),
        round_half_up("qty", 8).alias("qty"),
        "ord_type",
        "event_ts",
        "kafka_ts",
        "ingested_at",
        "event_date",
        "silver_processed_at",
    )


def stg_revenue_per_minute(revenue: DataFrame) -> DataFrame:
    """Revenue per minute with ``minute`` renamed ``revenue_minute``, notional to 2 places, qty to 8."""
    return revenue.select(
        "symbol",
        F.col("minute").alias("revenue_minute"),
        round_sum("notional_volume", 2).alias("notional_volume"),
        "trade_count",
        round_half_up("total_qty", 8).alias("total_qty"),
        "gold_processed_at",
    )


def stg_symbol_metrics(metrics: DataFrame) -> DataFrame:
    """Symbol metrics with notional and VWAP to 2 places, quantity to 8 and the ratio to 4."""
    return metrics.select(
        "symbol",
        "trade_count",
        round_sum("notional_volume", 2).alias("notional_volume"),
        round_half_up("total_qty", 8).alias("total_qty"),
        round_half_up("vwap", 2).alias("vwap"),
        "buy_count",
        "sell_count",
        round_half_up("buy_sell_ratio", 4).alias("buy_sell_ratio"),
        "gold_processed_at",
    )


def revenue_span(stg_revenue: DataFrame) -> DataFrame:
    """Per symbol: total of the rounded per-minute revenue, rounded again, and the first and last minute."""
    return stg_revenue.groupBy("symbol").agg(
        round_sum(F.sum("notional_volume"), 2).alias("total_revenue"),
        F.min("revenue_minute").alias("first_minute"),
        F.max("revenue_minute").alias("last_minute"),
    )


def symbol_summary(stg_metrics: DataFrame, span: DataFrame) -> DataFrame:
    """Reporting mart: symbol metrics joined to their revenue span on exact symbol text.

    A NULL symbol matches nothing and keeps NULL revenue columns. Both sides
    hold one row per symbol, so the join is small whatever the trade volume.
    """
    m = stg_metrics.alias("m")
    s = span.alias("s")
    return m.join(s, F.col("m.symbol") == F.col("s.symbol"), "left").select(
        F.col("m.symbol").alias("symbol"),
        F.col("m.trade_count").alias("trade_count"),
        round_half_up("m.vwap", 2).alias("vwap"),
        F.col("m.buy_count").alias("buy_count"),
        F.col("m.sell_count").alias("sell_count"),
        round_half_up("m.buy_sell_ratio", 4).alias("buy_sell_ratio"),
        F.col("s.total_revenue").alias("total_revenue"),
        F.col("s.first_minute").alias("first_minute"),
        F.col("s.last_minute").alias("last_minute"),
        F.col("m.gold_processed_at").alias("gold_processed_at"),
    )


def symbol_rollup(rollup: DataFrame) -> DataFrame:
    """Per symbol: the merged measures of ``metrics.minute_rollup`` plus the rounded revenue span.

    One row per symbol, from which both the symbol metrics and the symbol
    summary mart are finished.
    """
    minute_revenue = round_sum("notional_volume", 2)
    return rollup.withColumn("_minute_revenue", minute_revenue).groupBy("symbol").agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("notional_volume").alias("notional_volume"),
        F.sum("total_qty").alias("total_qty"),
        F.sum("buy_count").alias("buy_count"),
        F.sum("sell_count").alias("sell_count"),
        F.sum("_minute_revenue").alias("_revenue"),
        F.min("minute").alias("_first"),
        F.max("minute").alias("_last"),
    )


def summary_from_symbol_rollup(per_symbol: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The symbol summary mart finished from ``symbol_rollup``."""
    known = F.col("symbol").isNotNull()
    return per_symbol.select(
        "symbol",
        "trade_count",
        round_half_up(safe_divide("notional_volume", "total_qty"), 2).alias("vwap"),
        "buy_count",
        "sell_count",
        round_half_up(safe_divide(F.col("buy_count"), F.col("sell_count")), 4).alias("buy_sell_ratio"),
        F.when(known, round_sum("_revenue", 2)).alias("total_revenue"),
        F.when(known, F.col("_first")).alias("first_minute"),
        F.when(known, F.col("_last")).alias("last_minute"),
        run_time(now).alias("gold_processed_at"),
    )


def symbol_summary_from_rollup(rollup: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The symbol summary mart finished in one aggregation over ``metrics.minute_rollup``.

    Equal to ``symbol_summary`` of the staged metrics and revenue span, but
    without the join: each minute's notional is rounded to 2 places as staging
    does, then summed per symbol next to the symbol's other measures. The NULL
    symbol keeps NULL revenue columns, as the join on equal symbols leaves it.
    """
    return summary_from_symbol_rollup(symbol_rollup(rollup), now)


def hourly_volume(stg_revenue: DataFrame) -> DataFrame:
    """Reporting mart: per symbol and UTC hour, summed notional, trade count and mean per active minute.

    The mean covers only minutes that had trades; it is not the hour total over 60.
    """
    v = "notional_volume"
    return stg_revenue.groupBy("symbol", utc_hour("revenue_minute").alias("hour")).agg(
        round_sum(F.sum(v), 2).alias("hourly_notional_volume"),
        F.sum("trade_count").alias("hourly_trade_count"),
        round_sum(F.avg(v), 2).alias("avg_per_minute_volume"),
    )
