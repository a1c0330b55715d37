"""What prices did: candles, correlations, falls from earlier highs, and moves after trades.

Only trades with an event time and a finite price above 0 count here. Where the
order of trades matters, it is that of event time, then trade id. A busy symbol's
history is never put in order by one task: it is cut into days, and what a day must
know of the days before is one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date, utc_hour, utc_minute

PERIODS = {"minute": utc_minute, "hour": utc_hour, "day": lambda ts: F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)))}
HORIZONS = {"minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}
SHARED_HOURS = 10


def priced(trades: DataFrame) -> DataFrame:
    """Trades with an event time and a finite price above 0."""
    return trades.where(F.col("event_ts").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))


def _in_order() -> Column:
    """Event time and trade id as one number that sorts alike; hash aggregation can keep it, unlike a struct."""
    return F.unix_micros("event_ts").cast("decimal(18,0)") * F.lit("20000000000000000000").cast("decimal(20,0)") + F.col("trade_id")


def trade_candles(trades: DataFrame) -> DataFrame:
    """Open, high, low and close price, volume and number of trades per symbol for each minute, hour and day.

    Trades are reduced to minutes first, and hours and days are made from those.
    Symbols are exact text, NULL is one of them, and periods without trades have no row.
    """
    minutes = priced(trades).groupBy("symbol", utc_minute("event_ts").alias("minute")).agg(
        F.min_by("price", _in_order()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", _in_order()).alias("close"), F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trade_count"))
    starts = F.array(*[F.struct(F.lit(name).alias("period"), cut(F.col("minute")).alias("start")) for name, cut in PERIODS.items()])
    return minutes.select("*", F.inline(starts)).groupBy("symbol", "period", "start").agg(
        F.min_by("open", "minute").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "minute").alias("close"), F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"))


def symbol_correlations(trades: DataFrame, min_shared: int = SHARED_HOURS) -> DataFrame:
    """Correlation of hourly returns of every two symbols that both have one in at least ``min_shared`` hours.

    A return needs a close in the hour itself and in the one before. Symbols meet
    by hour, one row each, so the work depends on the number of symbols and hours
    and not on that of trades.
    """
    hours = priced(trades).where("symbol IS NOT NULL").groupBy("symbol", utc_hour("event_ts").alias("hour")).agg(
        F.max_by("price", _in_order()).alias("close"))
    before = Window.partitionBy("symbol").orderBy("hour")
    returns = hours.select(
        "symbol", "hour", (F.col("close") / F.lag("close").over(before) - 1).alias("move"),
        (F.unix_micros("hour") - F.unix_micros(F.lag("hour").over(before)) == MICROS_PER_HOUR).alias("next"),
    ).where("next").drop("next")
    a, b = (returns.select(F.col("symbol").alias(f"symbol_{x}"), "hour", F.col("move").alias(x)) for x in ("a", "b"))
    # corr() fails on returns that are all equal, even behind a condition.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    level = (F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))
    return a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("shared_hours"),
        F.when(~level & correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    ).where(F.col("shared_hours") >= min_shared)


def price_after_trades(trades: DataFrame) -> DataFrame:
    """Mean price change in the minute, hour and day after buys and after sells, per symbol.

    The later price is that of the symbol's last trade up to the end of the
    horizon. Trades whose horizon ends after the last event time of the table are
    left out. Trades of one moment are reduced to one row first.
    """
    rows = priced(trades).where("symbol IS NOT NULL")
    of = lambda side, value: F.sum(F.when(F.col("side") == side, value))
    moments = rows.groupBy("symbol", F.unix_micros("event_ts").alias("at")).agg(
        F.max_by("price", "trade_id").alias("close"),
        *[of(side, F.lit(1)).alias(f"{side}_count") for side in ("buy", "sell")],
        *[of(side, 1 / F.col("price")).alias(f"{side}_inverse") for side in ("buy", "sell")])
    last = rows.agg(F.max(F.unix_micros("event_ts")).alias("last"))
    ends = F.inline(F.array(*[F.struct(F.lit(h).alias("horizon"), (F.col("at") + n).alias("end")) for h, n in HORIZONS.items()]))
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_count").alias("count"), F.col(f"{s}_inverse").alias("inverse"))
                               for s in ("buy", "sell")]))
    asked = moments.where("buy_count > 0 OR sell_count > 0").select("*", ends).crossJoin(F.broadcast(last)).where("end <= last")
    day = lambda c: F.floor(F.col(c) / MICROS_PER_DAY)
    # In each day, every question looks back to the last moment before it; what precedes a day's first trade is the close of the day before.
    both = moments.select("symbol", F.col("at").alias("end"), "close", *[F.lit(None).cast(t).alias(n) for n, t in (
        ("horizon", "string"), ("buy_count", "long"), ("sell_count", "long"), ("buy_inverse", "double"), ("sell_inverse", "double"))]).unionByName(
        asked.select("symbol", "end", F.lit(None).cast("double").alias("close"), "horizon", "buy_count", "sell_count", "buy_inverse", "sell_inverse"))
    past = Window.partitionBy("symbol", "_day").orderBy("end", F.col("horizon").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    answered = both.withColumn("_day", day("end")).withColumn("later", F.last("close", True).over(past)).where("horizon IS NOT NULL")
    closes = moments.groupBy("symbol", (day("at") + 1).alias("_day")).agg(F.max_by("close", "at").alias("day_before"))
    later = answered.join(closes, ["symbol", "_day"], "left").withColumn("later", F.coalesce("later", "day_before"))
    return later.select("symbol", "horizon", "later", sides).where("count > 0").groupBy("symbol", "side", "horizon").agg(
        F.sum("count").alias("trade_count"), ((F.sum(F.col("later") * F.col("inverse")) - F.sum("count")) / F.sum("count")).alias("mean_move"))


def symbol_drawdowns(trades: DataFrame) -> DataFrame:
    """Each symbol's deepest fall from an earlier price, as a share of it, with both trades and the recovery.

    Of equally deep falls the one with the earliest trough counts, then the
    earliest peak. Without any fall, ``drawdown`` is 0 and the rest NULL.
    """
    rows = priced(trades).where("symbol IS NOT NULL").select(
        "symbol", "price", "event_ts", "trade_id", utc_date("event_ts").alias("_day"),
        # the largest of these is the highest price, and of its trades the first
        F.struct("price", (-F.unix_micros("event_ts")).alias("ts"), (-F.col("trade_id")).alias("id")).alias("_high"))
    days = rows.groupBy("symbol", "_day").agg(F.max("_high").alias("_high"))
    earlier = days.select("symbol", "_day", F.max("_high").over(
        Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    today = Window.partitionBy("symbol", "_day").orderBy("event_ts", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    falls = rows.withColumn("_today", F.max("_high").over(today)).join(earlier, ["symbol", "_day"]).withColumn("_peak", F.greatest("_today", "_before"))
    share = 1 - F.col("price") / F.col("_peak.price")
    deepest = falls.groupBy("symbol").agg(F.max(F.struct(
        share.alias("drawdown"), (-F.unix_micros("event_ts")).alias("ts"), (-F.col("trade_id")).alias("id"),
        F.col("price").alias("trough_price"), F.col("_peak").alias("peak"))).alias("fall"))
    fell = F.col("fall.drawdown") > 0
    found = deepest.select(
        "symbol", "fall.drawdown", F.when(fell, F.timestamp_micros(-F.col("fall.peak.ts"))).alias("peak_ts"),
        F.when(fell, F.col("fall.peak.price")).alias("peak_price"), F.when(fell, F.timestamp_micros(-F.col("fall.ts"))).alias("trough_ts"),
        F.when(fell, F.col("fall.trough_price")).alias("trough_price"), (-F.col("fall.id")).alias("_id"))
    after = (F.col("event_ts") > F.col("trough_ts")) | ((F.col("event_ts") == F.col("trough_ts")) & (F.col("trade_id") > F.col("_id")))
    recovered = rows.join(found, "symbol").where(after & (F.col("price") >= F.col("peak_price"))).groupBy("symbol").agg(
        F.min("event_ts").alias("recovered_ts"))
    return found.drop("_id").join(recovered, "symbol", "left")


def daily_revenue_in_usd(trades: DataFrame) -> DataFrame:
    """Revenue per coin and day in USD, with trades in other currencies converted at rates that bitcoin prices imply.

    A currency's rate is the day's average bitcoin price in USD over that in the
    currency, or else the latest earlier rate. All is computed from one row per
    symbol and day.
    """
    parts = F.split("symbol", "/")
    valid = (F.size(parts) == 2) & (F.get(parts, F.lit(0)) != "") & (F.get(parts, F.lit(1)) != "")
    finite = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    daily = trades.where(F.col("event_date").isNotNull() & finite("price") & finite("qty") & valid).groupBy("symbol", "event_date").agg(
        F.sum(F.col("price") * F.col("qty")).alias("notional"), F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("trade_count")
    ).select("*", F.get(parts, F.lit(0)).alias("base"), F.get(parts, F.lit(1)).alias("quote"))
    bitcoin = daily.where("base = 'BTC'").select("quote", "event_date", (F.col("notional") / F.col("qty")).alias("price"))
    in_usd = bitcoin.where("quote = 'USD'").select("event_date", F.col("price").alias("usd"))
    rates = bitcoin.where("quote NOT IN ('USD', 'BTC')").join(in_usd, "event_date").select("quote", "event_date", (F.col("usd") / F.col("price")).alias("rate"))
    rates = rates.unionByName(in_usd.select(F.lit("BTC").alias("quote"), "event_date", F.col("usd").alias("rate")))
    # One row per currency and day: its rate if it has one, else the last before it.
    days = daily.select("quote", "event_date").distinct().join(rates, ["quote", "event_date"], "full")
    filled = F.last("rate", True).over(Window.partitionBy("quote").orderBy("event_date"))
    days = days.select("quote", "event_date", F.when(F.col("quote") == "USD", 1.0).otherwise(filled).alias("rate"))
    return daily.join(days, ["quote", "event_date"]).groupBy("base", "event_date").agg(
        F.sum(F.col("notional") * F.col("rate")).alias("usd_revenue"), F.sum("trade_count").alias("trade_count"),
        F.sum(F.when(F.col("rate").isNull(), F.col("trade_count")).otherwise(0)).alias("unconverted_count"))
