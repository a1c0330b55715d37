"""Alerts on fast price moves, raised while the broker topic is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.clean import well_formed_trades
from tradelake.operators.ingest import decode_messages, parse_envelopes
from tradelake.operators.prices import priced
from tradelake.streaming.sources import trigger_args

#: Just below half a percent, so that an exact half counts in spite of rounding.
LEAST_MOVE = 0.004999999
ALERT = "symbol string, window_start timestamp, low_price double, high_price double, move double, direction string"


def price_moves(trades: DataFrame, length: str = "5 minutes", every: str = "1 minute") -> DataFrame:
    """Lowest and highest price per symbol and sliding window of event time, and which of them came first.

    Only extremes are kept per window, so repeats and order of trades do not
    matter. ``trades`` may be a stream.
    """
    at = F.unix_micros("event_ts")
    found = priced(trades).where("symbol IS NOT NULL").groupBy("symbol", F.window("event_ts", length, every)).agg(
        F.min(F.struct("price", at.alias("at"))).alias("low"), F.max(F.struct("price", (-at).alias("at"))).alias("high"))
    return found.select(
        "symbol", F.col("window.start").alias("window_start"), F.col("low.price").alias("low_price"), F.col("high.price").alias("high_price"),
        (F.col("high.price") / F.col("low.price") - 1).alias("move"),
        F.when(-F.col("high.at") > F.col("low.at"), "rise").otherwise("fall").alias("direction"))


def alert_stream(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = "10 seconds", least_move: float = LEAST_MOVE) -> StreamingQuery:
    """Write an alert to ``path`` as soon as a symbol's price moves far enough within a window, and again when the alert changes.

    Late trades count however late they are, so all windows stay in the stream's
    state: one small row per symbol and minute with trades. Keep it in the RocksDB
    state store, and start a new checkpoint when old windows need no more watching.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(F.col("move") > least_move)
        alerts.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (
        price_moves(well_formed_trades(parse_envelopes(decode_messages(messages))))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(trigger))
        .start()
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The latest state of every alert."""
    written = spark.read.schema(f"{ALERT}, batch_id long").parquet(path)
    state = F.struct("batch_id", "low_price", "high_price", "move", "direction")
    return written.groupBy("symbol", "window_start").agg(F.max(state).alias("last")).select(
        "symbol", "window_start", "last.low_price", "last.high_price", "last.move", "last.direction")
