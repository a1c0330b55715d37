"""Jobs over a folder of stored tables, one per report or pipeline step.

Each job takes a Spark session and the folder holding the tables as
``<name>.parquet`` (``feed_frames``, ``trade_messages``, ``bronze_trades``,
``silver_trades``, ``table_commits``) and returns a DataFrame. Jobs that
write tables put them under a new folder below ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import clean, ingest, marts, metrics, prices, quality, repairs, reports, versions
from tradelake.plans import gold as gold_plan
from tradelake.plans import marts as mart_plan
from tradelake.plans import pipeline
from tradelake.session import scratch_path, scratch_root
from tradelake.sources import tables
from tradelake.streaming.alerts import alert_stream, read_alerts
from tradelake.streaming.bronze import bronze_stream
from tradelake.streaming.silver import read_bronze_stream, read_silver, silver_stream, start_silver
from tradelake.streaming.sources import publish_messages, read_messages, read_table_stream, run_to_end


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder by name."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds a stored table, be it one file or a folder of them; Spark streams a single file only by a pattern."""
    return f"{folder}/{name}[.]parquet"


def _silver(spark, folder):
    return table(spark, folder, "silver_trades")


def _bronze(spark, folder):
    return table(spark, folder, "bronze_trades")


# ---- ingest -----------------------------------------------------------------


def drop_non_json(spark: SparkSession, folder: str) -> DataFrame:
    """Socket frames that are valid JSON text."""
    return ingest.drop_non_json(table(spark, folder, "feed_frames"))


def filter_trade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Socket frames that are trade update or snapshot envelopes."""
    return ingest.filter_trade_events(table(spark, folder, "feed_frames"))


def publish_trade_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the accepted socket frames as unkeyed UTF-8 messages to a topic kept as files, and read it back."""
    topic, checkpoint = scratch_path(spark, "topic"), scratch_path(spark, "topic_checkpoint")
    schema = table(spark, folder, "feed_frames").schema
    frames = read_table_stream(spark, stream_path(folder, "feed_frames"), schema)
    run_to_end(publish_messages(ingest.frames_to_messages(frames), checkpoint, fmt="parquet", path=topic, trigger=None))
    return spark.read.parquet(topic)


def feed_health_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Socket frames per connection and hour by kind: invalid, trade, heartbeat, other."""
    return ingest.feed_health_by_hour(table(spark, folder, "feed_frames"))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages as raw text and broker time."""
    return ingest.decode_messages(table(spark, folder, "trade_messages"))


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages parsed into raw-table rows with one ingest time."""
    return ingest.parse_envelopes(ingest.decode_messages(table(spark, folder, "trade_messages")))


def trade_tape(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade of every broker message as text."""
    return ingest.trade_tape(table(spark, folder, "trade_messages"))


# ---- cleaning ---------------------------------------------------------------


def explode_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trade element of the raw table."""
    return clean.explode_trades(_bronze(spark, folder))


def conform_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trades flattened and typed."""
    return clean.conform_trades(clean.explode_trades(_bronze(spark, folder)))


def drop_malformed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trades with a trade id and a price."""
    return clean.drop_malformed(clean.conform_trades(clean.explode_trades(_bronze(spark, folder))))


def stamp_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed raw trades with event date and processing time."""
    return clean.clean_trades(_bronze(spark, folder))


def dedupe_latest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One raw trade per trade id, the latest ingested."""
    return clean.dedupe_latest(clean.clean_trades(_bronze(spark, folder)))


def _write_and_read(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, name)
    tables.overwrite_table(df, path)
    return spark.read.parquet(path)


def upsert_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table with the deduplicated raw trades merged in, written to a new location."""
    trades = clean.clean_trades(_bronze(spark, folder))
    merged = clean.upsert(_silver(spark, folder), clean.dedupe_latest(trades), source_keys=trades)
    return _write_and_read(merged, "silver_upserted")


def messages_clean_trades(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Broker messages to well-formed, stamped trades in one batch, before deduplication."""
    messages = table(spark, folder, "trade_messages")
    return clean.clean_trades(ingest.parse_envelopes(ingest.decode_messages(messages), now), now)


def messages_trades(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Broker messages to cleaned trades in one batch: parse, clean, one row per trade id."""
    return clean.dedupe_latest(messages_clean_trades(spark, folder, now))


def messages_to_silver_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: the whole broker topic upserted into the cleaned table, written to a new location."""
    trades = _write_and_read(messages_trades(spark, folder), "backfill_trades")
    return _write_and_read(clean.upsert(_silver(spark, folder), trades), "silver_backfill")


def summary_of_trades(trades: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The symbol summary mart computed from cleaned trades in one lazy plan: one scan, no join."""
    return marts.symbol_summary_from_rollup(metrics.minute_rollup(trades), now)


def messages_to_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The symbol summary mart straight from the broker topic, with no stored intermediate table."""
    return summary_of_trades(messages_trades(spark, folder))


# ---- aggregates -------------------------------------------------------------


def trade_notional(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trades with their unrounded notional value."""
    return metrics.with_notional(_silver(spark, folder).select("trade_id", "symbol", "price", "qty"))


def revenue_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per symbol and minute over all cleaned trades."""
    return metrics.revenue_per_minute(_silver(spark, folder))


def symbol_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol metrics over all cleaned trades."""
    return metrics.symbol_metrics(_silver(spark, folder))


def daily_symbol_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol metrics for each event date."""
    return metrics.daily_symbol_metrics(_silver(spark, folder))


def vwap_by_symbol_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price per symbol and minute."""
    return metrics.vwap_by_symbol_minute(_silver(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trades priced more than 5% away from their symbol's VWAP of the previous 15 minutes."""
    return metrics.price_outliers(_silver(spark, folder))


def top_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 largest cleaned trades by notional."""
    return metrics.top_trades(_silver(spark, folder))


def trade_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Candles of the cleaned trades per symbol for each minute, hour and day."""
    return prices.trade_candles(_silver(spark, folder))


def symbol_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of hourly returns of every two symbols."""
    return prices.symbol_correlations(_silver(spark, folder))


def price_after_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price change in the minute, hour and day after buys and after sells."""
    return prices.price_after_trades(_silver(spark, folder))


def symbol_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's deepest fall from an earlier price."""
    return prices.symbol_drawdowns(_silver(spark, folder))


def daily_revenue_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per coin and day, converted to USD."""
    return prices.daily_revenue_in_usd(_silver(spark, folder))


# ---- versions ---------------------------------------------------------------


def trade_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each trade, raw and cleaned, with its period."""
    return versions.trade_revisions(clean.well_formed_trades(_bronze(spark, folder)), _silver(spark, folder))


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trades on which the raw and the cleaned table disagree."""
    return versions.silver_reconciliation(dedupe_latest_trades(spark, folder), _silver(spark, folder))


# ---- staging and marts ------------------------------------------------------


def stg_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Staging view of the cleaned trades."""
    return marts.stg_trades(_silver(spark, folder))


def stg_revenue_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Staging view of revenue per minute."""
    return marts.stg_revenue_per_minute(metrics.revenue_per_minute(_silver(spark, folder)))


def stg_symbol_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Staging view of the symbol metrics."""
    return marts.stg_symbol_metrics(metrics.symbol_metrics(_silver(spark, folder)))


def revenue_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: total rounded revenue and first and last active minute."""
    return marts.revenue_span(stg_revenue_per_minute(spark, folder))


def symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The symbol summary mart over the cleaned trades, stored and read back."""
    return _write_and_read(summary_of_trades(_silver(spark, folder)), "symbol_summary")


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly volume mart over the cleaned trades, stored and read back."""
    return _write_and_read(marts.hourly_volume(stg_revenue_per_minute(spark, folder)), "hourly_volume")


def hourly_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly volume mart ranked newest hour first."""
    return reports.hourly_volume_report(hourly_volume(spark, folder))


# ---- reports ----------------------------------------------------------------


def top_trades_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest trades of the top-trades table, ranked."""
    return reports.top_trades_report(metrics.top_trades(_silver(spark, folder)))


def latest_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest revenue-per-minute rows, ranked."""
    return reports.latest_minutes(metrics.revenue_per_minute(_silver(spark, folder)))


def latest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest cleaned trades, ranked."""
    return reports.latest_trades(_silver(spark, folder))


def trades_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trades per symbol, in symbol order."""
    return reports.trades_per_symbol(_silver(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw and cleaned tables."""
    return reports.table_row_counts({"bronze": _bronze(spark, folder), "silver": _silver(spark, folder)})


def silver_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact distinct trade ids and symbols of the cleaned table."""
    return reports.distinct_counts(_silver(spark, folder), {"unique_trade_ids": "trade_id", "unique_symbols": "symbol"})


def bronze_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any three rows of the raw table's times, channel and type."""
    return reports.preview(_bronze(spark, folder), ["kafka_ts", "ingested_at", "channel", "type"], 3)


def symbol_metrics_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty rows of the symbol metrics."""
    df = metrics.symbol_metrics(_silver(spark, folder))
    return reports.preview(df, df.columns, 20)


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """The newest commits of the raw and cleaned tables."""
    return reports.table_history(table(spark, folder, "table_commits"))


def late_trade_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trades that reached the broker after the watermark delay."""
    return reports.late_trade_arrivals(_silver(spark, folder))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that yield no usable trade."""
    return reports.malformed_messages(_bronze(spark, folder))


def trade_id_symbol_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Trade ids seen under several symbols across raw and cleaned trades."""
    return reports.trade_id_symbol_conflicts(_bronze(spark, folder), _silver(spark, folder))


def broker_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Broker lag of the cleaned trades per symbol and hour."""
    return reports.broker_lag_by_hour(_silver(spark, folder))


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, stretches of 15 or more minutes without trades between two active minutes."""
    return reports.trading_gaps(_silver(spark, folder))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages published more than once."""
    return reports.repeated_messages(table(spark, folder, "trade_messages"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types that the raw messages really hold."""
    return repairs.schema_drift_report(_bronze(spark, folder))


# ---- data tests -------------------------------------------------------------


def tested_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The staging models and marts the data tests run on, computed from the cleaned table.

    The two per-symbol tables are finished from one per-symbol rollup, computed
    once and checkpointed (one row per symbol), so the several rules on them do
    not each rescan the trades.
    """
    scratch_root(spark)
    silver = _silver(spark, folder)
    rollup = metrics.minute_rollup(silver)
    per_symbol = marts.symbol_rollup(rollup).checkpoint()
    return {
        "stg_trades": marts.stg_trades(silver),
        "stg_revenue_per_minute": marts.stg_revenue_per_minute(metrics.revenue_from_rollup(rollup)),
        "stg_symbol_metrics": marts.stg_symbol_metrics(metrics.metrics_from_merged(per_symbol)),
        "symbol_summary": marts.summary_from_symbol_rollup(per_symbol),
        "hourly_volume": marts.hourly_volume(marts.stg_revenue_per_minute(metrics.revenue_from_rollup(rollup))),
    }


def unique_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values in the unique key columns."""
    return quality.unique_key_checks(tested_tables(spark, folder))


def not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the not-null columns."""
    return quality.not_null_checks(tested_tables(spark, folder))


def accepted_value_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Trade symbols and sides outside the accepted values."""
    return quality.accepted_value_checks({"stg_trades": stg_trades(spark, folder)})


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data test with its failure count."""
    return quality.quality_report(tested_tables(spark, folder))


def mart_row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the symbol summary mart and whether it is non-empty; an empty mart fails the run."""
    return mart_plan.mart_row_count_check(symbol_summary(spark, folder), raise_on_empty=True)


# ---- table maintenance and pipeline runs ------------------------------------


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned trades, replace that table with revenue per minute, read it back."""
    path = scratch_path(spark, "overwritten")
    silver = _silver(spark, folder)
    tables.overwrite_table(silver, path)
    tables.overwrite_table(metrics.revenue_per_minute(silver), path)
    return spark.read.parquet(path)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and replace the three aggregate tables; report their row counts."""
    base = scratch_path(spark, "gold")
    return gold_plan.build_gold(_silver(spark, folder), base, history=f"{base}/_commits")


def recover_dropped_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that plain parsing of the raw texts lost, merged into the cleaned table after all others."""
    found = _write_and_read(repairs.recovered_trades(_bronze(spark, folder)), "recovered")
    _write_and_read(clean.upsert(upsert_trades(spark, folder), clean.stamp_trades(found)), "silver_recovered")
    return found


def quarantine_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trades in standard spelling with the reasons to set them aside; aggregates and marts of the accepted ones are stored."""
    return mart_plan.build_from_accepted(_silver(spark, folder), scratch_path(spark, "accepted"))


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw trades into the cleaned table and bring the stored revenue per minute up to date."""
    before = _silver(spark, folder)
    revenue = _write_and_read(metrics.revenue_per_minute(before), "revenue_per_minute")
    arrivals = _write_and_read(dedupe_latest_trades(spark, folder), "arrivals")
    merged = _write_and_read(clean.upsert(before, arrivals), "silver_merged")
    return gold_plan.refresh_revenue(before, arrivals, merged, revenue, scratch_path(spark, "revenue_refreshed"))


def mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the aggregate tables, then views and marts, and return the data-test report."""
    base = scratch_path(spark, "warehouse")
    silver = _silver(spark, folder)
    history = f"{base}/_commits"
    gold_plan.build_gold(silver, f"{base}/gold", history=history)
    revenue = spark.read.parquet(f"{base}/gold/revenue_per_minute")
    metrics_table = spark.read.parquet(f"{base}/gold/symbol_metrics")
    return mart_plan.refresh_marts(silver, revenue, metrics_table, f"{base}/marts", history=history)


# ---- streams ----------------------------------------------------------------


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the broker topic into a new raw table until all messages are read; return the table."""
    out, checkpoint = scratch_path(spark, "bronze"), scratch_path(spark, "bronze_checkpoint")
    messages = read_messages(spark, stream_path(folder, "trade_messages"), fmt="parquet")
    run_to_end(bronze_stream(messages, out, checkpoint, trigger=None))
    return spark.read.parquet(out)


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw table into the cleaned table, starting from the stored cleaned trades."""
    out, checkpoint = scratch_path(spark, "silver"), scratch_path(spark, "silver_checkpoint")
    start_silver(_silver(spark, folder), out)
    bronze = read_bronze_stream(spark, stream_path(folder, "bronze_trades"))
    run_to_end(silver_stream(bronze, out, checkpoint, trigger=None))
    return read_silver(spark, out)


def feed_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole system over the socket frames, all tables starting empty: rows and commits of every stored table."""
    frames = read_table_stream(spark, stream_path(folder, "feed_frames"), table(spark, folder, "feed_frames").schema)
    return pipeline.feed_to_marts(frames, scratch_path(spark, "feed"))


def price_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the broker topic as a stream and return the final state of all alerts."""
    out = scratch_path(spark, "alerts")
    messages = read_messages(spark, stream_path(folder, "trade_messages"), fmt="parquet")
    run_to_end(alert_stream(messages, out, f"{out}_checkpoint", trigger=None))
    return read_alerts(spark, out)
