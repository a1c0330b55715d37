"""From the raw table to the cleaned (silver) table: flatten, type, filter, dedupe, upsert."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.time import parse_wire_timestamp, run_time, utc_date

# Latest-wins order for one trade id: newest raw batch first, then newest broker
# time, then the other columns so that the choice never depends on partitioning.
LATEST_FIRST = ("ingested_at", "kafka_ts", "symbol", "price", "qty", "ord_type", "side", "event_ts")


def explode_trades(bronze: DataFrame) -> DataFrame:
    """One row per element of ``data``; NULL or empty arrays give none, a NULL element one NULL trade."""
    return bronze.select("kafka_ts", "ingested_at", F.explode("data").alias("trade"))


def conform_trades(exploded: DataFrame, *more: str) -> DataFrame:
    """Flatten to typed columns and read the wire timestamp as ``event_ts`` (NULL when unparsable); ``more`` names columns to keep."""
    t = F.col("trade")
    return exploded.select(
        t.getField("trade_id").alias("trade_id"),
        t.getField("symbol").alias("symbol"),
        t.getField("price").alias("price"),
        t.getField("qty").alias("qty"),
        t.getField("ord_type").alias("ord_type"),
        t.getField("side").alias("side"),
        parse_wire_timestamp(t.getField("timestamp")).alias("event_ts"),
        "kafka_ts",
        "ingested_at",
        *more,
    )


def drop_malformed(trades: DataFrame) -> DataFrame:
    """Drop trades without ``trade_id`` or ``price``; NaN, zero and negative prices stay."""
    return trades.where(F.col("trade_id").isNotNull() & F.col("price").isNotNull())


def well_formed_trades(bronze: DataFrame) -> DataFrame:
    """Raw rows to typed trades that have an id and a price.

    Rows without trades give one NULL trade here, which is dropped again. For a
    plain ``explode``, Spark adds filters on ``data``, and over messages that are
    parsed in the same plan each of them would parse the text once more.
    """
    trades = bronze.select("kafka_ts", "ingested_at", F.explode_outer("data").alias("trade"))
    return drop_malformed(conform_trades(trades))


def stamp_trades(trades: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Add ``event_date`` (UTC date of ``event_ts``) and ``silver_processed_at``."""
    return trades.withColumns(
        {"event_date": utc_date("event_ts"), "silver_processed_at": run_time(now)}
    )


def clean_trades(bronze: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Raw rows to stamped, well-formed trades: explode, conform, drop malformed, stamp."""
    return stamp_trades(well_formed_trades(bronze), now)


def dedupe_latest(
    df: DataFrame,
    keys: Sequence[str] = ("trade_id",),
    order_by: Sequence[str] = LATEST_FIRST,
) -> DataFrame:
    """Keep one row per key: the first in ``order_by``, each column descending, NULL lowest, NaN highest.

    ``row_number() == 1`` lets Spark keep only the best row per key within each
    input partition before the shuffle, so a key repeated millions of times
    moves one row per partition, not all of its copies.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str] = ("trade_id",),
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Equi-merge ``source`` into ``target``: a match replaces the whole row, new keys are inserted.

    Nothing is deleted; columns the source lacks are NULL. ``source`` must hold
    one row per key. With no target the result is the source. ``source_keys``
    may give the same key set more cheaply, for instance before deduplication;
    repeats in it do not matter. Spark decides at run time, from the measured
    size of the keys, whether to broadcast them for the anti join.
    """
    if target is None:
        return source
    key_set = (source if source_keys is None else source_keys).select(*keys)
    kept = target.join(key_set, list(keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)
