"""Versions of trades over time, and differences between the raw and the cleaned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.clean import LATEST_FIRST, dedupe_latest

#: What makes two deliveries of a trade different.
VALUES = ("symbol", "price", "qty", "ord_type", "side", "event_ts")


def trade_revisions(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every version of each trade with the period in which it was current.

    ``raw`` and ``cleaned`` are trades with an id and a price. Of deliveries that
    were ingested at one moment, the one that would win in the cleaned table
    counts. A version begins where a delivery differs from the one before it;
    NULLs are equal, and so are NaNs. The current version has no ``valid_to``.
    """
    columns = ["trade_id", *VALUES, "kafka_ts", "ingested_at"]
    pooled = raw.select(*columns).unionByName(cleaned.select(*columns))
    counted = dedupe_latest(pooled, ("trade_id", "ingested_at"), [c for c in LATEST_FIRST if c != "ingested_at"])
    in_order = Window.partitionBy("trade_id").orderBy("ingested_at")
    same = F.lag(F.lit(True)).over(in_order).isNotNull()
    for c in VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    starts = counted.withColumn("_same", same).where("NOT _same")
    return starts.select(
        "trade_id", F.row_number().over(in_order).cast("bigint").alias("version"), *VALUES,
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_order).alias("valid_to"))


def silver_reconciliation(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Trades on which the raw and the cleaned table disagree; both have one row per trade id.

    ``status`` is ``missing`` (only raw), ``unsourced`` (only cleaned) or
    ``different``, with the names of the ``differences``. NULLs are equal, and so
    are NaNs; all else compares exactly.
    """
    side = lambda df, name: df.select("trade_id", F.struct(*VALUES, "ingested_at").alias(name))
    both = side(raw, "raw").join(side(cleaned, "cleaned"), "trade_id", "full")
    differing: list[Column] = [F.when(~F.col(f"raw.{c}").eqNullSafe(F.col(f"cleaned.{c}")), F.lit(c)) for c in VALUES]
    differences = F.array_compact(F.array(*differing))
    status = F.when(F.col("cleaned").isNull(), "missing").when(F.col("raw").isNull(), "unsourced").when(F.size(differences) > 0, "different")
    return both.select(
        "trade_id", status.alias("status"), F.when(status == "different", differences).alias("differences"),
        F.col("raw.ingested_at").alias("raw_ingested_at"), F.col("cleaned.ingested_at").alias("cleaned_ingested_at"),
    ).where("status IS NOT NULL")
