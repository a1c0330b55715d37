"""Hot keys: one trade id repeated thousands of times and one symbol with most of the trades."""

import datetime as dt

from pyspark.sql import functions as F

from tradelake.operators import clean, metrics, reports
from tradelake.schemas import BRONZE, SILVER

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)


def test_hot_keys_give_exact_results(spark):
    n = 6000
    ids = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).alias("trade_id"),   # id 1: half the rows, plus itself
        F.when(F.col("id") % 3 == 0, F.lit("B")).otherwise(F.lit("A")).alias("symbol"),   # A: two thirds
        (F.col("id") % 100 + 1).cast("double").alias("price"),
        F.lit(0.5).alias("qty"),
        F.lit("limit").alias("ord_type"),
        F.when(F.col("id") % 4 == 0, "sell").otherwise("buy").alias("side"),
        F.timestamp_seconds(F.lit(int(T0.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("id") % 120).alias("event_ts"),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("id")).alias("kafka_ts"),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("id")).alias("ingested_at"),
        F.lit(None).cast("date").alias("event_date"),
        F.lit(None).cast("timestamp").alias("silver_processed_at"),
    ).repartition(16)
    df = spark.createDataFrame(ids.rdd, SILVER)

    deduped = clean.dedupe_latest(df)
    hot = deduped.where(F.col("trade_id") == 1).collect()
    assert len(hot) == 1 and hot[0].kafka_ts == max(r.kafka_ts for r in df.where("trade_id = 1").collect())
    assert deduped.count() == df.select("trade_id").distinct().count()

    got = {r.symbol: r for r in metrics.symbol_metrics(df).collect()}
    pdf = df.toPandas()
    for sym, group in pdf.groupby("symbol"):
        assert got[sym].trade_count == len(group)
        assert abs(got[sym].notional_volume - float((group.price * group.qty).sum())) < 1e-6
        assert got[sym].buy_count == int((group.side == "buy").sum())

    no_raw = spark.createDataFrame([], BRONZE)
    conflicts = {r.trade_id: r for r in reports.trade_id_symbol_conflicts(no_raw, df).collect()}
    assert list(conflicts) == [1] and conflicts[1].symbols == ["A", "B"] and conflicts[1].rows == n // 2 + 1
