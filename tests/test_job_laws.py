"""Laws of the jobs that have no SQL statement: stream equals batch, round trips, counts and previews."""

import pytest
from pyspark.sql import functions as F

from tradelake.operators import clean
from tradelake.plans import jobs


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_stream_equals_batch_parse(spark, sf001):
    streamed = jobs.bronze_ingest(spark, sf001).drop("ingested_at")
    batch = jobs.parse_envelopes(spark, sf001).drop("ingested_at")
    assert same_rows(streamed, batch)
    assert streamed.columns == ["json_str", "kafka_ts", "channel", "type", "data"]


def test_silver_stream_equals_batch_upsert(spark, sf001):
    streamed = jobs.silver_upsert(spark, sf001).drop("silver_processed_at")
    batch = jobs.upsert_trades(spark, sf001).drop("silver_processed_at")
    assert same_rows(streamed, batch)
    assert streamed.select("trade_id").distinct().count() == streamed.count()


def test_upsert_count_law(spark, sf001):
    target = spark.read.parquet(f"{sf001}/silver_trades.parquet")
    source = jobs.dedupe_latest_trades(spark, sf001)
    merged = jobs.upsert_trades(spark, sf001)
    new_ids = source.join(target, "trade_id", "left_anti").count()
    assert merged.count() == target.count() + new_ids
    again = clean.upsert(merged, source).drop("silver_processed_at")
    assert same_rows(again, merged.drop("silver_processed_at"))


def test_backfill_keeps_untouched_target_rows(spark, sf001):
    target = spark.read.parquet(f"{sf001}/silver_trades.parquet")
    trades = jobs.messages_trades(spark, sf001)
    merged = jobs.messages_to_silver_backfill(spark, sf001)
    untouched = target.join(trades.select("trade_id"), "trade_id", "left_anti")
    assert same_rows(merged.join(untouched.select("trade_id"), "trade_id", "left_semi"), untouched)
    assert merged.count() == untouched.count() + trades.count()


def test_overwrite_leaves_only_the_new_result(spark, sf001):
    out = jobs.overwrite_table(spark, sf001).drop("gold_processed_at")
    assert same_rows(out, jobs.revenue_per_minute(spark, sf001).drop("gold_processed_at"))


def test_previews_are_taken_from_the_tables(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_trades.parquet").select("kafka_ts", "ingested_at", "channel", "type")
    preview = jobs.bronze_preview(spark, sf001)
    assert preview.count() == 3 and preview.exceptAll(bronze).count() == 0
    metrics = jobs.symbol_metrics(spark, sf001).drop("gold_processed_at")
    sm = jobs.symbol_metrics_preview(spark, sf001).drop("gold_processed_at")
    assert sm.count() == min(20, metrics.count()) and sm.distinct().count() == sm.count()
    assert sm.exceptAll(metrics).count() == 0


def test_gold_build_counts_match_the_queries(spark, sf001):
    counts = {r.table_name: r.row_count for r in jobs.gold_build(spark, sf001).collect()}
    assert counts == {
        "revenue_per_minute": jobs.revenue_per_minute(spark, sf001).count(),
        "symbol_metrics": jobs.symbol_metrics(spark, sf001).count(),
        "top_trades": 100,
    }


def test_mart_refresh_reports_like_the_quality_report(spark, sf001):
    assert same_rows(jobs.mart_refresh(spark, sf001), jobs.quality_report(spark, sf001))


def test_summary_from_messages_has_the_cleaned_symbols(spark, sf001):
    summary = jobs.messages_to_symbol_summary(spark, sf001)
    trades = jobs.messages_trades(spark, sf001)
    assert summary.count() == trades.select(F.struct("symbol")).distinct().count()
    assert summary.agg(F.sum("trade_count")).first()[0] == trades.count()
