"""Declared schemas, and distinct counts that treat NULL as a value."""

from pyspark.sql import types as T

from tradelake import schemas
from tradelake.operators import reports


def test_wire_and_table_schemas():
    assert [f.name for f in schemas.TRADE.fields] == ["symbol", "price", "qty", "ord_type", "side", "trade_id", "timestamp"]
    assert schemas.TRADE["trade_id"].dataType == T.LongType() and schemas.TRADE["price"].dataType == T.DoubleType()
    assert all(f.nullable for f in schemas.TRADE.fields + schemas.ENVELOPE.fields)
    assert [f.name for f in schemas.BRONZE.fields] == ["json_str", "kafka_ts", "ingested_at", "channel", "type", "data"]
    assert list(schemas.SILVER_COLUMNS) == [
        "trade_id", "symbol", "price", "qty", "ord_type", "side",
        "event_ts", "kafka_ts", "ingested_at", "event_date", "silver_processed_at",
    ]


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(1, "A"), (2, None), (2, None), (None, "a"), (3, "A ")], "trade_id bigint, symbol string")
    r = reports.distinct_counts(df, {"unique_trade_ids": "trade_id", "unique_symbols": "symbol"}).first()
    assert (r.total_rows, r.unique_trade_ids, r.unique_symbols) == (5, 4, 4)


def test_command_line_lists_jobs(capsys):
    from tradelake.__main__ import job_names, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "symbol_summary" in listed and "table" not in listed


def test_command_line_writes_a_job_result(spark, sf0001):
    from tradelake.__main__ import main
    from tradelake.plans import jobs
    from tradelake.session import scratch_path

    out = scratch_path(spark, "cli")
    assert main(["trades_per_symbol", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.exceptAll(jobs.trades_per_symbol(spark, sf0001)).count() == 0
    assert written.count() == jobs.trades_per_symbol(spark, sf0001).count()
