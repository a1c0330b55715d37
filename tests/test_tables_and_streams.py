"""Table writes, history, the gold build and the cleaned-table stream on hand-made batches."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tradelake.operators import metrics
from tradelake.plans import gold
from tradelake.schemas import BRONZE, SILVER
from tradelake.session import scratch_path
from tradelake.sources import tables

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)


def test_overwrite_refuses_its_own_input_and_replaces_schema(spark):
    path = scratch_path(spark, "t")
    tables.overwrite_table(spark.range(5), path)
    with pytest.raises(ValueError):
        tables.overwrite_table(spark.read.parquet(path).selectExpr("id * 2 AS id"), path)
    assert spark.read.parquet(path).count() == 5
    blank = scratch_path(spark, "t with blank") + "/a b%20c"
    spark.range(5).write.parquet(blank)
    plain = blank.removeprefix("file:")
    for name in (blank, os.path.relpath(plain), plain + "/../a b%20c/"):
        with pytest.raises(ValueError):
            tables.overwrite_table(spark.read.parquet(blank), name)
    assert spark.read.parquet(blank).count() == 5
    tables.overwrite_table(spark.createDataFrame([("x",)], "name string"), path)
    assert spark.read.parquet(path).columns == ["name"]


def test_append_with_new_column_reads_null_for_old_rows(spark):
    path = scratch_path(spark, "evolve")
    tables.append_table(spark.createDataFrame([(1,)], "a int"), path)
    tables.append_table(spark.createDataFrame([(2, "v2")], "a int, feed string"), path)
    rows = sorted(tables.read_table(spark, path, merge_schema=True).select("a", "feed").collect())
    assert [tuple(r) for r in rows] == [(1, None), (2, "v2")]


def test_compaction_writes_fewer_files_elsewhere(spark):
    src, dst = scratch_path(spark, "small"), scratch_path(spark, "big")
    spark.range(1000).repartition(12).write.parquet(src)
    spark.conf.set("spark.sql.files.minPartitionNum", "64")  # as on a cluster with many cores
    try:
        tables.compact_table(spark, src, dst)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(spark.read.parquet(dst).inputFiles()) == 1
    assert sorted(spark.read.parquet(dst).collect()) == sorted(spark.range(1000).collect())
    with pytest.raises(ValueError):
        tables.compact_table(spark, src, src)


def test_commit_history_counts_versions_per_table(spark):
    path = scratch_path(spark, "history")
    for table in ["silver", "silver", "bronze"]:
        tables.record_commit(spark, path, table, "WRITE")
    got = sorted((r.table_name, r.version) for r in spark.read.parquet(path).collect())
    assert got == [("bronze", 0), ("silver", 0), ("silver", 1)]


def test_stream_history_records_each_batch_once(spark):
    path = scratch_path(spark, "history")
    tables.record_commit(spark, path, "silver", "WRITE")
    for batches in ((0, 1, 1), (1, 2)):  # the second run delivers the last batch again
        log = tables.StreamHistory(spark, path, "silver", "/checkpoint")
        for n in batches:
            log.record(n, "MERGE", {"numTargetRowsInserted": n})
    tables.StreamHistory(spark, path, "silver", "/another").record(0, "MERGE", {})
    got = sorted((r.version, r.operation) for r in tables.read_history(spark, path).collect())
    assert got == [(0, "WRITE"), (1, "MERGE"), (2, "MERGE"), (3, "MERGE"), (4, "MERGE")]


def test_a_failed_overwrite_leaves_the_old_rows(spark):
    path = scratch_path(spark, "t")
    tables.overwrite_table(spark.range(5), path)
    broken = spark.range(0, 100, 1, 4).withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("broken off"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="broken off"):
        tables.overwrite_table(broken, path)
    assert spark.read.parquet(path).count() == 5


def silver_rows(*ids):
    return [(i, "BTC/USD", 1.0, 1.0, "limit", "buy", T0, T0, T0, T0.date(), T0) for i in ids]


def test_gold_build_skips_empty_and_counts_rows(spark):
    base = scratch_path(spark, "gold")
    empty = spark.createDataFrame([], SILVER)
    assert gold.build_gold(empty, base).count() == 0
    assert not os.path.exists(base)
    out = {r.table_name: r.row_count for r in gold.build_gold(spark.createDataFrame(silver_rows(1, 2, 3), SILVER), base).collect()}
    assert out == {"revenue_per_minute": 1, "symbol_metrics": 1, "top_trades": 3}
    assert len({r.gold_processed_at for r in spark.read.parquet(f"{base}/top_trades").collect()}) == 1


def bronze_batch(*trades, ingested):
    data = [(s, p, 1.0, "limit", "buy", i, ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")) for i, s, p, ts in trades]
    return [("{}", ingested, ingested, "trade", "update", data)]


def test_revenue_overwrite_round_trip(spark):
    path = scratch_path(spark, "rpm")
    silver = spark.createDataFrame(silver_rows(1, 2), SILVER)
    tables.overwrite_table(silver, path)
    tables.overwrite_table(metrics.revenue_per_minute(silver), path)
    assert spark.read.parquet(path).columns[:3] == ["symbol", "minute", "notional_volume"]


def test_materialize_views_and_tables(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    assert tables.materialize(df, "tmp_model_view", "view").count() == 1
    assert spark.table("tmp_model_view").columns == ["id", "name"]
    path = scratch_path(spark, "model")
    assert tables.materialize(df, "tmp_model_table", "table", path=path).collect() == df.collect()
    with pytest.raises(ValueError):
        tables.materialize(df, "x", "index")


def test_ordered_report_and_skip_if_empty(spark):
    from tradelake.operators import quality, reports

    df = spark.createDataFrame([("B", T0), (None, T0), ("A", None)], "symbol string, hour timestamp")
    assert [r.symbol for r in reports.ordered_report(df, "hourly_volume").collect()] == [None, "B", "A"]
    assert quality.skip_if_empty(df.limit(0), "test") and not quality.skip_if_empty(df, "test")


def test_compaction_records_optimize_and_empty_mart_fails(spark):
    from tradelake.plans import marts as mart_plan

    src, dst, hist = scratch_path(spark, "small"), scratch_path(spark, "big"), scratch_path(spark, "hist")
    spark.range(100).repartition(5).write.parquet(src)
    tables.compact_table(spark, src, dst, history=hist, table_name="silver")
    commit = spark.read.parquet(hist).first()
    assert (commit.table_name, commit.operation, commit.version) == ("silver", "OPTIMIZE", 0)
    empty = spark.createDataFrame([], "symbol string")
    assert mart_plan.mart_row_count_check(empty).first().passed is False
    with pytest.raises(mart_plan.DataTestFailure):
        mart_plan.mart_row_count_check(empty, raise_on_empty=True)
