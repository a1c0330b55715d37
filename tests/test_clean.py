"""Cleaning: conform, malformed filter, latest-wins dedupe and upsert laws."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tradelake.operators import clean
from tradelake.schemas import SILVER

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)


def silver_row(trade_id, symbol="BTC/USD", price=1.0, qty=1.0, ingested=T0, kafka=T0, side="buy", ts=T0):
    return (trade_id, symbol, price, qty, "limit", side, ts, kafka, ingested, ts.date() if ts else None, T0)


def test_conform_reads_wire_time_and_keeps_odd_values(spark):
    bronze = spark.createDataFrame(
        [("x", T0, T0, "trade", "update", [("BTC/USD", 1.0, None, None, " Sell", 1, "2026-09-14T12:34:56.789012Z"),
                                           (None, None, 2.0, "limit", "buy", None, "junk"), None])],
        "json_str string, kafka_ts timestamp, ingested_at timestamp, channel string, type string, "
        "data array<struct<symbol:string,price:double,qty:double,ord_type:string,side:string,trade_id:bigint,timestamp:string>>",
    )
    rows = clean.conform_trades(clean.explode_trades(bronze)).collect()
    assert len(rows) == 3
    assert rows[0].event_ts == dt.datetime(2026, 9, 14, 12, 34, 56, 789012) and rows[0].side == " Sell"
    assert rows[1].event_ts is None and rows[2].trade_id is None
    kept = clean.drop_malformed(clean.conform_trades(clean.explode_trades(bronze))).collect()
    assert [r.trade_id for r in kept] == [1]


def test_drop_malformed_keeps_nan_zero_negative(spark):
    df = spark.createDataFrame(
        [(1, float("nan")), (2, 0.0), (3, -1.0), (None, 1.0), (4, None)], "trade_id bigint, price double"
    )
    assert sorted(r.trade_id for r in clean.drop_malformed(df).collect()) == [1, 2, 3]


def test_dedupe_latest_order(spark):
    later = T0 + dt.timedelta(seconds=10)
    rows = [
        silver_row(1, price=1.0, ingested=T0),
        silver_row(1, price=2.0, ingested=later),                       # latest ingested wins
        silver_row(2, price=1.0, kafka=T0),
        silver_row(2, price=2.0, kafka=later),                          # then latest broker time
        silver_row(3, symbol=None, price=9.0),
        silver_row(3, symbol="ETH/USD", price=1.0),                     # NULL symbol is lowest
        silver_row(4, price=float("nan")),                              # NaN price is highest
        silver_row(4, price=1e300),
        silver_row(5, symbol="BTC/USD"),
        silver_row(5, symbol="btc/usd"),                                # greater text wins
    ]
    df = spark.createDataFrame(rows, SILVER)
    got = {r.trade_id: r for r in clean.dedupe_latest(df).collect()}
    assert got[1].price == 2.0 and got[2].price == 2.0 and got[3].symbol == "ETH/USD"
    assert got[4].price != got[4].price and got[5].symbol == "btc/usd"


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([silver_row(1, price=1.0), silver_row(2, price=2.0)], SILVER)
    source = spark.createDataFrame([silver_row(2, price=20.0), silver_row(3, price=30.0)], SILVER)
    merged = {r.trade_id: r.price for r in clean.upsert(target, source).collect()}
    assert merged == {1: 1.0, 2: 20.0, 3: 30.0}
    assert clean.upsert(None, source).count() == 2


ids = st.lists(st.integers(min_value=1, max_value=30), max_size=25)


@settings(max_examples=6, deadline=None)
@given(target_ids=ids, source_ids=ids)
def test_upsert_laws(spark, target_ids, source_ids):
    target = spark.createDataFrame([silver_row(i, price=1.0) for i in set(target_ids)], SILVER)
    source = spark.createDataFrame([silver_row(i, price=2.0) for i in set(source_ids)], SILVER)
    once = clean.upsert(target, source)
    twice = clean.upsert(once, source)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len(set(target_ids)) + len(set(source_ids) - set(target_ids))
    assert once.select("trade_id").distinct().count() == once.count()


def test_stamp_uses_utc_date_whatever_the_session_zone(spark):
    instant = dt.datetime(2026, 9, 2, 2, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,), (None,)], "event_ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dates = [r.event_date for r in clean.stamp_trades(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dates == [dt.date(2026, 9, 2), None]


def test_one_id_under_two_symbols(spark):
    later = T0 + dt.timedelta(seconds=5)
    df = spark.createDataFrame([silver_row(7, symbol="BTC/USD", ingested=T0), silver_row(7, symbol="ETH/USD", ingested=later)], SILVER)
    assert [r.symbol for r in clean.dedupe_latest(df).collect()] == ["ETH/USD"]
    both = clean.dedupe_latest(df, keys=("symbol", "trade_id")).collect()
    assert sorted(r.symbol for r in both) == ["BTC/USD", "ETH/USD"]
