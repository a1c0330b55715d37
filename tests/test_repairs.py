"""Undeclared fields, recovered trades, quarantine and alerts on hand-made messages; all of them are made up for the tests."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from tradelake.operators import repairs
from tradelake.operators.clean import well_formed_trades
from tradelake.plans import jobs
from tradelake.plans import marts as mart_plan
from tradelake.schemas import SILVER
from tradelake.session import scratch_path
from tradelake.streaming import alerts

T0 = dt.datetime(2026, 9, 1, 10)


def test_plain_parsing_loses_no_trade_that_the_repairs_keep_unrepaired(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_trades.parquet")
    columns = ["trade_id", "symbol", "price", "event_ts", "kafka_ts"]
    kept = repairs.repaired_trades(bronze).where("NOT repaired").select(*columns)
    plain = well_formed_trades(bronze).select(*columns)
    assert kept.exceptAll(plain).count() == 0
    assert jobs.recover_dropped_trades(spark, sf001).count() > 0


def silver(spark, *trades):
    return spark.createDataFrame([(i, s, 1.0, 1.0, "limit", side, T0, T0, T0, T0.date(), T0) for i, s, side in trades], SILVER)


def test_accepted_trades_pass_every_data_test(spark):
    base = scratch_path(spark, "accepted")
    trades = silver(spark, (1, "btc／usd　", " BUY"), (2, None, "sell"), (3, "XRP/USD", "hold"), (4, "ETH/USD", None), (5, "ſol/usd", "buy"))
    got = {r.trade_id: (r.symbol, r.side, r.reasons) for r in mart_plan.build_from_accepted(trades, base).collect()}
    assert got == {1: ("BTC/USD", "buy", []), 2: (None, "sell", ["symbol_missing"]), 4: ("ETH/USD", None, []),
                   3: ("XRP/USD", "hold", ["symbol_not_accepted", "side_not_accepted"]), 5: ("ſOL/USD", "buy", ["symbol_not_accepted"])}
    assert all(r.passed for r in spark.read.parquet(f"{base}/quality_report").collect())
    aside = {r.trade_id: r.symbol for r in spark.read.parquet(f"{base}/quarantine").collect()}
    assert aside == {2: None, 3: "XRP/USD", 5: "ſol/usd"}
    none = mart_plan.build_from_accepted(silver(spark, (1, "X", "buy")), scratch_path(spark, "none-accepted"))
    assert [r.reasons for r in none.collect()] == [["symbol_not_accepted"]]


def by_looking_at_every_window(trades):
    windows = defaultdict(list)
    for symbol, price, ts in trades:
        for k in range(5):
            windows[symbol, ts.replace(second=0, microsecond=0) - dt.timedelta(minutes=k)].append((price, ts))
    out = set()
    for (symbol, start), found in windows.items():
        low, high = min(p for p, _ in found), max(p for p, _ in found)
        if high / low - 1 > 0.004999999:
            first = {p: min(ts for q, ts in found if q == p) for p in (low, high)}
            out.add((symbol, start, low, high, "rise" if first[low] < first[high] else "fall"))
    return out


def test_alerts_equal_looking_at_every_window(spark, sf001):
    got = {(r.symbol, r.window_start, r.low_price, r.high_price, r.direction) for r in jobs.price_move_alerts(spark, sf001).collect()}
    trades = jobs.messages_clean_trades(spark, sf001).where("symbol IS NOT NULL AND event_ts IS NOT NULL AND price > 0 AND price < double('inf')")
    want = by_looking_at_every_window([(r.symbol, r.price, r.event_ts) for r in trades.select("symbol", "price", "event_ts").collect()])
    assert got == want and len(got) > 100
