"""Aggregates and marts on hand-made trades, and invariants that must not depend on partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tradelake.operators import marts, metrics, reports

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)
SCHEMA = "symbol string, price double, qty double, side string, trade_id bigint, event_ts timestamp"

MIXED = [
    ("LTC/EUR", 64.0, 0.25, "sell", 11, T0),        # 16
    ("LTC/EUR", 80.0, 0.5, "buy", 12, T0),          # 40
    ("LTC/EUR", 72.0, 1.25, "sell", 13, T0),        # 90
    ("DOGE/USD", 0.0000123, 0.0001, "buy", 14, T0),
    ("DOGE/USD", 0.0000123, 0.0002, "buy", 15, T0),
    ("XAU/USD", 4.0e6, 3.0e4, "sell", 16, T0),      # beyond 1e11
    ("XAU/USD", 4.0e6, 1.0e4, "buy", 17, T0),
]


def test_symbol_metrics_worked_out_by_hand(spark):
    trades = spark.createDataFrame(MIXED, SCHEMA)
    raw = {r.symbol: r for r in metrics.symbol_metrics(trades).collect()}
    assert abs(raw["DOGE/USD"].vwap / 0.0000123 - 1) < 1e-12 and raw["DOGE/USD"].buy_sell_ratio is None
    assert (raw["XAU/USD"].notional_volume, raw["XAU/USD"].vwap) == (1.6e11, 4.0e6)
    ltc = {r.symbol: r for r in marts.stg_symbol_metrics(metrics.symbol_metrics(trades)).collect()}["LTC/EUR"]
    assert (ltc.trade_count, ltc.notional_volume, ltc.total_qty, ltc.vwap) == (3, 146.0, 2.0, 73.0)
    assert (ltc.buy_count, ltc.sell_count, ltc.buy_sell_ratio) == (1, 2, 0.5)


def test_ratio_is_null_without_sells_and_odd_sides_count_in_neither(spark):
    rows = [("BTC/USD", 1.0, 1.0, s, i, T0) for i, s in enumerate(["buy", "Buy", "SELL", " sell", None, "buy"])]
    r = metrics.symbol_metrics(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.trade_count, r.buy_count, r.sell_count, r.buy_sell_ratio) == (6, 2, 0, None)


def test_notional_is_price_times_quantity(spark):
    df = metrics.with_notional(spark.createDataFrame([(0.5, 6.0), (-2.0, 0.75), (3.0, None)], "price double, qty double"))
    assert [r.notional for r in df.collect()] == [3.0, -1.5, None]


def test_nulls_nan_and_zero_volume(spark):
    rows = [
        ("A", 1.0, None, "buy", 1, T0),                      # NULL qty counts but adds to no sum
        ("B", float("nan"), 1.0, "buy", 2, T0),              # NaN price poisons the notional
        ("C", 5.0, 0.0, "sell", 3, T0),                      # zero volume: NULL vwap
        (None, 1.0, 1.0, "buy", 4, None),                    # NULL symbol and time are groups
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    m = {r.symbol: r for r in metrics.symbol_metrics(df).collect()}
    assert m["A"].trade_count == 1 and m["A"].notional_volume is None and m["A"].vwap is None
    assert m["B"].notional_volume != m["B"].notional_volume
    assert m["C"].vwap is None and m[None].trade_count == 1
    rpm = {(r.symbol, r.minute): r for r in metrics.revenue_per_minute(df).collect()}
    assert (None, None) in rpm and rpm[("A", T0)].total_qty is None


def test_top_trades_order_and_tie_break(spark):
    rows = [("A", p, q, "buy", i, T0) for i, (p, q) in enumerate(
        [(1.0, 2.0), (2.0, 1.0), (float("nan"), 1.0), (5.0, None), (1.0, 1.0), (0.5, 4.0)], start=1)]
    top = metrics.top_trades(spark.createDataFrame(rows, SCHEMA), k=5).collect()
    assert [r.trade_id for r in top] == [3, 1, 2, 6, 5]
    report = reports.top_trades_report(metrics.top_trades(spark.createDataFrame(rows, SCHEMA)), n=3).collect()
    assert [(r.rank, r.trade_id) for r in report] == [(1, 3), (2, 1), (3, 2)]


def test_two_stage_rounding_of_marts(spark):
    # Three minutes of 0.005 each round to 0.01 per minute, so the mart says 0.03, not 0.02.
    rows = [("A", 0.005, 1.0, "buy", i, T0 + dt.timedelta(minutes=i)) for i in range(3)]
    stg = marts.stg_revenue_per_minute(metrics.revenue_per_minute(spark.createDataFrame(rows, SCHEMA)))
    assert marts.revenue_span(stg).first().total_revenue == 0.03
    hv = marts.hourly_volume(stg).first()
    assert (hv.hourly_notional_volume, hv.hourly_trade_count, hv.avg_per_minute_volume) == (0.03, 3, 0.01)


def test_hourly_mean_counts_active_minutes_only(spark):
    rows = [("A", 10.0, 1.0, "buy", 1, T0), ("A", 20.05, 1.0, "buy", 2, T0 + dt.timedelta(minutes=30))]
    stg = marts.stg_revenue_per_minute(metrics.revenue_per_minute(spark.createDataFrame(rows, SCHEMA)))
    assert marts.hourly_volume(stg).first().avg_per_minute_volume == 15.03


def test_symbol_summary_null_symbol_keeps_null_revenue(spark):
    rows = [(None, 1.0, 1.0, "buy", 1, T0), ("A", 2.0, 1.0, "sell", 2, T0)]
    trades = spark.createDataFrame(rows, SCHEMA)
    stg_rev = marts.stg_revenue_per_minute(metrics.revenue_per_minute(trades))
    summary = marts.symbol_summary(marts.stg_symbol_metrics(metrics.symbol_metrics(trades)), marts.revenue_span(stg_rev))
    got = {r.symbol: r for r in summary.collect()}
    assert got[None].total_revenue is None and got["A"].total_revenue == 2.0


trade = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.floats(min_value=0.01, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)),
    st.one_of(st.none(), st.floats(min_value=0.0001, max_value=10, allow_nan=False).map(lambda x: round(x, 4))),
    st.sampled_from(["buy", "sell", "Buy"]),
    st.integers(min_value=0, max_value=180),
)


@settings(max_examples=4, deadline=None)
@given(rows=st.lists(trade, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_results_ignore_partitioning_and_counts_roll_up(spark, rows, parts):
    data = [(s, p, q, side, i, T0 + dt.timedelta(minutes=m)) for i, (s, p, q, side, m) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    one = metrics.symbol_metrics(df.coalesce(1)).drop("gold_processed_at")
    many = metrics.symbol_metrics(df.repartition(parts)).drop("gold_processed_at")
    assert_same_rows(one.collect(), many.collect())
    rpm = metrics.revenue_per_minute(df.repartition(parts))
    hourly = marts.hourly_volume(marts.stg_revenue_per_minute(rpm))
    per_symbol = {r.symbol: r.trade_count for r in one.collect()}
    per_hour = {}
    for r in hourly.collect():
        per_hour[r.symbol] = per_hour.get(r.symbol, 0) + r.hourly_trade_count
    assert per_hour == per_symbol


@settings(max_examples=4, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=20)), min_size=0, max_size=60),
       parts=st.integers(min_value=1, max_value=6))
def test_global_rank_numbers_rows_like_one_sorted_list(spark, values, parts):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, id int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = [(r.rank, r.v, r.id) for r in reports.global_rank(df, order, partitions=parts).orderBy("rank").collect()]
    expected = sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
    assert got == [(k + 1, v, i) for k, (v, i) in enumerate(expected)]


def test_price_outliers_against_previous_minutes(spark):
    def m(k):
        return T0 + dt.timedelta(minutes=k)

    rows = [
        ("A", 100.0, 1.0, "buy", 1, m(0)),
        ("A", 102.0, 1.0, "buy", 2, m(5)),       # +1% against 100: fine
        ("A", 120.0, 1.0, "buy", 3, m(10)),      # +19% against (100+102)/2: outlier
        ("A", 0.0, 1.0, "sell", 4, m(12)),       # zero price: outlier
        ("A", float("nan"), 1.0, "buy", 5, m(14)),  # NaN price: outlier
        ("A", 90.0, 1.0, "buy", 6, m(40)),       # nothing in the 15 minutes before: no reference
        ("B", 50.0, 1.0, "buy", 7, m(1)),        # first trade of B: no reference
        ("B", float("nan"), 1.0, "buy", 8, m(0)),   # NaN without a reference
        ("A", 500.0, 1.0, "buy", 9, m(16)),      # a NaN trade two minutes before does not hide it
    ]
    out = {r.trade_id: r for r in metrics.price_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(out) == [3, 4, 5, 8, 9]
    assert abs(out[3].reference_vwap - 101.0) < 1e-9 and abs(out[3].deviation - (120 / 101 - 1)) < 1e-12


def test_trading_gaps_within_and_across_days(spark):
    night = dt.datetime(2026, 9, 1, 23, 50)
    rows = [
        ("A", 1.0, 1.0, "buy", 1, night),
        ("A", 1.0, 1.0, "buy", 2, night + dt.timedelta(minutes=5)),     # 4 empty minutes: too short
        ("A", 1.0, 1.0, "buy", 3, night + dt.timedelta(minutes=30)),    # crosses midnight, 24 empty minutes
        ("A", 1.0, 1.0, "buy", 4, night + dt.timedelta(minutes=30, seconds=20)),  # same minute
        ("B", 1.0, 1.0, "buy", 5, night),
        (None, 1.0, 1.0, "buy", 6, night + dt.timedelta(hours=2)),
    ]
    gaps = [tuple(r) for r in reports.trading_gaps(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert gaps == [("A", night + dt.timedelta(minutes=5), night + dt.timedelta(minutes=30), 24)]


def test_sums_and_means_round_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from tradelake.functions.numeric import round_sum

    rows = [("a", 0.01), ("a", 0.02), ("b", -0.01), ("b", -0.02), ("c", float("nan")), ("d", None), ("e", 1.1), ("e", 2.205)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.m, r.s) for r in df.groupBy("k").agg(round_sum(F.avg("v"), 2).alias("m"), round_sum(F.sum("v"), 2).alias("s")).collect()}
    assert got["a"] == (0.02, 0.03) and got["b"] == (-0.02, -0.03) and got["d"] == (None, None) and got["e"][1] == 3.31
    assert got["c"][1] != got["c"][1]
