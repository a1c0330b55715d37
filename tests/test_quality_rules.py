"""The data tests on hand-made tables with a known number of violations per rule."""

import pytest

from tradelake.operators import quality


@pytest.fixture(scope="module")
def tables(spark):
    trades = [
        (1, "BTC/USD", "buy"), (1, "BTC/USD", "sell"), (2, None, "hold"), (2, "AAA/BBB", "buy"),
        (2, "AAA/BBB", None), (3, "btc/usd", "short"), (None, "ETH/USD", "short"), (None, "ETH/USD", "buy"),
    ]
    return {
        "stg_trades": spark.createDataFrame(trades, "trade_id bigint, symbol string, side string"),
        "stg_symbol_metrics": spark.createDataFrame([("X",), ("X",), ("X",), ("Y",), (None,)], "symbol string"),
        "symbol_summary": spark.createDataFrame([], "symbol string"),
    }


def test_every_rule_counts_its_violations(tables):
    rows = quality.quality_report(tables).collect()
    assert {(r.table_name, r.column_name, r.rule): r.failures for r in rows} == {
        ("stg_trades", "trade_id", "unique"): 2,
        ("stg_symbol_metrics", "symbol", "unique"): 1,
        ("symbol_summary", "symbol", "unique"): 0,
        ("stg_trades", "trade_id", "not_null"): 2,
        ("stg_trades", "symbol", "not_null"): 1,
        ("stg_symbol_metrics", "symbol", "not_null"): 1,
        ("symbol_summary", "symbol", "not_null"): 0,
        ("stg_trades", "symbol", "accepted_values"): 2,
        ("stg_trades", "side", "accepted_values"): 2,
        ("symbol_summary", "*", "min_rows"): 1,
    }
    assert all(r.passed == (r.failures == 0) for r in rows)


def test_values_outside_the_lists_are_counted(tables):
    rows = quality.accepted_value_checks(tables).collect()
    assert sorted(map(tuple, rows)) == [
        ("side", "hold", 1), ("side", "short", 2), ("symbol", "AAA/BBB", 2), ("symbol", "btc/usd", 1),
    ]
