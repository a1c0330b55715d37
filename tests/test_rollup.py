"""The one-scan rollup paths give the same rows as the direct definitions."""

import pytest

from tests.compare import assert_same_rows
from tradelake.operators import marts, metrics


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollup_paths_equal_direct_definitions(spark, data_root, scale):
    silver = spark.read.parquet(f"{data_root}/{scale}/silver_trades.parquet")
    rollup = metrics.minute_rollup(silver)

    direct = metrics.symbol_metrics(silver).drop("gold_processed_at")
    rolled = metrics.symbol_metrics_from_rollup(rollup).drop("gold_processed_at")
    assert_same_rows(direct.collect(), rolled.collect())

    stg_rev = marts.stg_revenue_per_minute(metrics.revenue_per_minute(silver))
    joined = marts.symbol_summary(marts.stg_symbol_metrics(metrics.symbol_metrics(silver)), marts.revenue_span(stg_rev))
    one_pass = marts.symbol_summary_from_rollup(rollup)
    a, b = joined.drop("gold_processed_at"), one_pass.drop("gold_processed_at")
    assert_same_rows(a.collect(), b.collect())


def test_summary_plan_scans_trades_once_without_join(spark, data_root):
    from tests.test_plans import plan_of

    silver = spark.read.parquet(f"{data_root}/sf0.01/silver_trades.parquet")
    plan = plan_of(marts.symbol_summary_from_rollup(metrics.minute_rollup(silver)))
    assert plan.count("FileScan") == 1 and "Join" not in plan
