"""Physical plans keep the properties the operators rely on at scale."""

import contextlib
import io

from tradelake.operators import marts
from tradelake.plans import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.dedupe_latest_trades(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning(trade_id")
    assert "WindowGroupLimit" in plan[exchange:], "no per-partition limit below the shuffle"


def test_top_trades_is_a_top_k_not_a_sort(spark, sf001):
    plan = plan_of(jobs.top_trades(spark, sf001))
    assert "TakeOrderedAndProject(limit=100" in plan and "Sort [" not in plan


def test_aggregates_are_two_phase_and_stay_in_the_jvm(spark, sf001):
    frames = {name: getattr(jobs, name)(spark, sf001) for name in ("revenue_per_minute", "symbol_metrics", "daily_symbol_metrics")}
    frames["symbol_summary"] = jobs.summary_of_trades(jobs.table(spark, sf001, "silver_trades"))
    frames["hourly_volume"] = marts.hourly_volume(jobs.stg_revenue_per_minute(spark, sf001))
    for name, df in frames.items():
        plan = plan_of(df)
        assert "partial_" in plan, name
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.top_trades(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "kafka_ts" not in scan and "silver_processed_at" not in scan


def test_null_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.stg_trades(spark, sf001))
    assert "PushedFilters: [IsNotNull(trade_id)]" in plan


def test_symbol_summary_scans_trades_once(spark, sf001):
    plan = plan_of(jobs.summary_of_trades(jobs.table(spark, sf001, "silver_trades")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
