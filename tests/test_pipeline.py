"""The deployed pipeline end to end on a few made-up broker messages."""

import datetime as dt
import json

from tradelake.plans import pipeline
from tradelake.session import scratch_path

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)


def envelope(*trades):
    # Made-up trades for the test.
    data = [{"symbol": s, "price": p, "qty": q, "ord_type": "limit", "side": side, "trade_id": i,
             "timestamp": f"2026-09-01T10:0{m}:00.000001Z"} for i, s, p, q, side, m in trades]
    return bytearray(json.dumps({"channel": "trade", "type": "update", "data": data}).encode())


def test_refresh_before_any_trade_writes_nothing(spark):
    import os

    base = scratch_path(spark, "empty-deploy")
    assert pipeline.refresh(spark, base).count() == 0
    assert not os.path.exists(f"{base}/gold") and not os.path.exists(f"{base}/marts")
