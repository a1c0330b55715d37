"""Frame validation, the trade-event filter, envelope parsing and the trade tape on hand-made rows."""

import datetime as dt
import json

import pytest

def envelope(channel="trade", kind="update", **more):
    """A socket frame made up for the test."""
    return json.dumps({"channel": channel, "type": kind, **more})


ONE = {"symbol": "LTC/EUR", "side": "sell", "price": 71.25, "qty": 4.5, "trade_id": 9}
# Each frame with whether it is JSON, and whether it is a trade event.
FRAMES = [
    (envelope(data=[ONE, ONE]), True, True),
    (envelope(kind="snapshot", data=None), True, True),
    (f"\t{envelope()}  ", True, True),
    (envelope(kind="delete", data=[ONE]), True, False),
    (envelope("ohlc", data=[ONE]), True, False),
    (envelope("TRADE"), True, False),
    (envelope(["trade"]), True, False),
    (json.dumps({"frame": json.loads(envelope())}), True, False),
    (json.dumps([json.loads(envelope())]), True, False),
    ('{"channel":"trade","type":"update","lag":-Infinity}', True, True),
    ('{"channel":"x","channel":"trade","type":"update"}', True, True),
    ("0.5", True, False),
    ("Infinity", True, False),
    ("false", True, False),
    ('"]"', True, False),
    (envelope() + "] trailing", False, False),
    (envelope() + "," + envelope(), False, False),
    (envelope() + " 1", False, False),
    (envelope()[:-1], False, False),
    (envelope().replace('"', "'"), False, False),
    ("+INF", False, False),
    ("-INF", False, False),
    ("ping", False, False),
    (" ", False, False),
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(dt.datetime(2026, 9, 1, 0, 0, i), 1, f) for i, (f, _, _) in enumerate(FRAMES)]
    return spark.createDataFrame(rows, "received_at timestamp, connection_id bigint, frame string")


MESSAGES = [
    "{'channel':'trade','type':'update'}",
    '{"channel":"trade","type":"update"} more',
    "not json",
    '{"channel":"trade","type":"update","data":[',
    "[1]",
    "",
    '{"channel":"trade","type":"update"}',
    '{"channel":"trade","type":"update","data":{"a":1}}',
    '{"channel":"trade","type":"update","data":[]}',
    '{"channel":"trade","type":"update","data":[null]}',
    '{"channel":"trade","type":"update","data":[{"trade_id":1,"price":"12.5"},{"trade_id":2,"price":3.5}]}',
    '{"channel":"trade","type":"update","data":[{"trade_id":1.5,"price":1},{"trade_id":"7","price":1}]}',
    '{"channel":"trade","type":"update","data":[{"trade_id":3,"price":"NaN","symbol":5,"extra":true}]}',
]


def test_json_validity_agrees_with_a_standard_decoder(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tradelake.functions.json import is_json_text

    scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                        st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=5))
    values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                          st.dictionaries(st.text(max_size=3), inner, max_size=3)),
                          max_leaves=6)

    def perturb(text, how):
        return {
            "keep": text,
            "truncate": text[: max(0, len(text) - 1)],
            "trailing": text + " x",
            "single_quotes": text.replace('"', "'"),
            "spaces": f" \n{text}\t ",
            "nan": text.replace("0", "NaN", 1),
        }[how]

    def decodes(text):
        try:
            json.loads(text)
            return True
        except ValueError:
            return False

    @settings(max_examples=8, deadline=None)
    @given(docs=st.lists(st.tuples(values, st.sampled_from(["keep", "truncate", "trailing", "single_quotes", "spaces", "nan"])),
                         min_size=1, max_size=30))
    def check(docs):
        texts = [perturb(json.dumps(v), how) for v, how in docs]
        df = spark.createDataFrame([(t,) for t in texts], "frame string")
        got = [r.ok for r in df.select(is_json_text("frame").alias("ok")).collect()]
        assert got == [decodes(t) for t in texts], [t for t, g in zip(texts, got) if g != decodes(t)]

    check()
