"""What the feed sends besides the declared schema, and trades that can be saved or must be set aside."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.json import json_object
from tradelake.operators.clean import LATEST_FIRST, conform_trades, dedupe_latest, drop_malformed
from tradelake.schemas import ACCEPTED_SIDES, ACCEPTED_SYMBOLS, CONFORMED_COLUMNS, ENVELOPE, TRADE

# ---- fields and types in the feed -------------------------------------------


def _fields_udf():
    """The fields of each message by place and JSON type, with the number of objects that have them, as a vectorised UDF."""
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

    def fields_of(text):
        try:
            envelope = json.loads(text)
        except (TypeError, ValueError, RecursionError):
            return []
        if not isinstance(envelope, dict):
            return []
        data = envelope.get("data")
        trades = [t for t in data if isinstance(t, dict)] if isinstance(data, list) else []
        found = Counter((place, field, kinds[type(value)]) for place, objects in (("envelope", [envelope]), ("trade", trades))
                        for o in objects for field, value in o.items())
        return [{"place": p, "field": f.encode("utf-8", "replace").decode(), "json_type": k, "objects": n} for (p, f, k), n in found.items()]

    def listed(texts: pd.Series) -> pd.Series:
        return texts.map(fields_of)

    return F.pandas_udf(listed, "array<struct<place string, field string, json_type string, objects long>>")


def schema_drift_report(bronze: DataFrame) -> DataFrame:
    """Which fields the feed sends with which JSON types, in the envelope and in its trades, and whether they are declared.

    ``occurrences`` counts the objects in which a field has that type. Texts that
    are not one JSON object are left out. The type of a value is lost in Spark's
    own JSON functions once a key is repeated, so each message is read by a
    vectorised Python helper, which returns one entry per field and type.
    """
    seen = bronze.select("kafka_ts", F.inline(_fields_udf()("json_str")))
    declared = {"envelope": ENVELOPE.names, "trade": TRADE.names}
    known = F.lit(False)
    for place, names in declared.items():
        known = known | ((F.col("place") == place) & F.col("field").isin(*names))
    return seen.groupBy("place", "field", "json_type").agg(
        F.sum("objects").alias("occurrences"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen"),
    ).select("place", "field", "json_type", known.alias("known"), "occurrences", "first_seen", "last_seen")


# ---- trades lost in parsing ---------------------------------------------------

_AS_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in TRADE.fields])
_INTEGER, _NUMBER = r"^-?(0|[1-9][0-9]*)$", r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def repaired_trades(bronze: DataFrame) -> DataFrame:
    """All well-formed trades of the raw texts, with ``repaired`` true for those that plain parsing loses.

    Two faults are mended: ``data`` holding a single trade instead of an array,
    and an id, price or quantity sent as text that is exactly a number.
    """
    fields = T.StructType([T.StructField("data", T.StringType())])
    texts = bronze.select("kafka_ts", "ingested_at", json_object("json_str", fields)["data"].alias("_data"))
    single = F.col("_data").startswith("{")
    array = F.when(single, F.concat(F.lit("["), "_data", F.lit("]"))).when(F.col("_data").startswith("["), F.col("_data"))
    read = lambda kind: F.from_json("_array", T.ArrayType(kind), {"allowNonNumericNumbers": "true"})
    parsed = texts.select("kafka_ts", "ingested_at", single.alias("_single"), array.alias("_array")).select(
        "kafka_ts", "ingested_at", "_single", F.arrays_zip(read(TRADE).alias("sent"), read(_AS_TEXT).alias("text")).alias("_both"))
    rows = parsed.select("kafka_ts", "ingested_at", "_single", F.explode_outer("_both").alias("_trade")).select(
        "kafka_ts", "ingested_at", "_single", "_trade.sent", "_trade.text")

    def number(name: str, pattern: str, kind: str) -> Column:
        value = F.when(F.col(f"text.{name}").rlike(pattern), F.col(f"text.{name}").try_cast(kind))
        return F.when(F.abs(value) < float("inf"), value) if kind == "double" else value

    mended = {"trade_id": number("trade_id", _INTEGER, "bigint"), "price": number("price", _NUMBER, "double"), "qty": number("qty", _NUMBER, "double")}
    repaired = F.col("_single")
    for name, value in mended.items():
        repaired = repaired | (F.col(f"sent.{name}").isNull() & value.isNotNull())
    trade = F.struct(*[F.coalesce(F.col(f"sent.{n}"), mended[n]).alias(n) if n in mended else F.col(f"sent.{n}").alias(n) for n in TRADE.names])
    marked = rows.select("kafka_ts", "ingested_at", trade.alias("trade"), repaired.alias("repaired"))
    return drop_malformed(conform_trades(marked, "repaired"))


def recovered_trades(bronze: DataFrame) -> DataFrame:
    """One row per trade id whose latest version can only be read with a repair; see ``repaired_trades``."""
    trades = repaired_trades(bronze).withColumn("_as_sent", ~F.col("repaired"))
    return dedupe_latest(trades, order_by=[*LATEST_FIRST, "_as_sent"]).where("repaired").select(*CONFORMED_COLUMNS)


# ---- trades set aside ---------------------------------------------------------

_WIDE, _NARROW = ("".join(chr(i + shift) for i in range(0x21, 0x7F)) for shift in (0xFEE0, 0))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def standard_spelling(trades: DataFrame) -> DataFrame:
    """``symbol`` and ``side`` without full-width forms and outer white space, in upper and in lower case.

    Only ASCII letters change case.
    """
    plain = lambda c: F.regexp_replace(F.translate(c, _WIDE, _NARROW), r"(?U)^\s+|\s+$", "")
    return trades.withColumns({"symbol": F.translate(plain("symbol"), _LOWER, _UPPER), "side": F.translate(plain("side"), _UPPER, _LOWER)})


def quarantine_reasons() -> Column:
    """Why a trade in standard spelling would fail the data tests; an empty array if it would not."""
    return F.array_compact(F.array(
        F.when(F.col("symbol").isNull(), "symbol_missing"),
        F.when(~F.col("symbol").isin(*ACCEPTED_SYMBOLS), "symbol_not_accepted"),
        F.when(~F.col("side").isin(*ACCEPTED_SIDES), "side_not_accepted")))
