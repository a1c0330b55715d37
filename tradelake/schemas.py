"""Wire and table schemas of the trade feed.

The wire schema is declared, never inferred: every field is nullable, and JSON
fields that are not declared here survive only in the raw message text.
"""

from pyspark.sql import types as T

# One trade as sent by the exchange; `timestamp` stays text until cleaning.
TRADE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("ord_type", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# One message of the trade channel: a channel, a message type and its trades.
ENVELOPE = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("data", T.ArrayType(TRADE)),
    ]
)

# A broker message as a stream source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# The raw table: one row per message, raw text beside the parsed envelope.
BRONZE = T.StructType(
    [
        T.StructField("json_str", T.StringType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        *ENVELOPE.fields,
    ]
)

# Trades after flattening and typing, before stamping.
CONFORMED_COLUMNS = (
    "trade_id",
    "symbol",
    "price",
    "qty",
    "ord_type",
    "side",
    "event_ts",
    "kafka_ts",
    "ingested_at",
)

# The cleaned table: one row per trade_id.
SILVER = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("ord_type", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("silver_processed_at", T.TimestampType()),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

# Write history of the pipeline's tables, one row per commit.
COMMIT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("operation_parameters", T.StringType()),
        T.StructField("operation_metrics", T.StringType()),
        T.StructField("is_blind_append", T.BooleanType()),
        T.StructField("user_metadata", T.StringType()),
    ]
)

# Values the data tests accept in the cleaned trades.
ACCEPTED_SYMBOLS = ("BTC/USD", "ETH/USD", "SOL/USD")
ACCEPTED_SIDES = ("buy", "sell")
