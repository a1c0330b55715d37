"""Raw ingest: broker messages appended to the bronze table, one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.ingest import decode_messages, parse_envelopes
from tradelake.schemas import BRONZE
from tradelake.sources.tables import append_commits, read_history
from tradelake.streaming.sources import append_stream

BRONZE_TRIGGER = "10 seconds"


def bronze_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = BRONZE_TRIGGER,
) -> StreamingQuery:
    """Append every message, repeats and faulty ones included, to the raw table at ``path``.

    Stateless: decode and parse, stamped with the micro-batch time. The file
    sink commits each micro-batch once through its log, and the checkpoint
    lets a restart resume after the last committed offsets.
    """
    return append_stream(parse_envelopes(decode_messages(messages)), path, checkpoint, trigger)


def record_raw_batches(spark: SparkSession, path: str, history: str, table_name: str = "bronze") -> int:
    """Record the raw table's micro-batches that the history lacks, and return how many there were.

    The rows of a micro-batch share their ``ingested_at``, and the file sink shows
    a batch whole or not at all. So the table itself tells which writes it had,
    at any time, also while the stream runs or after it broke off.
    """
    own = read_history(spark, history).where((F.col("table_name") == table_name) & (F.col("operation") == "STREAMING UPDATE"))
    last = own.agg(F.max("version").alias("version"), F.max("commit_ts").alias("ts")).first()
    rows = spark.read.schema(BRONZE).parquet(path).select("ingested_at")
    if last.ts is not None:
        rows = rows.where(F.col("ingested_at") > F.lit(last.ts))
    batches = rows.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("rows"))
    place = F.row_number().over(Window.orderBy("ingested_at"))  # one row per micro-batch since the last call
    commits = batches.select(
        (place + (-1 if last.version is None else last.version)).cast("long").alias("version"), F.col("ingested_at").alias("commit_ts"),
        F.lit("STREAMING UPDATE").alias("operation"), F.lit('{"outputMode": "Append"}').alias("operation_parameters"),
        F.to_json(F.struct(F.col("rows").cast("string").alias("numOutputRows"))).alias("operation_metrics"),
        F.lit(True).alias("is_blind_append"), F.lit(None).cast("string").alias("user_metadata"))
    commits.persist()
    try:
        if n := commits.count():
            append_commits(commits, history, table_name)
        return n
    finally:
        commits.unpersist()
