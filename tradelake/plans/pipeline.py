"""The deployed pipeline under one base folder.

```
<base>/bronze                raw table (file sink of the raw stream)
<base>/silver/id_range=N     cleaned table, merged by the cleaned-table stream
<base>/gold/<table>          aggregate tables, replaced by each refresh
<base>/marts/<table>         reporting marts, replaced by each refresh
<base>/_checkpoints/<stream> stream checkpoints
<base>/_commits              write history of all tables
```

``start_streams`` runs ingest continuously (or once, with ``trigger=None``);
``refresh`` is the batch part that a scheduler runs every half hour, and
``compact`` the nightly rewrite of small files. ``feed_to_marts`` runs all of it
once, from socket frames to tested marts.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.ingest import frames_to_messages
from tradelake.operators.reports import write_counts
from tradelake.plans.gold import GOLD_TABLES, build_gold
from tradelake.plans.marts import REPORT_SCHEMA, DataTestFailure, refresh_marts
from tradelake.schemas import SILVER
from tradelake.sources.tables import compact_table, overwrite_table, read_history
from tradelake.streaming.bronze import BRONZE_TRIGGER, bronze_stream, record_raw_batches
from tradelake.streaming.silver import SILVER_TRIGGER, read_bronze_stream, read_silver, silver_stream, start_silver
from tradelake.streaming.sources import publish_messages, read_messages, run_to_end

log = logging.getLogger(__name__)

#: The tables under the base folder, by the name that the history has for them.
TABLES = {
    "bronze": "bronze",
    "silver": "silver",
    **{f"gold_{name}": f"gold/{name}" for name in GOLD_TABLES},
    **{f"mart_{name}": f"marts/{name}" for name in ("symbol_summary", "hourly_volume")},
}
#: Tables that grow from many small writes.
COMPACTED = ("silver", "gold_revenue_per_minute", "gold_symbol_metrics")


def start_streams(
    spark: SparkSession,
    base: str,
    source: str | None = None,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    bronze_trigger: str | None = BRONZE_TRIGGER,
    silver_trigger: str | None = SILVER_TRIGGER,
    drop_late: bool = False,
    starting_silver: DataFrame | None = None,
    max_files: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the raw ingest from the message source and the cleaned-table stream from the raw table.

    With ``bronze_trigger=None`` the raw ingest reads what is available and
    finishes before the cleaned-table stream starts, so that one call with
    both triggers ``None`` processes everything there is, as a backfill.
    ``starting_silver`` is an existing cleaned table to merge into, given at the
    very first start. ``max_files`` bounds the raw files of one micro-batch of
    the cleaned-table stream.
    """
    if starting_silver is not None:
        start_silver(starting_silver, f"{base}/silver")
    messages = read_messages(spark, source, fmt=fmt, options=options)
    bronze = bronze_stream(messages, f"{base}/bronze", f"{base}/_checkpoints/bronze", bronze_trigger)
    if bronze_trigger is None:
        bronze.awaitTermination()
    silver = silver_stream(
        read_bronze_stream(spark, f"{base}/bronze", max_files=max_files),
        f"{base}/silver",
        f"{base}/_checkpoints/silver",
        silver_trigger,
        drop_late=drop_late,
        history=f"{base}/_commits",
    )
    return bronze, silver


def refresh(
    spark: SparkSession,
    base: str,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Rebuild gold from the whole cleaned table, then the marts, and return the data-test report.

    The raw stream's writes since the last refresh are recorded in the history.
    An empty cleaned table leaves gold and marts as they were and still runs the
    tests on them; before the first aggregate tables exist it returns an empty
    report.
    """
    history = f"{base}/_commits"
    try:
        record_raw_batches(spark, f"{base}/bronze", history)
        silver = read_silver(spark, f"{base}/silver")
    except (AnalysisException, FileNotFoundError):
        silver = spark.createDataFrame([], SILVER)
    build_gold(silver, f"{base}/gold", history=history)
    try:
        revenue = spark.read.parquet(f"{base}/gold/revenue_per_minute")
        metrics = spark.read.parquet(f"{base}/gold/symbol_metrics")
    except AnalysisException:
        log.info("no aggregate tables under %s yet; marts not built", base)
        return spark.createDataFrame([], REPORT_SCHEMA)
    return refresh_marts(silver, revenue, metrics, f"{base}/marts", history=history, raise_on_failure=raise_on_failure)


def wait_for_all(bronze: StreamingQuery, silver: StreamingQuery) -> None:
    """Let two streams run side by side until every message has passed through both, then stop the second.

    The raw ingest must have been started with ``trigger=None``, the cleaned-table
    stream with an interval. A failure of either is raised here.
    """
    try:
        bronze.awaitTermination()
        silver.processAllAvailable()
    finally:
        silver.stop()


def compact(spark: SparkSession, base: str, out: str) -> None:
    """Rewrite the small files of the cleaned table and two aggregate tables into large ones below ``out``."""
    for name in COMPACTED:
        compact_table(spark, f"{base}/{TABLES[name]}", f"{out}/{TABLES[name]}", history=f"{base}/_commits", table_name=name)


def feed_to_marts(frames: DataFrame, base: str) -> DataFrame:
    """Run the whole system once over a stream of socket frames, with all tables under the new folder ``base``.

    Accepted frames are published to a topic kept as files, ingested from there,
    merged into the cleaned table, aggregated, and turned into marts. The data
    tests' report is stored in ``base/quality_report``; failed tests do not stop
    the run, an empty symbol summary does. Returns ``table_name, row_count,
    commits`` of every table.
    """
    spark = frames.sparkSession
    messages = frames_to_messages(frames).withColumnRenamed("received_at", "timestamp")
    run_to_end(publish_messages(messages, f"{base}/_checkpoints/topic", fmt="parquet", path=f"{base}/topic", trigger=None))
    _, silver = start_streams(spark, base, f"{base}/topic", fmt="parquet", bronze_trigger=None, silver_trigger=None)
    run_to_end(silver)
    report = refresh(spark, base)
    if report.isEmpty():
        raise DataTestFailure("the feed gave no trades, so there is no symbol summary")
    overwrite_table(report, f"{base}/quality_report")
    compact(spark, base, f"{base}/compacted")
    tables = {name: spark.read.parquet(f"{base}/{path}") for name, path in TABLES.items()}
    return write_counts(tables, read_history(spark, f"{base}/_commits")).select("table_name", "row_count", "commits")
