"""Batch tables stored as Parquet folders, and their write history.

Writes go through ``overwrite_table`` and ``append_table`` so that every
write can be recorded as one commit row in a history table beside the data.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import posixpath
import re
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.schemas import COMMIT
from tradelake.session import scratch_path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    """Batch scan of a stored table; ``merge_schema`` reads files written with added columns."""
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def _location(path: str) -> str:
    """An absolute form of a path or URI, in which two names of one place are equal."""
    uri = re.match(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(/.*)", path)
    if not uri:
        return os.path.abspath(path)
    scheme, host, place = uri[1], uri[2] or "", "/" + posixpath.normpath(uri[3]).lstrip("/")
    return place if scheme == "file" else f"{scheme}://{host}{place}"


def _reads_from(df: DataFrame, path: str) -> bool:
    """Whether the plan reads files under ``path``; Spark gives their names percent-encoded."""
    target = _location(path)
    files = (_location(unquote(f)) for f in df.inputFiles())
    return any(f == target or f.startswith(target.rstrip("/") + "/") for f in files)


def _exists(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        spark.read.format(fmt).load(path)
        return True
    except AnalysisException:
        return False


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and schema with ``df``.

    If there is a table already, the new rows are first computed and written in
    full to the shared scratch folder, and only then copied over the old ones. So
    a run that breaks off leaves the old table as it was. A plan that reads the
    folder it overwrites is refused.
    """
    if _reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path} while the same plan reads it; write elsewhere")
    if _exists(df.sparkSession, path, fmt):
        complete = scratch_path(df.sparkSession, "complete")
        df.write.parquet(complete)
        df = df.sparkSession.read.schema(df.schema).parquet(complete)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows without rewriting existing files; new columns are accepted.

    Readers see older rows with NULL in the new columns when they read with
    ``read_table(..., merge_schema=True)``.
    """
    df.write.mode("append").format(fmt).save(path)


def compact_table(
    spark: SparkSession,
    src: str,
    dst: str,
    history: str | None = None,
    table_name: str | None = None,
) -> None:
    """Rewrite a table's many small files into few large ones at ``dst``, rows unchanged.

    Spark rebalances the rows into partitions of
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so the number of files
    follows from the table's size and not from the cores that read it. With ``history``, an ``OPTIMIZE``
    commit of ``table_name`` is recorded.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    spark.read.parquet(src).hint("rebalance").write.mode("errorifexists").parquet(dst)
    if history:
        files = {"numFilesBefore": len(spark.read.parquet(src).inputFiles()),
                 "numFilesAfter": len(spark.read.parquet(dst).inputFiles())}
        record_commit(spark, history, table_name or dst, "OPTIMIZE", {"source": src}, files)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The commit history of all tables; empty before the first commit."""
    try:
        return spark.read.schema(COMMIT).parquet(path).select(*COMMIT.names)
    except AnalysisException:
        return spark.createDataFrame([], COMMIT)


def last_version(spark: SparkSession, history: str, table_name: str) -> int:
    """The latest version recorded for a table, -1 if there is none."""
    last = read_history(spark, history).where(F.col("table_name") == table_name).agg(F.max("version")).first()[0]
    return -1 if last is None else last


def append_commits(commits: DataFrame, history: str, table_name: str) -> None:
    """Append rows of the history to the folder of their table.

    Each table has a folder of its own, so writers of different tables can
    record their commits at the same moment; one table has one writer at a time.
    """
    commits.select(*[c for c in COMMIT.names if c != "table_name"]).write.mode("append").parquet(
        f"{history}/table_name={quote(table_name, safe='')}")


def record_commit(
    spark: SparkSession,
    history_path: str,
    table_name: str,
    operation: str,
    parameters: dict | None = None,
    metrics: dict | None = None,
    blind_append: bool = False,
    version: int | None = None,
) -> None:
    """Append one commit row for ``table_name`` to the history at ``history_path``.

    Versions count up per table. Writers that commit often pass the ``version``
    themselves, which spares reading the history.
    """
    row = (
        table_name,
        last_version(spark, history_path, table_name) + 1 if version is None else version,
        dt.datetime.now(dt.timezone.utc),
        operation,
        json.dumps({k: str(v) for k, v in (parameters or {}).items()}),
        json.dumps({k: str(v) for k, v in (metrics or {}).items()}),
        blind_append,
        None,
    )
    append_commits(spark.createDataFrame([row], COMMIT), history_path, table_name)


class StreamHistory:
    """Records the micro-batches of one stream into one table, each once, even if a batch is delivered again.

    The history is read when the stream records its first batch; from then on the
    stream, as the table's only writer, knows the latest version.
    """

    def __init__(self, spark: SparkSession, history: str, table_name: str, checkpoint: str):
        self.spark, self.history, self.table_name, self.checkpoint = spark, history, table_name, checkpoint
        self.version: int | None = None
        self.batch = -1

    def record(self, batch_id: int, operation: str, metrics: dict) -> None:
        if self.version is None:
            of = lambda name: F.get_json_object("operation_parameters", f"$.{name}")
            own = F.when(of("checkpoint") == self.checkpoint, of("batchId").cast("long"))
            last = read_history(self.spark, self.history).where(F.col("table_name") == self.table_name).agg(
                F.max("version"), F.max(own)).first()
            self.version, self.batch = (-1 if x is None else x for x in last)
        if batch_id > self.batch:
            self.version, self.batch = self.version + 1, batch_id
            record_commit(self.spark, self.history, self.table_name, operation,
                          {"checkpoint": self.checkpoint, "batchId": batch_id}, metrics, version=self.version)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model: ``view`` as a temporary view, ``table`` as a stored table.

    A table is written to ``path`` when given, else saved in the session catalog
    under ``name``; either way the stored rows are returned.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError(f"kind must be view or table, not {kind}")
    if path:
        overwrite_table(df, path)
        return spark.read.parquet(path)
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def merge_into_table(source: DataFrame, table_name: str, keys=("trade_id",)) -> None:
    """Upsert ``source`` into a catalog table that supports row-level operations.

    A match on ``keys`` replaces the whole row, other rows are inserted and
    nothing is deleted. It needs a table format with MERGE support (such as
    Delta or Iceberg); plain Parquet folders use ``operators.clean.upsert``.
    """
    cond = None
    for k in keys:
        c = F.col(f"{table_name}.{k}") == source[k]
        cond = c if cond is None else cond & c
    source.mergeInto(table_name, cond).whenMatched().updateAll().whenNotMatched().insertAll().merge()
