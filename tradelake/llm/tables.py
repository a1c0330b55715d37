"""Reading the corpus tables, keeping intermediate results, and passing batches to Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.session import scratch_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: whatever is lost later is read again from the shared
    folder instead of being computed anew.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType, rows: int = 1000) -> DataFrame:
    """Apply ``function`` to the rows of ``df``, at most ``rows`` at a time, which bounds the memory of a Python worker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                yield function(batch.slice(first, rows))

    return df.mapInArrow(run, schema)


def fields(df: DataFrame, *names: str) -> list[T.StructField]:
    """The schema fields of columns that a step hands through unchanged, as nullable."""
    return [T.StructField(n, df.schema[n].dataType, True) for n in names]


def fold(doc_id: str, folds: int = 4) -> Column:
    """A row's fold for held-out evaluation: CRC-32 of the id's text modulo ``folds`` (NULL ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def thinned(order: Column, rows: Column, most: int) -> Column:
    """Whether a row may be among the ``most`` of smallest hash ``order`` out of ``rows``.

    About a tenth more than ``most`` rows pass, whatever ``rows`` is, so that few
    have to meet in one task for the exact choice.
    """
    share = F.least(F.lit(1.0), F.lit(1.1 * most + 100) / F.greatest(rows, F.lit(1)))
    return order.cast("double") <= share * 2.0**64 - 2.0**63


def sampled_ids(df: DataFrame, id_col: str, most: int, seed: int = 17) -> DataFrame:
    """At most ``most`` rows, picked by a hash of the id, the same ones on every run."""
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.where(thinned(order, F.lit(df.count()), most)).orderBy(order, F.col(id_col)).limit(most)


def text_key(text_col: str = "text") -> Column:
    """A hash that tells apart the texts of rows which repeat an id."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def sized(df: DataFrame, most: int = 200_000) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``most`` rows; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.count() <= most else df


def same_row(left: DataFrame, right: DataFrame, id_col: str = "doc_id", key: str = "_key") -> Column:
    """Join condition on a document's id, NULL included, and its text's hash."""
    return left[id_col].eqNullSafe(right[id_col]) & (left[key] == right[key])
