"""Removal of repeated runs of lines by a suffix array over line ids.

The lines of all documents form sequences of line ids, and the suffixes of these
sequences are ranked by prefix doubling: the rank of the first 2h lines follows from
the ranks of two neighbouring stretches of h lines. Suffixes of equal rank make an
interval with a common prefix of at least that length, which is a repeated run. All
of its copies but the first are deleted. Two overlapping stretches
of h lines name the lengths between h and 2h in the same way. A run that has enough
words even without its first line, and also without its last, is the union of these two
shorter runs, so only other runs are followed. None of them has more lines than the
number of words that is enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import fields, map_batches, read, stored, text_key

ROW = ["doc_id", "_key"]


def line_ids(docs: DataFrame) -> DataFrame:
    """Each line that has a word: its document, ``at`` among these lines, ``no`` in the text, ``line`` (16 bytes) and ``words``."""
    schema = T.StructType(fields(docs, *ROW) + [
        T.StructField("at", T.IntegerType()), T.StructField("no", T.IntegerType()), T.StructField("line", T.BinaryType()),
        T.StructField("words", T.LongType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, at, no, line, words = [], [], [], [], []
        for i, text in enumerate(batch.column("text").fill_null("").cast(pa.large_binary())):
            seen = 0
            for k, content in enumerate(text.as_py().split(b"\n")):
                if count := len(content.split()):
                    row.append(i)
                    at.append(seen)
                    no.append(k)
                    line.append(xxhash.xxh3_128_digest(content))
                    words.append(count)
                    seen += 1
        return pa.RecordBatch.from_arrays([
            *(batch.column(c).take(pa.array(row, pa.int64())) for c in ROW), pa.array(at, pa.int32()), pa.array(no, pa.int32()),
            pa.array(line, pa.binary()), pa.array(words, pa.int64())], names=schema.names)

    return map_batches(docs.select(*ROW, "text"), run, schema)


def _named(rows: DataFrame, *parts: str) -> DataFrame:
    """Replace ``parts`` by ``rank``, a number that sorts like them. Rows whose parts occur once drop out."""
    repeated = rows.groupBy(*parts).agg(F.count("*").alias("copies")).where("copies > 1")
    names = stored(repeated.select(*parts).orderBy(*parts).withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return rows.join(names, list(parts)).drop(*parts)


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Documents (``doc_id`` and ``_key``) with ``lines``, the numbers of their lines that are later copies.

    A stretch of any number of lines with at least ``min_words`` words is a later copy
    if the same lines stand in the same order at an earlier place: in a document
    of smaller id (NULL first), or further up in the same one. Lines without a word
    do not interrupt a stretch.
    """
    suffixes = stored(_named(line_ids(docs), "line"), "suffixes")
    in_text = Window.partitionBy(*ROW).orderBy("at")
    place = F.struct(*ROW, "at")
    # rows that repeat id and text hold the same lines; one copy of them stands for all
    suffixes = suffixes.dropDuplicates([*ROW, "at"]).select(
        *ROW, "at", "rank", F.lit(1).alias("height"), F.array("no").alias("numbers"), F.array("words").alias("words"))
    total = F.aggregate("words", F.lit(0).cast("long"), lambda a, b: a + b)
    without_an_end = total - F.greatest(F.element_at("words", 1), F.element_at("words", -1))
    height, found = 1, None
    while True:
        enough = suffixes.where(total >= min_words)
        # stored, so that Spark can split the rows of a very common run in the join
        first = stored(enough.groupBy("rank").agg(F.min(place).alias("first")), "first-places")
        later = enough.join(first, "rank").where(place > F.col("first")).select(*ROW, F.explode("numbers").alias("no"))
        found = later if found is None else found.union(later)
        if height >= min_words:
            return found.groupBy(*ROW).agg(F.collect_set("no").alias("lines"))
        ahead = [F.struct(F.lit(k).alias("shift"), F.lead(F.struct("at", "rank", "numbers", "words"), k).over(in_text).alias("next"))
                 for k in range(1, min(height, min_words - height) + 1)]
        longer = suffixes.where(F.col("height") == height).select(*ROW, "at", "rank", "numbers", "words", F.array(*ahead).alias("ahead"))
        longer = longer.select(*ROW, "at", "rank", "numbers", "words", F.inline("ahead")).where(F.col("next.at") == F.col("at") + F.col("shift"))
        longer = longer.select(
            *ROW, "at", (F.col("shift") + height).alias("height"), F.col("rank").alias("left"), F.col("next.rank").alias("right"),
            *[F.concat(F.slice(c, F.lit(1), F.col("shift")), F.col("next")[c]).alias(c) for c in ("numbers", "words")])
        height *= 2
        longer = longer.where((without_an_end < min_words) & ((F.col("height") == height) | (total >= min_words)))
        suffixes = stored(_named(longer.withColumn("size", F.col("height")), "size", "left", "right"), "suffixes")


def _kept_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    """The texts without the given lines, and without blank lines that follow a deleted one."""

    def kept(content: str, numbers: np.ndarray) -> str:
        gone, out, deleting = set(numbers.tolist()), [], False
        for k, line in enumerate(content.split("\n")):
            deleting = k in gone or (deleting and not line.strip(" \t\r\v\f"))
            if not deleting:
                out.append(line)
        return "\n".join(out)

    return pd.Series([None if t is None else kept(t, n) for t, n in zip(text, lines)], dtype=object)


def without_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """All documents with their columns, the later copies of repeated line runs deleted from ``text``.

    Adds ``lines_removed`` (replacing such a column). A document of copies only
    keeps an empty text; NULL and empty texts stay as they are. Rows that repeat
    both id and text are treated alike.
    """
    keyed = docs.drop("lines_removed").withColumn("_key", text_key())
    marks = stored(repeated_lines(keyed, min_words), "repeated-lines").toDF("_id", "_text_key", "_lines")
    joined = keyed.join(marks, keyed["doc_id"].eqNullSafe(marks["_id"]) & (keyed["_key"] == marks["_text_key"]), "left")
    some = F.col("_lines").isNotNull()
    cut = F.pandas_udf(_kept_lines, "string")(F.when(some, F.col("text")), F.col("_lines"))
    return joined.withColumn("text", F.when(some, cut).otherwise(F.col("text"))).select(
        *[c for c in keyed.columns if c != "_key"], F.coalesce(F.size("_lines"), F.lit(0)).alias("lines_removed"))


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated runs of lines."""
    return without_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def documents_without_repeated_lines(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with repeated line runs deleted and ``n_chars`` brought up to date."""
    cut = without_repeated_lines(docs).drop("lines_removed")
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return cut if size is None else cut.withColumn("n_chars", F.when(F.col("text").isNotNull(), size).otherwise(F.col("n_chars")))
