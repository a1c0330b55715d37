"""Removal of long repeated word sequences, found by recompression.

Rounds replace pairs of neighbouring symbols by new ones. Which pairs join depends
on the two symbols alone, and a symbol's name on its content, so equal stretches of
text end up with equal symbols in their interior wherever they stand. Each window of
words is represented by the smallest symbol inside it, and equal windows have the
same representative at the same place. Where all words that such windows can hold
stand earlier too, they are copies at once. Elsewhere, if the words right around a
representative occur again, the windows themselves are compared over the whole corpus.
The first of equal windows is never among those marked at once, so none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import fields, map_batches, read, stored, text_key
from tradelake.llm.words import blocks, letters_table, mixed, split_words, texts

WINDOW = 20
#: After two rounds a symbol has at most four words, and its name depends on two more on either side.
REACH, SYMBOL = 2, 4
CHOICE = WINDOW - 2 * REACH - SYMBOL + 1
#: All windows represented by a symbol lie in a stretch of ``WIDE`` words that begins ``BEFORE`` words ahead of it.
BEFORE = REACH + CHOICE - 1
WIDE = BEFORE + WINDOW - REACH
ROW = ["doc_id", "_key"]
LETTERS = letters_table(fold_case=False, marks=True)
NONE = np.uint64(2**64 - 1)
FACTOR = np.uint64(0xA0761D6478BD642F)


def symbols(names: np.ndarray, row: np.ndarray, rounds: int = 2) -> np.ndarray:
    """The name of the symbol that starts at each word, or ``NONE`` where none does.

    A pair joins if the name of its left symbol is even and that of its right one
    odd. Runs of one word stay apart, as a window may not show how long they are.
    """
    at = np.arange(len(names))
    for _ in range(rounds):
        odd = (names & np.uint64(1)).astype(bool)
        joins = np.zeros(len(names), bool)
        joins[:-1] = ~odd[:-1] & odd[1:] & (row[at[:-1]] == row[at[1:]])
        new = mixed(names * FACTOR + np.uint64(1))
        left = np.flatnonzero(joins)
        new[left] = mixed(names[left] * FACTOR + mixed(names[left + 1]))
        stays = np.ones(len(names), bool)
        stays[left + 1] = False
        names, at = new[stays], at[stays]
    out = np.full(len(row), NONE, np.uint64)
    out[at] = np.minimum(names, NONE - np.uint64(1))
    return out


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (a numpy minimum or maximum) of each ``width`` neighbouring values, by the first one's place."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = width - size
    return best(values[: len(values) - rest], values[rest:]) if len(values) > rest else values[:0]


def stretch_hashes(names: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` neighbouring words, by the first one's place; longer stretches are joined from halves."""
    size = 1
    while size < length:
        step = min(size, length - size)
        names = mixed(names[:-step] * FACTOR + names[step:]) if len(names) > step else names[:0]
        size += step
    return names


def representatives(names: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols by place, the smallest one in each window (0 for windows that leave their text), and where such stand."""
    symbol = symbols(names, row)
    if len(names) < WINDOW:
        return symbol, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = sliding(symbol[REACH:], CHOICE, np.minimum)[: len(names) - WINDOW + 1]
    least = np.where(row[: len(least)] == row[WINDOW - 1 :], least, np.uint64(0))
    padded = np.concatenate([np.zeros(CHOICE - 1 + REACH, np.uint64), least, np.zeros(WINDOW, np.uint64)])
    largest = sliding(padded, CHOICE, np.maximum)[: len(names)]
    return symbol, least, np.flatnonzero(largest == symbol)


def _each_block(column: pa.Array):
    data, offsets = texts(column)
    for a, b in blocks(offsets):
        words = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], LETTERS)
        yield a, words.hash, words.row, np.searchsorted(words.row, np.arange(b - a + 1))


def _anchors(docs: DataFrame) -> DataFrame:
    """Place of each representative symbol, and hashes of the words right around it and of all that its windows can hold.

    The latter is NULL where that stretch leaves the text.
    """
    schema = T.StructType([*fields(docs, *ROW), T.StructField("at", T.IntegerType()), T.StructField("around", T.LongType()),
                           T.StructField("wide", T.LongType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, places, around, wide, cut = [], [], [], [], []
        for first, names, row, starts in _each_block(batch.column(2)):
            _, _, at = representatives(names, row)
            rows.append(first + row[at])
            places.append(at - starts[row[at]])
            around.append(stretch_hashes(names, SYMBOL + 2 * REACH)[at - REACH].view(np.int64))
            first, last = np.maximum(at - BEFORE, 0), np.minimum(at - BEFORE + WIDE, len(names)) - 1
            cut.append((last - first < WIDE - 1) | (row[first] != row[last]))
            wide.append(np.append(stretch_hashes(names, WIDE), np.uint64(0))[np.where(cut[-1], -1, first)].view(np.int64))
        row = pa.array(np.concatenate(rows))
        return pa.RecordBatch.from_arrays([*(batch.column(k).take(row) for k in range(2)), pa.array(np.concatenate(places).astype(np.int32)),
                                           pa.array(np.concatenate(around)), pa.array(np.concatenate(wide), mask=np.concatenate(cut))], names=schema.names)

    return map_batches(docs.select(*ROW, "text"), run, schema)


def _windows(docs: DataFrame) -> DataFrame:
    """Place and hash of the windows whose representative is among ``anchors``."""
    schema = T.StructType([*fields(docs, *ROW), T.StructField("start", T.IntegerType()), T.StructField("content", T.LongType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchors = batch.column(3)
        values, bounds = anchors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(anchors.value_lengths().to_numpy())])
        rows, places, content = [], [], []
        for first, names, row, starts in _each_block(batch.column(2)):
            symbol, least, _ = representatives(names, row)
            n = len(starts) - 1
            of = np.repeat(np.arange(n), np.diff(bounds[first : first + n + 1]))
            marked = np.zeros(len(names) + WINDOW, bool)
            marked[starts[of] + values[bounds[first] : bounds[first + n]]] = True
            shared = np.zeros(len(least), bool)
            for shift in range(REACH, REACH + CHOICE):
                shared |= marked[shift : shift + len(least)] & (symbol[shift : shift + len(least)] == least)
            at = np.flatnonzero(shared)
            rows.append(first + row[at])
            places.append(at - starts[row[at]])
            content.append(stretch_hashes(names, WINDOW)[at].view(np.int64))
        row = pa.array(np.concatenate(rows))
        return pa.RecordBatch.from_arrays([*(batch.column(k).take(row) for k in range(2)), pa.array(np.concatenate(places).astype(np.int32)),
                                           pa.array(np.concatenate(content))], names=schema.names)

    return map_batches(docs.select(*ROW, "text", "anchors"), run, schema)


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "_id", "_key": "_text_key"})
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (docs["_key"] == found["_text_key"]), how).drop("_id", "_text_key")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id`` and ``_key``) the ``stretches`` (``start`` and ``size``) of its words that also stand at an earlier place.

    The anchors are computed twice, which costs less than keeping them. What is
    grouped is stored before it is joined, so that Spark can split the joins of frequent passages.
    """
    docs = docs.select(*ROW, "text")
    anchors = _anchors(docs)
    again = stored(anchors.groupBy("around").agg(F.count("*").alias("copies")).where("copies > 1").select("around"), "repeated-anchors")
    # a stretch that leaves its text gets a value of its own
    shared = stored(anchors.join(again, "around").select(*ROW, "at", F.coalesce("wide", F.xxhash64(*ROW, "at")).alias("wide")), "shared-anchors")
    place = F.struct(*ROW, "at")
    first = stored(shared.groupBy("wide").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"), "first-anchors")
    copied = F.coalesce(place > F.col("first"), F.lit(False))
    shared = stored(shared.join(first, "wide", "left").select(*ROW, "at", copied.alias("copied")), "judged-anchors")
    open_ones = shared.where("not copied").groupBy(*ROW).agg(F.collect_list("at").alias("anchors"))
    windows = stored(_windows(_joined(docs, open_ones, "inner")), "windows")
    place = F.struct(*ROW, "start")
    first = stored(windows.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"), "first-windows")
    later = windows.join(first, "content").where(place > F.col("first")).select(*ROW, "start", F.lit(WINDOW).alias("size"))
    whole = shared.where("copied").select(*ROW, (F.col("at") - BEFORE).alias("start"), F.lit(WIDE).alias("size"))
    return later.union(whole).groupBy(*ROW).agg(F.collect_set(F.struct("start", "size")).alias("stretches"))


def without_repeated_words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Texts without the words of windows that also start earlier: in a document of smaller id, or before in the same one.

    Adds ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space,
    to the columns ``keep``. NULL and empty texts have no words. NULL ids come first;
    rows that repeat both id and text count as one document and are treated alike.
    """
    keyed = docs.withColumn("_key", text_key())
    schema = T.StructType(fields(docs, *keep) + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, removed, kept = [], [], []
        for text, stretches in zip(batch.column("_text").fill_null("").cast(pa.large_binary()), batch.column("_stretches")):
            words = text.as_py().split()
            total.append(len(words))
            if stretches.is_valid:
                gone = np.zeros(len(words) + 1, np.int64)
                start, size = (x.to_numpy() for x in stretches.values.flatten())
                np.add.at(gone, start, 1)
                np.subtract.at(gone, start + size, 1)
                words = [w for w, g in zip(words, np.cumsum(gone)) if not g]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.string())], names=schema.names)

    marks = stored(repeated_stretches(keyed), "repeated-stretches")
    joined = _joined(keyed, marks.withColumnRenamed("stretches", "_stretches"), "left")
    return map_batches(joined.select(*keep, F.col("text").alias("_text"), "_stretches"), run, schema)


def deduplicated_words(spark, folder: str) -> DataFrame:
    """For every document, how many words repeat an earlier passage of 20 words, and a digest of the others."""
    found = without_repeated_words(read(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
