"""Exact duplicates found by composable polynomial fingerprints.

A text is read as bytes with A-Z folded to a-z; a NULL text counts as empty. Its
fingerprint is the polynomial with these bytes as coefficients, taken at 256
modulo a prime. Chunks are hashed independently of one another and combine by
shifting the left part by the length of the right one, so a text of any length
needs one chunk's worth of arithmetic at a time. Texts with equal fingerprints
are then compared chunk by chunk with the one that stays.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import fields, map_batches, read, sized, stored

#: A prime p with (p - 1) / 2 prime too, so that powers of 256 do not repeat within any real text.
MODULUS = 2**120 - 8417
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def chunk_hash(chunk: bytes, modulus: int = MODULUS) -> tuple[int, int]:
    """Fingerprint and length of one chunk."""
    return int.from_bytes(chunk, "big") % modulus, len(chunk)


def combined(left: tuple[int, int], right: tuple[int, int], modulus: int = MODULUS) -> tuple[int, int]:
    """Fingerprint and length of two neighbouring parts from those of each."""
    return (left[0] * pow(256, right[1], modulus) + right[0]) % modulus, left[1] + right[1]


def fingerprint(data: bytes, chunk_bytes: int = 1 << 16, modulus: int = MODULUS) -> int:
    """Fingerprint of a text from those of its chunks."""
    chunks = (chunk_hash(data[i : i + chunk_bytes], modulus) for i in range(0, len(data), chunk_bytes))
    return reduce(lambda a, b: combined(a, b, modulus), chunks, (0, 0))[0]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = 1 << 16,
                 modulus: int = MODULUS) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``fingerprint`` (16 bytes) and ``text_sha256`` of the folded text."""
    schema = T.StructType(fields(docs, id_col) + [
        T.StructField("n_bytes", T.LongType()), T.StructField("fingerprint", T.BinaryType()),
        T.StructField("text_sha256", T.StringType()),
    ])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        folded = [x.as_py().lower() for x in batch.column(1).fill_null("").cast(pa.large_binary())]
        return pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([len(x) for x in folded], pa.int64()),
            pa.array([fingerprint(x, chunk_bytes, modulus).to_bytes(16, "big") for x in folded], pa.binary()),
            pa.array([hashlib.sha256(x).hexdigest() for x in folded], pa.string()),
        ], names=schema.names)

    return map_batches(docs.select(id_col, text_col), run, schema)


def _chunks(text: Column, size: int) -> Column:
    """The chunks of a text as an array of (number, folded characters); an empty text has one."""
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / size).cast("int")
    part = lambda i: F.translate(F.substring(text, i * size + 1, F.lit(size)), UPPER, LOWER)
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("no"), part(i).alias("part")))


def _collisions(docs: DataFrame, prints: DataFrame, id_col: str, text_col: str, chunk_chars: int,
                broadcast_rows: int) -> DataFrame:
    """Rows of ``prints`` whose text differs from the kept text of the same fingerprint.

    Only texts that share a fingerprint are read again. Their ids are sent to
    all executors while there are at most ``broadcast_rows`` of them; beyond
    that Spark joins them by a shuffle. The kept text of a large group is one
    row against many, a join that Spark splits when it is skewed.
    """
    groups = prints.groupBy("fingerprint", "n_bytes").agg(
        F.max(F.struct(F.col(id_col).alias("id"), F.col("text_sha256"))).alias("kept"), F.count("*").alias("rows"))
    # stored, so that Spark can split the rows of a large group in the join
    groups = stored(groups.where("rows > 1"), "fingerprint-groups")
    shared = prints.join(groups, ["fingerprint", "n_bytes"]).select(
        F.col(id_col).alias("id"), "text_sha256", F.col("kept").alias("kept"))
    shared = stored(shared.distinct(), "shared-fingerprints")
    side = sized(shared, broadcast_rows)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # an id may stand on several rows with different texts, which the digest tells apart
    members = rows.join(side, rows["id"].eqNullSafe(side["id"])).select(
        rows["id"], "text", "text_sha256", "kept").where(
        F.sha2(F.translate("text", UPPER, LOWER), 256) == F.col("text_sha256"))
    parts = members.select("id", "text_sha256", "kept", F.explode(_chunks(F.col("text"), chunk_chars)).alias("chunk"))
    is_kept = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("text_sha256") == F.col("kept.text_sha256"))
    kept = parts.where(is_kept).select(
        F.col("text_sha256").alias("of"), F.col("chunk.no").alias("no"), F.col("chunk.part").alias("kept_part"))
    kept = stored(kept.dropDuplicates(["of", "no"]), "kept-chunks")
    both = parts.where(~is_kept).select(
        "id", "text_sha256", F.col("kept.text_sha256").alias("of"), F.col("chunk.no").alias("no"), F.col("chunk.part").alias("part"))
    return both.join(kept, ["of", "no"], "left").where(~F.col("part").eqNullSafe(F.col("kept_part"))).select(
        F.col("id").alias("other_id"), F.col("text_sha256").alias("other")).distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = 1 << 16,
                     modulus: int = MODULUS, broadcast_rows: int = 200_000) -> DataFrame:
    """Group documents with equal texts; the row with the largest id of each group stays.

    Returns one row per input row: its id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. NULL texts are equal to empty ones. A NULL id is smaller
    than any other. Rows that repeat both id and text count in ``group_size``
    and are marked alike, as nothing tells them apart. An empty table gives an
    empty result. Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, chunk_bytes, modulus), "fingerprints")
    others = stored(_collisions(docs, prints, id_col, text_col, chunk_bytes, broadcast_rows), "fingerprint-collisions")
    same = prints[id_col].eqNullSafe(others["other_id"]) & (prints["text_sha256"] == others["other"])
    named = prints.join(others, same, "left").select(
        id_col, "fingerprint", "n_bytes", "text_sha256", F.coalesce("other", F.lit("")).alias("variant"))
    key = ["fingerprint", "n_bytes", "variant"]
    groups = named.groupBy(*key).agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "duplicate-groups")
    keep_id = F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return named.join(groups, key, "left").select(
        id_col, keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col(id_col).eqNullSafe(keep_id).alias("kept"), "text_sha256")


def exact_duplicate_groups(spark, folder: str) -> DataFrame:
    """Groups of equal texts over the whole table of documents."""
    return exact_duplicates(read(spark, folder, "documents"))
