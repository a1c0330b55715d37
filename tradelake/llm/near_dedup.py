"""Near duplicates by SimHash fingerprints, compared through pivot distance tables.

Each fingerprint's Hamming distances to a set of fixed reference fingerprints are
kept. Two fingerprints that differ in d bits differ by at most d in every such
distance, so a pair with a larger difference is discarded unseen. The distances
are also kept for each of five segments of the 64 bits: with at most three
differing bits two segments agree wholly, and so do all their distances. These
make the keys under which fingerprints meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.components import components
from tradelake.llm.tables import fields, map_batches, read, same_row, sized, stored, text_key

#: Reference fingerprints, pseudo-random and fixed; the first eight also serve for the segments.
REFERENCES = np.array([xxhash.xxh64_intdigest(f"reference {i}") for i in range(32)], np.uint64)
BLOCK = 4096


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text with A-Z folded; 0 without any word."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i : i + (1 << 15)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def simhashes(docs: DataFrame, keep: list[str], text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (as a signed number) of each whole text (NULL: as an empty one)."""
    schema = T.StructType(fields(docs, *keep) + [T.StructField("fingerprint", T.LongType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("_text").fill_null("").cast(pa.large_binary())
        found = np.fromiter((simhash(x.as_py(), shingle_words) for x in texts), np.uint64, len(texts))
        return pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(found.view(np.int64))], names=schema.names)

    return map_batches(docs.select(*keep, F.col(text_col).alias("_text")), run, schema)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cells(most_bits: int) -> list[Column]:
    """The keys of a fingerprint: the segment distances of all segments but ``most_bits``, for each choice of these."""
    parts = most_bits + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    of = []
    for a, b in zip(edges, edges[1:]):
        mask = ((1 << b) - (1 << a)) & ((1 << 64) - 1)
        of.append([F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(int(r)))).bitwiseAND(F.lit(_signed(mask)))) for r in REFERENCES[:8]])
    return [F.xxhash64(F.lit(n), *of[i], *of[j]) for n, (i, j) in enumerate(combinations(range(parts), 2))]


def near_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever fingerprints within ``most_bits`` connect: one fewer than members per component."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    rest, links = np.arange(len(prints)), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.flatnonzero(np.abs(table[rest] - table[at]).max(axis=1) <= most_bits)
            near = near[np.bitwise_count(prints[rest[near]] ^ prints[at]) <= most_bits]
            found = rest[near]
            links += [(at, x) for x in found]
            queue += found.tolist()
            rest = np.delete(rest, near)
    return links


def fingerprint_links(prints: DataFrame, most_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints that differ in at most ``most_bits`` bits.

    The links connect exactly what all such pairs connect. Keys with more than
    ``block`` fingerprints are split into blocks that are compared two by two,
    each pair of blocks in a task of its own.
    """
    cells = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*_cells(most_bits))).alias("cell"))
    counts = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    groups = cells.join(counts, "cell").select("cell", "fingerprint", F.explode(pairs).alias("pair")).groupBy("cell", "pair").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("prints"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for group in batch.column(0):
            members = group.values.to_numpy().view(np.uint64)
            if links := near_links(members, most_bits):
                at = np.array(links)
                a.append(members[at[:, 0]].view(np.int64))
                b.append(members[at[:, 1]].view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return map_batches(groups.select("prints"), run, T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


def near_duplicates(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    most_bits: int = 3) -> DataFrame:
    """Add ``fingerprint`` and ``component`` (signed numbers) and ``component_id`` to the columns ``keep``, which include the id.

    A component holds all documents reachable through fingerprints that differ in
    at most ``most_bits`` bits. ``component`` is the smallest of them and
    ``component_id`` the smallest document id. Repeated ids may stand in several. NULL
    and empty texts have fingerprint 0. A NULL id never names a component unless
    all ids in it are NULL. Repeated rows get the same result each. An empty
    table gives an empty result.
    """
    prints = stored(simhashes(docs, keep, text_col, shingle_words), "simhashes")
    reached = components(fingerprint_links(prints, most_bits)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    # both are stored, so that Spark can split a large component or group of copies in the join
    ids = stored(reached.join(first, "fingerprint").groupBy("component").agg(F.min("first").alias("component_id")), "component-ids")
    named = first.join(reached.join(ids, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(stored(named, "fingerprint-components"), "fingerprint").select(
        *keep, "fingerprint", "component", "component_id")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(read(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns.

    Of rows that repeat both that id and its text, one stays.
    """
    keyed = docs.withColumn("_key", text_key())
    found = near_duplicates(keyed, ["doc_id", "_key"])
    per_row = found.groupBy("doc_id", "_key", "component", "component_id").agg(F.count("*").alias("copies"))
    names = F.col("doc_id").eqNullSafe(F.col("component_id"))
    best = per_row.where(names).groupBy("component").agg(F.min("_key").alias("best"))
    # only rows that name their component need to meet the best of them; the others are spread
    meets = F.when(names, F.lit(0)).otherwise(F.xxhash64("doc_id", "_key"))
    judged = per_row.withColumn("meets", meets).join(best.withColumn("meets", F.lit(0).cast("long")), ["component", "meets"], "left")
    judged = judged.withColumn("stays", names & (F.col("_key") == F.col("best")))
    judged = stored(judged.where("not stays or copies > 1").select("doc_id", "_key", "stays"), "near-duplicates")
    gone, repeated = sized(judged), judged.where("stays")
    kept = keyed.join(gone, same_row(keyed, gone), "left_anti")
    if not repeated.isEmpty():
        kept = kept.union(keyed.join(repeated, same_row(keyed, repeated), "left_semi").dropDuplicates(["doc_id", "_key"]))
    return kept.drop("_key")
