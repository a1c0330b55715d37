"""Packing of text pieces into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths, as attention stays within a piece). Pieces are placed in
order of falling length. Each goes to the open sequence that holds it under every
capacity and fits best, either by the smallest weighted norm of what would stay
free or by the largest weighted dot product of demand and free space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import read, stored
from tradelake.llm.tokens import token_pieces, vocabulary_file


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The sequence number of each piece. A piece above a capacity by itself gets a sequence of its own.

    ``capacity`` and ``weights`` stand for tokens, documents and attention cost.
    Ties go to the sequence opened first.
    """
    demand = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacity
    out = np.empty(len(lengths), np.int64)
    free, number = np.empty((1024, 3)), np.empty(1024, np.int64)
    n_open, opened = 0, 0
    smallest = demand.min(axis=0) if len(demand) else None
    slack = 1e-12
    for k in np.argsort(-lengths, kind="stable"):
        need = demand[k]
        rest = free[:n_open] - need
        fits = np.flatnonzero((rest >= -slack).all(axis=1))
        if len(fits):
            score = (rest[fits] ** 2) @ weights if rule == "norm" else -((free[fits] * need) @ weights)
            at = fits[np.argmin(score)]
            free[at] = rest[at]
            out[k] = number[at]
            full = (free[at] < smallest - slack).any()
        else:
            if n_open == len(free):
                free, number = np.concatenate([free, np.empty_like(free)]), np.concatenate([number, np.empty_like(number)])
            at = n_open
            free[at], number[at], out[k] = 1 - need, opened, opened
            n_open, opened = n_open + 1, opened + 1
            full = (free[at] < smallest - slack).any()
        if full:  # nothing fits any more: the last open one takes its place
            n_open -= 1
            free[at], number[at] = free[n_open], number[n_open]
    return out


def packed(pieces: DataFrame, key: list[str], most_tokens: int = 1024, most_documents: int | None = None,
           most_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
           rule: str = "norm", pieces_per_task: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Pieces are dealt by a hash of ``key`` into groups of about
    ``pieces_per_task``, and each group is packed by itself: the groups are of
    bounded size, and what they waste is at most a few sequences each. Without
    ``most_documents`` and ``most_attention`` these capacities are what
    ``most_tokens`` allows anyway. Existing columns of the two names are
    replaced. An empty table gives an empty result.
    """
    capacity = np.array([most_tokens, most_documents or most_tokens, most_attention or most_tokens**2], float)
    weight = np.array(weights, float)
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, round(pieces.count() / pieces_per_task))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = pieces.columns

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([(k, "ascending") for k in key])
        lengths = group["length"].to_numpy().astype(np.int64)
        sequence = best_fit(lengths, capacity, weight, rule)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.flatnonzero(np.diff(sequence[order], prepend=-1))
        offset = np.empty_like(lengths)
        offset[order] = before - np.repeat(before[first], np.diff(first, append=len(order)))
        base = pc.multiply(group["_group"].cast(pa.int64()), 1 << 32)
        return group.select(names).append_column("sequence_id", pc.add(base, pa.array(sequence))).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(run, schema)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    return pack_texts(read(spark, folder, "documents"))


def pack_texts(docs: DataFrame, most_tokens: int = 1024) -> DataFrame:
    """Token pieces of ``docs`` with their checksum and place; only the short columns are shuffled."""
    pieces = token_pieces(docs, vocabulary_file(), most_tokens).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(stored(pieces, "pieces"), ["doc_id", "piece", "start", "length", "ids_crc32"], most_tokens)


def packed_sequences(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of ``docs`` and their places in sequences, as the last stage of a pipeline."""
    return pack_texts(docs)
