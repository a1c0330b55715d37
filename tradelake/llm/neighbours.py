"""Nearest neighbours by inner product, from a navigable small-world graph per shard.

Vectors are dealt into shards by a hash of their id. Each shard gets a graph of
several layers, held as one flat array of neighbours per layer: all vectors are in
the lowest, and each layer above has about one in sixteen of those below. A search
goes down from the top, and keeps a list of the best vectors found in each layer.
Many searches advance in step, so that every step is a few array operations. Each
query is searched in every shard, and the shards' results are merged.

The graph links near vectors by distance. One more component, which makes all
vectors equally long, turns the largest inner product into the smallest distance.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import read, stored

LINKS = 16


def _searched(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best vectors found for each query, best first; -1 where there are fewer.

    ``entries`` has the places where each query's search begins. ``links`` has -1
    where a vector has fewer neighbours.
    """
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # place -1
    found = np.full((len(queries), width), -1)
    score = np.full((len(queries), width), -np.inf, np.float32)
    waiting = np.zeros((len(queries), width), bool)
    new, active = entries, np.arange(len(queries))
    while len(active):
        row, column = np.nonzero(~seen[active[:, None], new])
        place = new[row, column]
        seen[active[row], place] = True
        product = np.full(new.shape, -np.inf, np.float32)
        product[row, column] = np.einsum("ij,ij->i", vectors[place], queries[active[row]])
        both = np.concatenate([score[active], product], axis=1)
        best = np.argsort(-both, axis=1)[:, :width]
        score[active] = np.take_along_axis(both, best, axis=1)
        found[active] = np.where(score[active] > -np.inf, np.take_along_axis(np.concatenate([found[active], new], axis=1), best, axis=1), -1)
        waiting[active] = np.take_along_axis(np.concatenate([waiting[active], product > -np.inf], axis=1), best, axis=1)
        active = active[waiting[active].any(axis=1)]
        step = waiting[active].argmax(axis=1)
        waiting[active, step] = False
        new = links[found[active, step]]
    return found


def _diverse(vectors: np.ndarray, place: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """``most`` of the vectors ``near`` for each of ``place``.

    First come those that are nearer to it than to any chosen before them, which
    keeps ways open in all directions, then the nearest of the rest. -1 stands
    for none in ``near`` and in the result.
    """
    x = vectors[near]
    own = np.where(near >= 0, np.matmul(x, vectors[place][:, :, None])[:, :, 0], -np.inf)
    order = np.argsort(-own, axis=1)
    near, own, x = (np.take_along_axis(v, order.reshape(order.shape + (1,) * (v.ndim - 2)), axis=1) for v in (near, own, x))
    among = np.matmul(x, x.transpose(0, 2, 1))
    chosen, covered = np.zeros(near.shape, bool), np.full(near.shape, -np.inf, np.float32)
    for k in range(near.shape[1]):
        chosen[:, k] = (near[:, k] >= 0) & (own[:, k] > covered[:, k])
        covered = np.where(chosen[:, k, None], np.maximum(covered, among[:, k]), covered)
    rank = np.argsort(np.where(chosen, 0, np.where(near >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
    out = np.take_along_axis(near, rank, axis=1)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


def _layer(vectors: np.ndarray, width: int, block: int = 512) -> np.ndarray:
    """Up to ``2 * LINKS`` neighbours of each vector.

    Vectors are added in blocks, each linked to diverse ones among the nearest of
    all before it. So the first ones have far links, and later ones near links.
    Every link is then made the other way as well, and each vector keeps its most
    diverse ones.
    """
    ahead = np.full((len(vectors), LINKS), -1)
    for first in range(0, len(vectors), block):
        new = np.arange(first, min(first + block, len(vectors)))
        product = vectors[new] @ vectors[: new[-1] + 1].T
        product[new[:, None] <= np.arange(new[-1] + 1)] = -np.inf
        most = min(width, product.shape[1])
        near = np.argpartition(-product, most - 1, axis=1)[:, :most]
        near[np.take_along_axis(product, near, axis=1) == -np.inf] = -1
        ahead[new] = _diverse(vectors, new, near, LINKS)
    source, target = np.repeat(np.arange(len(vectors)), LINKS), ahead.ravel()
    source, target = np.concatenate([source, target])[np.tile(target >= 0, 2)], np.concatenate([target, source])[np.tile(target >= 0, 2)]
    product = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-product, target))
    source, target = source[order], target[order]
    count = np.bincount(target, minlength=len(vectors))
    place = np.arange(len(target)) - np.repeat(np.cumsum(count) - count, count)
    most = 4 * width
    near = np.full((len(vectors), min(most, count.max(initial=1))), -1)
    near[target[place < most], place[place < most]] = source[place < most]
    links = np.full((len(vectors), 2 * LINKS), -1)
    by_count = np.argsort(count, kind="stable")
    for first in range(0, len(vectors), block):
        some = by_count[first : first + block]
        links[some] = _diverse(vectors, some, near[some, : max(1, count[some[-1]])], 2 * LINKS)
    return links


def _entries(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray, width: int = 8) -> np.ndarray:
    """Where searches of the lowest layer begin: the best vectors of the layers above, from the top down."""
    entry = np.zeros((len(queries), 1), np.int64)
    for links in upper:
        entry = _searched(vectors[: len(links)], links, queries, entry, width)
    return entry


def graph(vectors: np.ndarray, width: int = 64) -> list[np.ndarray]:
    """The neighbour arrays of all layers from the top down. A layer has the first vectors, as many as its array has rows."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    return [_layer(vectors[:size], width) for size in reversed(sizes)]


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more component, among which the nearest is that with the largest inner product."""
    square = (vectors.astype(np.float64) ** 2).sum(axis=1)
    most = square.max(initial=0)
    return (np.concatenate([vectors, np.sqrt(most - square)[:, None]], axis=1) / np.sqrt(most or 1)).astype(np.float32)


def usable(vector: str) -> Column:
    """Whether a vector is neither NULL, empty nor all zero, and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def shard_graphs(vectors: DataFrame, shards: int, width: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per shard and vector length: its distinct vectors, the graph's layers as flat arrays, and the ids in the vectors' order.

    Equal vectors are one place in the graph; ``copies`` says how many ids each has.
    """
    kind = vectors.schema[vector_col].dataType
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("length", T.IntegerType()), T.StructField("ids", T.ArrayType(T.LongType())),
        T.StructField("copies", T.ArrayType(T.IntegerType())), T.StructField("vectors", kind), T.StructField("links", T.ArrayType(T.ArrayType(T.IntegerType())))])
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(shards)).alias("shard"), F.size(vector_col).alias("length"),
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    def built(table: pa.Table) -> pa.Table:
        ids, x = table["id"].to_numpy(), _matrix(table["vector"])
        order = np.lexsort((*x.T[::-1], ids))  # of repeated ids, the smallest vector counts
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        x, group = np.unique(x[order], axis=0, return_inverse=True)
        mixed = np.random.default_rng(len(x)).permutation(len(x))
        group = np.argsort(mixed)[group.ravel()]
        ids, x = ids[order][np.argsort(group, kind="stable")], x[mixed]
        one = lambda value, kind: pa.array([value], kind)
        return pa.Table.from_arrays([
            table["shard"][:1], table["length"][:1], one(ids, pa.list_(pa.int64())), one(np.bincount(group), pa.list_(pa.int32())),
            one(x.ravel(), table["vector"].type),
            one([links.ravel().astype(np.int32) for links in graph(_lengthened(x), width)], pa.list_(pa.list_(pa.int32()))),
        ], names=schema.names)

    return rows.groupBy("shard", "length").applyInArrow(built, schema)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, width: int = 64, per_shard: int = 16_384, per_block: int = 8192,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query, the ``k`` nearest of ``vectors`` by inner product, as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Equally near ones are ranked by id. A query's own id is left out. Vectors that
    are NULL, empty, zero, or have a NULL or non-finite component take no part,
    nor do rows without an id; of rows that repeat an id, one counts. Vectors are
    only compared with those of equal length. Scores are exact, computed in double
    precision; which vectors are found is approximate, the better the larger
    ``width`` is. A shard has about ``per_shard`` vectors, and a task searches one
    shard for at most about ``per_block`` queries.
    """
    shards = max(1, round(vectors.count() / per_shard))
    graphs = stored(shard_graphs(vectors, shards, id_col=id_col, vector_col=vector_col), "graphs")
    asked = queries.where(F.col(id_col).isNotNull() & usable(vector_col)).groupBy(F.col(id_col).cast("long").alias("query_id")).agg(F.min(vector_col).alias("query"))
    asked = stored(asked.withColumn("length", F.size("query")), "queries")
    blocks = max(1, round(asked.count() / per_block))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    names = ["query_id", "vec_id", "score"]

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if index.num_rows and queries.num_rows:
            ids, copies, x = (index[c].combine_chunks().flatten().to_numpy() for c in ("ids", "copies", "vectors"))
            x = x.reshape(len(copies), -1)
            layers = [v.values.to_numpy().reshape(-1, 2 * LINKS).astype(np.int64) for v in index["links"].combine_chunks().flatten()]
            longer, own, q = _lengthened(x), queries["query_id"].to_numpy(), _matrix(queries["query"])
            unit = np.concatenate([q, np.zeros((len(q), 1))], axis=1)
            unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True)).astype(np.float32)
            begin, nth = np.cumsum(copies) - copies, np.arange(k + 1)
            for first in range(0, len(q), 512):
                part = slice(first, first + 512)
                found = _searched(longer, layers[-1], unit[part], _entries(longer, layers[:-1], unit[part]), max(width, k + 1))
                score = np.matmul(x[found].astype(np.float64), q[part].astype(np.float64)[:, :, None])[:, :, 0]
                score[found < 0] = -np.inf
                best = np.lexsort((ids[begin[found]], -score), axis=1)[:, : k + 1]
                found, score = np.take_along_axis(found, best, axis=1), np.take_along_axis(score, best, axis=1)
                real = nth < copies[found][:, :, None]
                vec = ids[np.where(real, begin[found][:, :, None] + nth, 0)].reshape(len(found), -1)
                score = np.where(real, score[:, :, None], -np.inf).reshape(len(found), -1)
                score[vec == own[part, None]] = -np.inf
                best = np.lexsort((vec, -score), axis=1)[:, :k]
                vec, score = np.take_along_axis(vec, best, axis=1), np.take_along_axis(score, best, axis=1)
                real = score > -np.inf
                for column, values in zip(out, (np.repeat(own[part], real.sum(axis=1)), vec[real], score[real])):
                    column.append(values)
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in out], names=names)

    keys = ["shard", "length", "block"]
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
