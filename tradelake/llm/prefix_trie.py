"""The trie of conversations' common beginnings, from vertical bitmaps.

Conversations are handled in shards of a few thousand. A shard's index holds,
for each position and turn, a bitset of the conversations with that turn there. A
depth-first walk intersects a node's bitset with the index entries of the next
position: each intersection is a child, and its number of set bits the child's
conversations. Nodes of all shards are then merged by a hash of their turns.

Sums over subtrees need no walk over the merged trie. Each node is owned by its
smallest conversation, which then owns everything below that it passes through.
So all that a conversation adds to its ancestors follows from the depth at which
its own nodes begin, and is summed like any other count.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import map_batches, stored

ROOT = bytes(16)
NODE = "key binary, parent binary, depth long, bytes long, n_convs long, conv_id long, ends array<long>"
SUMS = "key binary, n_leaves long, saved_tokens long"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order, as ``path``: a 128-bit hash of role and text, and the text's length in bytes.

    Only these short values are shuffled. Conversations named in
    ``conversations`` alone have an empty path.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.octet_length(text).cast("long").alias("bytes"))
    in_order = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["a"], t["b"], t["bytes"]))
    out = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(in_order.alias("path"))
    if conversations is None:
        return out
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    return ids.join(out, "conv_id", "left").withColumn("path", F.coalesce("path", F.array().cast(out.schema["path"].dataType)))


class Shard:
    """The index of some conversations' paths, and the walk over their trie."""

    def __init__(self, path: pa.ListArray):
        turn = path.flatten()
        self.turns = list(zip(*(turn.field(i).to_pylist() for i in range(3))))
        size = path.value_lengths().to_pylist()
        self.first = [0, *pc.cumulative_sum(path.value_lengths().cast(pa.int64())).to_pylist()]
        self.having: defaultdict[tuple, int] = defaultdict(int)
        self.ending: defaultdict[int, int] = defaultdict(int)
        for i, n in enumerate(size):
            bit = 1 << i
            self.ending[n] |= bit
            for depth, turn in enumerate(self.turns[self.first[i] : self.first[i] + n]):
                self.having[depth, turn] |= bit
        self.all = (1 << len(size)) - 1

    def nodes(self) -> Iterator[tuple[int, int, bytes, int, int]]:
        """Per node: its parent's place among the nodes (-1: none), depth, key, last text's bytes, and bitset. Parents come first."""
        place, waiting = 0, [(-1, 0, ROOT, 0, self.all)]
        while waiting:
            node = waiting.pop()
            yield node
            _, depth, key, _, members = node
            rest = members & ~self.ending[depth]
            while rest:
                turn = self.turns[self.first[lowest(rest)] + depth]
                child = rest & self.having[depth, turn]
                rest ^= child
                own = hashlib.blake2b(key + repr(turn).encode(), digest_size=16).digest()
                waiting.append((place, depth + 1, own, turn[2], child))
            place += 1


def lowest(bits: int) -> int:
    """The place of the lowest set bit."""
    return (bits & -bits).bit_length() - 1


def places(bits: int) -> Iterator[int]:
    """The places of all set bits, rising."""
    while bits:
        yield (low := lowest(bits))
        bits ^= 1 << low


def _shard_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per node of the shard: how many conversations it has, the smallest, and those that end there. Conversations must be sorted."""
    order = pc.sort_indices(batch.column(0))
    ids, shard = batch.column(0).take(order).to_pylist(), Shard(batch.column(1).take(order))
    keys: list[bytes] = []
    rows = []
    for parent, depth, key, size, members in shard.nodes():
        keys.append(key)
        ends = [ids[i] for i in places(members & shard.ending[depth])]
        rows.append((key, keys[parent] if parent >= 0 else None, depth, size, members.bit_count(), ids[lowest(members)], ends))
    types = (pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.int64()))
    names = ("key", "parent", "depth", "bytes", "n_convs", "conv_id", "ends")
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)


def _shard_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per node of the shard: leaves that its conversations own below it, and text bytes there that they share with an owner."""
    shard = Shard(batch.column(1))
    begins: defaultdict[int, int] = defaultdict(int)
    leaves = 0
    for i, (depth, leaf) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
        if depth is not None:
            begins[depth] |= 1 << i
            leaves |= leaf << i
    owned = [begins[0]]
    for depth in range(1, max(shard.ending, default=0) + 1):
        owned.append(owned[-1] | begins[depth] if depth in begins else owned[-1])
    nodes = [(parent, key, (members & leaves).bit_count(), size * (members & ~owned[depth]).bit_count())
             for parent, depth, key, size, members in shard.nodes()]
    saved = [n[3] for n in nodes]
    for place in range(len(nodes) - 1, 0, -1):
        saved[nodes[place][0]] += saved[place]
    return pa.RecordBatch.from_arrays([
        pa.array([n[1] for n in nodes], pa.binary()), pa.array([n[2] for n in nodes], pa.int64()), pa.array(saved, pa.int64()),
    ], names=["key", "n_leaves", "saved_tokens"])


def _joined_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Neighbouring rows with one key become one row with the smallest id and all ids as text."""
    keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
    cuts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]] + [len(keys)]
    runs = [(keys[i], ids[i], ",".join(map(str, ids[i:j]))) for i, j in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*runs) if runs else [[]] * 3, (pa.binary(), pa.int64(), pa.string()))],
                                      names=["key", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts joined by commas, as they stream by in order."""
    key, state = None, None
    for batch in batches:
        done = []
        for k, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if k == key:
                state.update(b",")
            else:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = k, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                         names=["key", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def end_checksums(ends: DataFrame) -> DataFrame:
    """Per ``key``, the SHA-256 of its ``conv_id`` values, rising and joined by commas.

    Ids are sorted and joined in ranges first, so that the task that hashes a key
    with very many reads them as a few long texts, one at a time.
    """
    texts = map_batches(ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"), _joined_ids,
                        T.StructType.fromDDL("key binary, first long, ids string"), rows=10_000)
    return texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hashed, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = 4096) -> DataFrame:
    """One row per distinct beginning of a conversation, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, NULL first, equal ones by role and a hash of
    the text. NULL roles and texts count as empty, and rows without ``conv_id``
    are left out. ``conversations`` may name ids that have no turn. The root, at
    depth 0, is the beginning without turns; an empty table has no node. Returns:

    - ``conv_id``, ``depth``: the smallest conversation with that beginning, and its number of turns,
    - ``parent_conv_id``: the same of the beginning that is one turn shorter (NULL for the root),
    - ``n_convs``, ``n_children``: conversations that begin so, and different next turns,
    - ``n_leaves``: beginnings at or below the node that no conversation continues,
    - ``saved_tokens``: text bytes at or below the node that need not be stored or computed again when each beginning is kept once,
    - ``ends_sha256``: a checksum of the conversations that end there.

    ``shard`` bounds the conversations that are walked together.
    """
    told = stored(paths(turns, conversations), "paths")
    partial = stored(map_batches(told, _shard_nodes, T.StructType.fromDDL(NODE), shard), "shard-nodes")
    nodes = stored(partial.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max(F.struct("depth", "n_children"))["n_children"].alias("below"))
    owners = told.join(owned, "conv_id", "left").select("conv_id", "path", "owned_from", (F.col("below") == 0).cast("int").alias("leaf"))
    sums = map_batches(owners, _shard_sums, T.StructType.fromDDL(SUMS), shard).groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = end_checksums(partial.select("key", F.explode("ends").alias("conv_id")))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "key").join(ends, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
