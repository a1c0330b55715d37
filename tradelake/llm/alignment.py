"""Alignment of two tokenizers' tokens over the same texts by interval coalescing.

Both tokenizers cut the same bytes, so every token is an interval of them. The
tokens of both are sorted by where they start, and a running maximum of their
ends is kept. Where a token starts at that maximum, both tokenizers have a
border, and a new group begins. Within a group, each token of the one is linked
to all tokens of the other that share a byte with it.

Texts are cut into words first, which both tokenizers handle alone, so that each
distinct word is encoded once. A cut is made only at a single blank between two
other characters, which neither vocabulary merges with what stands before it.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import fields, map_batches, read, stored
from tradelake.llm.tokens import SPLIT, vocabulary_file


def piece_file(folder: str | None = None) -> str:
    """The model file of the 32k piece vocabulary, in ``folder`` or ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class BytePairs:
    """Encodes texts by a rank file; special tokens' names in a text are plain text."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
        self.tokens = [b""] * (max(pairs.values()) + 1)
        for token, i in pairs.items():
            self.tokens[i] = token

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + x) for x in texts]


class Pieces:
    """Encodes texts by a sentence-piece model, which puts a blank before each text by itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))
        ]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class WordIds:
    """The ids of words by two tokenizers, remembered from batch to batch; None where their bytes are not the word's."""

    def __init__(self, a, b, most: int = 200_000, longest: int = 40):
        self.a, self.b, self.most, self.longest = a, b, most, longest
        self.seen: dict[str, tuple[bytes, bytes] | None] = {}

    def _encoded(self, word: str, a: list[int], b: list[int]) -> tuple[bytes, bytes] | None:
        whole = (" " + word).encode()
        if b"".join([self.a.tokens[i] for i in a]) != whole or b"".join([self.b.tokens[i] for i in b]) != whole:
            return None
        return np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()

    def __call__(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        if len(self.seen) > self.most:
            self.seen.clear()
        new = [w for w in words if w not in self.seen]
        found = dict(zip(new, map(self._encoded, new, self.a(new), self.b(new))))
        self.seen.update((w, ids) for w, ids in found.items() if len(w) <= self.longest)
        return [found[w] if w in found else self.seen[w] for w in words]


def _expanded(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + count[i] - 1`` of all i in a row."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def coalesced(length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two tokenizations of the same bytes, given all tokens' lengths.

    Returns the group of each A and of each B token, and the places of the A and
    of the B token of each link.
    """
    end_a, end_b = np.cumsum(length_a), np.cumsum(length_b)
    start_a, start_b = end_a - length_a, end_b - length_b
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((start,))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    first = np.searchsorted(end_b, start_a, "right")
    count = np.searchsorted(start_b, end_a, "left") - first
    return group[: len(end_a)], group[len(end_a) :], np.repeat(np.arange(len(end_a)), count), _expanded(first, count)


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, and for each word of the texts in order its text and its place among them.

    A text with a blank next to other white space is one word, whole. Empty texts have none.
    """
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    row = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
    place = coded.indices.to_numpy()
    odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in distinct], bool)
    whole = np.unique(row[odd[place]]) if odd.any() else np.empty(0, np.int64)
    if not len(whole):
        return distinct, row, place
    keep = ~np.isin(row, whole)
    longer = [(i, x) for i, x in zip(whole.tolist(), texts.take(pa.array(whole)).to_pylist()) if x]
    row = np.concatenate([row[keep], np.array([i for i, _ in longer], np.int64)])
    place = np.concatenate([place[keep], np.arange(len(distinct), len(distinct) + len(longer))])
    order = np.argsort(row, kind="stable")
    distinct = ["" if o else w for o, w in zip(odd.tolist(), distinct)] + [x for _, x in longer]
    return distinct, row[order], place[order]


def aligned_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of the tokens that two tokenizers make of each text with a blank before it.

    ``ranks`` and ``model`` are the contents of a byte-pair rank file (A) and of a
    sentence-piece model (B). Returns one row per document, repeats included:

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: how many there are,
    - ``groups``: the ids of all groups, as in ``a1,a2|b1;a3|b2,b3``,
    - ``pairs``: the distinct linked id pairs as ``a * 2**32 + b``, ``times``: how often each is linked.

    NULL and empty texts have no tokens, nor has a text that one of the tokenizers
    does not reproduce byte for byte: zeros, an empty string and empty arrays.
    """
    schema = T.StructType(fields(docs, id_col) + [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")] + [
        T.StructField("groups", T.StringType()), T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))])
    held: list = []

    def prepared():
        a, b = BytePairs(ranks), Pieces(model)
        named = lambda marks, n: [mark + str(i) for mark in marks for i in range(n)]
        shown = np.array(named(("", ";", ","), len(a.tokens)) + named(("|", ","), len(b.tokens)), object)
        return WordIds(a, b), np.array([len(x) for x in a.tokens]), np.array([len(x) for x in b.tokens]), shown

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.extend(prepared())
        ids_of, bytes_a, bytes_b, shown = held
        n = batch.num_rows
        distinct, row, place = _words(batch.column(1).cast(pa.string()).fill_null(""))
        used = np.unique(place)
        known = dict(zip(used.tolist(), ids_of([distinct[i] for i in used.tolist()])))
        bad = np.array([known.get(i, ()) is None for i in range(len(distinct))], bool)
        keep = ~np.isin(row, row[bad[place]])
        row, place = row[keep], np.searchsorted(used, place[keep])
        of = [known[i] or (b"", b"") for i in used.tolist()]
        tokens = []
        for side in (0, 1):
            flat = np.frombuffer(b"".join([x[side] for x in of]), "<u4").astype(np.int64)
            count = np.array([len(x[side]) // 4 for x in of], np.int64)
            first = np.cumsum(count) - count
            tokens.append((flat[_expanded(first[place], count[place])], np.repeat(row, count[place])))
        (a, row_a), (b, row_b) = tokens
        group_a, group_b, at_a, at_b = coalesced(bytes_a[a], bytes_b[b])

        # Each group's A ids, then its B ids, each with the mark that stands before it.
        opens_a = np.diff(group_a, prepend=-1) > 0
        opens_b = np.diff(group_b, prepend=-1) > 0
        mark_a = np.where(opens_a, np.diff(row_a, prepend=-1) == 0, 2)
        text_a = mark_a * len(bytes_a) + a
        text_b = 3 * len(bytes_a) + np.where(opens_b, 0, len(bytes_b)) + b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        listed = shown[np.concatenate([text_a, text_b])[order]].tolist()
        n_a, n_b = np.bincount(row_a, minlength=n), np.bincount(row_b, minlength=n)
        cuts = [0, *np.cumsum(n_a + n_b).tolist()]
        groups = ["".join(listed[i:j]) for i, j in zip(cuts, cuts[1:])]

        span = len(bytes_a) * len(bytes_b)
        key, times = np.unique(row_a[at_a] * span + a[at_a] * len(bytes_b) + b[at_b], return_counts=True)
        pair = key % span
        borders = pa.array(np.searchsorted(key, np.arange(n + 1) * span), pa.int32())
        return pa.RecordBatch.from_arrays([
            batch.column(0), *(pa.array(x.astype(np.int64)) for x in (
                n_a, n_b, np.bincount(row_a[opens_a], minlength=n), np.bincount(row_a[at_a], minlength=n))),
            pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(borders, pa.array(pair // len(bytes_b) * 2**32 + pair % len(bytes_b))),
            pa.ListArray.from_arrays(borders, pa.array(times.astype(np.int32))),
        ], names=schema.names)

    return map_batches(docs.select(id_col, text_col), run, schema, rows=200)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each id pair in ``pairs``: the number of rows that link it, and whether no other pair of its A id has more.

    An A id has at most as many partners as the other vocabulary has ids, which bounds the window.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    return counts.withColumn("a", F.shiftright("pair", 32)).join(highest, "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame, most_broadcast: int = 2_000_000) -> DataFrame:
    """Add ``n_best``, the links whose pair is the most frequent one of its A id, and ``count_sum``, the sum of all links' counts.

    The counts of all pairs are sent to every executor if there are at most
    ``most_broadcast``; beyond, Spark joins them by a shuffle. ``aligned`` is
    written once, as it is needed twice.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(rows), "pair-counts")
    if counts.count() <= most_broadcast:
        counts = F.broadcast(counts)
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return rows.join(sums, "_row", "left").withColumns({
        "n_best": F.coalesce("n_best", none), "count_sum": F.coalesce("count_sum", none)}).drop("_row")


def aligned_documents(spark, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary's tokens line up in every document, with a checksum of all groups."""
    with open(vocabulary_file(), "rb") as ranks, open(piece_file(), "rb") as model:
        aligned = aligned_tokens(read(spark, folder, "documents"), ranks.read(), model.read())
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", checksum).drop("groups")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
