"""Search for benchmark items in training texts by BM25 with block-max pruning.

The benchmark forms an inverted index and each passage of a training text is a
query. A term's weight in an item is its BM25 share of the score that the item
gives itself, so 1 means that a passage holds all of an item. Items stand in blocks
that know the largest weight of each term. The sum of these maxima bounds all scores
of a block, and blocks whose bound is below the threshold are skipped. Passages
whose rarer terms cannot make up for the common ones are found by this first. Whatever
passes is checked for the item's question and answer word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import read
from tradelake.llm.words import blocks, letters_table, mixed, split_words, texts

LETTERS = letters_table(fold_case=False, marks=False)
SHINGLE = 5
#: Longer items are indexed in parts of this many words; passages are twice as long and overlap by half.
PART = 64
BLOCK = 4
#: Share of an item's weight that may rest on terms which the first look at a passage leaves out.
MOST_COMMON = 0.3
HITS = T.ArrayType(T.StructType([T.StructField("item_id", T.StringType()), T.StructField("score", T.DoubleType()),
                                 T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType())]))
ARROW_HITS = pa.list_(pa.struct([("item_id", pa.string()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))


def caseless(text: Column) -> Column:
    """Text that is equal for spellings which differ in case only, in any script (``ß`` and ``SS``, ``ς`` and ``Σ`` included)."""
    return F.upper(F.lower(text))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size if len(total) else 0):
        total = mixed(total + hashes[i : i + len(total)])
    return total


@dataclass
class Index:
    """Terms sorted by hash, their postings (part of an item and weight), and their largest weight in each block with them.

    ``common`` marks the most widespread terms, which together make up at most
    ``common_share`` of any part.
    """

    terms: np.ndarray
    starts: np.ndarray
    parts: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    block: np.ndarray
    block_max: np.ndarray
    common: np.ndarray
    common_share: float
    item_of: np.ndarray
    items: list[str]
    run_sizes: list[int]
    checks: list[tuple[np.ndarray, np.ndarray]]


def build_index(ids: list[str], items: list[str], answer_share: float = 0.25, k1: float = 1.2, b: float = 0.75) -> Index:
    """Index items given as ``caseless`` text. The last ``answer_share`` of an item's words count as its answer, the rest as its question."""
    data, offsets = texts(pa.array(items, pa.string()))
    words = split_words(data, offsets, LETTERS)
    bounds = np.searchsorted(words.row, np.arange(len(items) + 1))
    part_words, item_of, run_sizes, checks = [], [], [], []
    for i in range(len(items)):
        own = words.hash[bounds[i] : bounds[i + 1]]
        run_sizes.append(min(SHINGLE, max(len(own), 1)))
        runs = shingles(own, run_sizes[i])
        cut = len(runs) - round(len(runs) * answer_share) if len(runs) > 1 else len(runs)
        checks.append((np.unique(runs[:cut]), np.unique(runs[cut:])))
        for at in range(0, len(own), PART):
            at = max(0, min(at, len(own) - PART))
            part_words.append(own[at : at + PART])
            item_of.append(i)
    sizes = np.array([len(p) for p in part_words], float)
    part = np.repeat(np.arange(len(part_words)), sizes.astype(int))
    all_words = np.concatenate([np.empty(0, np.uint64), *part_words])
    terms, term = np.unique(all_words, return_inverse=True)
    pairs, often = np.unique(term * max(len(part_words), 1) + part, return_counts=True)
    term, part = pairs // max(len(part_words), 1), pairs % max(len(part_words), 1)
    seen_in = np.bincount(term, minlength=len(terms))
    rarity = np.log1p((len(part_words) - seen_in + 0.5) / (seen_in + 0.5))
    weight = rarity[term] * often * (k1 + 1) / (often + k1 * (1 - b + b * sizes[part] / max(sizes.mean() if len(sizes) else 1, 1)))
    weight /= np.bincount(part, weight, len(part_words))[part]
    n_blocks = len(part_words) // BLOCK + 1
    in_block, first = np.unique(term * n_blocks + part // BLOCK, return_index=True)
    block_max = np.maximum.reduceat(weight, first) if len(first) else weight
    block_starts = np.searchsorted(in_block // n_blocks, np.arange(len(terms) + 1))
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    common, share = np.zeros(len(terms), bool), np.zeros(len(part_words))
    for t in np.argsort(-seen_in, kind="stable"):
        own = slice(starts[t], starts[t + 1])
        if (share[part[own]] + weight[own]).max() > MOST_COMMON or seen_in[t] < 2:
            break
        share[part[own]] += weight[own]
        common[t] = True
    return Index(terms, starts, part, weight, block_starts, in_block % n_blocks, block_max, common, share.max(initial=0), np.array(item_of, int), ids, run_sizes, checks)


def postings(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the postings of ``terms``, and which of these each belongs to."""
    count = starts[terms + 1] - starts[terms]
    which = np.repeat(np.arange(len(terms)), count)
    return np.arange(len(which)) + (starts[terms] - np.cumsum(count) + count)[which], which


def open_blocks(index: Index, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Passages and blocks in which the largest weights of the passage's terms add up to ``least`` or more."""
    at, which = postings(index.block_starts, term)
    key = passage[which] * (len(index.item_of) // BLOCK + 1) + index.block[at]
    order = np.argsort(key, kind="stable")
    key, bound = key[order], index.block_max[at[order]]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    use = first[np.add.reduceat(bound, first) >= least - 1e-9] if len(first) else first
    return key[use] // (len(index.item_of) // BLOCK + 1), key[use] % (len(index.item_of) // BLOCK + 1)


def search(index: Index, terms: np.ndarray, opened: np.ndarray, threshold: float) -> dict[int, float]:
    """The items in the blocks ``opened`` that a passage with these distinct terms scores at ``threshold`` or more."""
    at, _ = postings(index.starts, terms)
    at = at[np.isin(index.parts[at] // BLOCK, opened)]
    score = np.bincount(index.parts[at], index.weights[at], len(index.item_of))
    best: dict[int, float] = {}
    for p in np.flatnonzero(score >= threshold):
        best[int(index.item_of[p])] = max(best.get(int(index.item_of[p]), 0), float(score[p]))
    return best


def _hits(index: Index, table: np.ndarray, data: np.ndarray, offsets: np.ndarray, threshold: float, overlap: float, side_overlap: float):
    """Item, score and overlaps of each verified hit, by row."""
    words = split_words(data, offsets, LETTERS)
    rows = len(offsets) - 1
    first_word = np.searchsorted(words.row, np.arange(rows + 1))
    known = np.flatnonzero(table[words.hash & np.uint64(len(table) - 1)])
    place = np.searchsorted(index.terms, words.hash[known])
    place[place == len(index.terms)] = 0
    same = index.terms[place] == words.hash[known] if len(known) else np.zeros(0, bool)
    known, term = known[same], place[same]
    passages = (np.diff(first_word) + PART - 1) // PART + 1
    base = np.cumsum(passages) - passages
    rare = ~index.common[term]
    at = known[rare]
    here = base[words.row[at]] + (at - first_word[words.row[at]]) // PART
    pair = np.unique(np.concatenate([here, here + 1]) * max(len(index.terms), 1) + np.tile(term[rare], 2))
    n_terms = max(len(index.terms), 1)
    passage, opened = open_blocks(index, pair // n_terms, pair % n_terms, threshold - index.common_share)
    found: dict[tuple[int, int], float] = {}
    for p in np.unique(passage):
        row = int(np.searchsorted(base, p, side="right") - 1)
        first = first_word[row] + (p - base[row] - 1) * PART
        a, b = np.searchsorted(known, [max(first, first_word[row]), min(first + 2 * PART, first_word[row + 1])])
        for item, score in search(index, np.unique(term[a:b]), opened[passage == p], threshold).items():
            found[row, item] = max(found.get((row, item), 0), score)
    out: dict[int, list] = {}
    runs: dict[tuple[int, int], np.ndarray] = {}
    for (row, item), score in sorted(found.items()):
        size = index.run_sizes[item]
        if (row, size) not in runs:
            runs = {k: v for k, v in runs.items() if k[0] == row} | {(row, size): shingles(words.hash[first_word[row] : first_word[row + 1]], size)}
        held = [np.isin(part, runs[row, size]) for part in index.checks[item]]
        question, answer = (float(h.mean()) if len(h) else 1.0 for h in held)
        if np.concatenate(held).mean() >= overlap and min(question, answer) >= side_overlap:
            out.setdefault(row, []).append({"item_id": index.items[item], "score": score, "question_overlap": question, "answer_overlap": answer})
    return out


def benchmark_hits(text: Column, index: Index, threshold: float = 0.6, overlap: float = 0.8, side_overlap: float = 0.5) -> Column:
    """The items found in each whole text.

    An item is found when a passage scores ``threshold`` or more, at least
    ``overlap`` of its five-word runs stand in the text, and at least
    ``side_overlap`` of those of its question and of its answer each. An item of
    fewer words is found wherever all of them stand in a row. Texts without a hit,
    NULL ones included, get an empty array.
    """
    table = np.zeros(1 << max(16, (8 * len(index.terms)).bit_length()), bool)  # words absent here are no terms
    table[index.terms & np.uint64(len(table) - 1)] = True

    def run(column: pa.Array) -> pa.Array:
        data, offsets = texts(column)
        hits = [[] for _ in range(len(column))]
        for a, b in blocks(offsets):
            for row, found in _hits(index, table, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], threshold, overlap, side_overlap).items():
                hits[a + row] = found
        return pa.array(hits, ARROW_HITS)

    return F.arrow_udf(run, HITS)(caseless(text))


def indexes(items: DataFrame, per_index: int = 20_000):
    """Indexes over all items, each with at most ``per_index`` of them, which bounds what is sent to the executors."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), caseless(F.col("text")).alias("text")).where(F.col("text").isNotNull())
    count = rows.count()
    parts = -(-count // per_index)
    for k in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        own.sort(key=lambda r: (r.item_id or "", r.text))
        yield build_index([r.item_id for r in own], [r.text for r in own])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: the document's id, the item and how much of it is there."""
    docs = read(spark, folder, "documents")
    found = None
    for index in indexes(read(spark, folder, "benchmark")):
        hits = docs.select("doc_id", F.explode(benchmark_hits(F.col("text"), index)).alias("hit")).select("doc_id", "hit.*")
        found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], T.StructType([docs.schema["doc_id"], *HITS.elementType.fields]))
    return found


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in indexes(read(spark, folder, "benchmark")):
        docs = docs.where(F.size(benchmark_hits(F.col("text"), index)) == 0)
    return docs
