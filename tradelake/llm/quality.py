"""Text quality by a sparse ensemble of rules over text statistics.

Small boosted trees are grown on a bounded sample of labelled texts. Every path
from a root to a node is a rule, a conjunction of thresholds. A logistic model with
an absolute-value penalty keeps few of them, and those become one Spark column
expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import fields, fold, map_batches, read, sampled_ids
from tradelake.llm.words import blocks, letters_table, split_words, texts

STATISTICS = ("words", "bytes_per_word", "upper_share", "digit_share", "mark_share", "pipe_share", "distinct_share",
              "repeat_share", "marked_words", "words_per_line")
LETTERS = letters_table(fold_case=True, marks=True)
KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "pipe": [124], "line": [10],
    "mark": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,|"],
}


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    rows = len(offsets) - 1
    words = split_words(data, offsets, LETTERS)
    count = np.bincount(words.row, minlength=rows)
    some = np.maximum(count, 1)
    of_kind = {}
    for name, members in KINDS.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        of_kind[name] = total[offsets[1:]] - total[offsets[:-1]]
    size = np.maximum(np.diff(offsets), 1)
    order = np.lexsort((words.hash, words.row))
    row, code = words.row[order], words.hash[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    again = (words.row[1:] == words.row[:-1]) & (words.hash[1:] == words.hash[:-1])
    last = data[words.end - 1] if len(words.end) else np.empty(0, np.uint8)
    ends_marked = np.isin(last, list(KINDS["mark"]))
    letters = np.maximum(of_kind["upper"] + of_kind["lower"], 1)
    return np.stack([
        count, np.bincount(words.row, words.end - words.start, rows) / some, of_kind["upper"] / letters, of_kind["digit"] / size,
        of_kind["mark"] / size, of_kind["pipe"] / some, np.bincount(row[new], minlength=rows) / some,
        np.bincount(words.row[1:][again], minlength=rows) / some, np.bincount(words.row[ends_marked], minlength=rows) / some,
        count / (of_kind["line"] + 1),
    ], axis=1).astype(float)


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the statistics of each whole text (NULL: as an empty one)."""
    schema = T.StructType(fields(docs, *keep) + [T.StructField(f"stat_{s}", T.DoubleType()) for s in STATISTICS])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = texts(batch.column("_text"))
        found = np.concatenate([_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in blocks(offsets)])
        return pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *(pa.array(c) for c in found.T.copy())], names=schema.names)

    return map_batches(docs.select(*keep, F.col(text_col).alias("_text")), run, schema)


#: A condition: the statistic's number, the threshold, and whether values above it are meant.
Rule = tuple[tuple[int, float, bool], ...]


@dataclass
class RuleModel:
    rules: list[Rule]
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """The chance of label 1 as an expression over the columns of ``text_statistics``."""
        total = F.lit(float(self.bias))
        for rule, weight in zip(self.rules, self.weights):
            holds = F.lit(True)
            for k, cut, above in rule:
                value = F.col(f"stat_{STATISTICS[k]}")
                holds = holds & (value > cut if above else value <= cut)
            total = total + F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    holds = np.ones(len(x), bool)
    for k, cut, above in rule:
        holds &= x[:, k] > cut if above else x[:, k] <= cut
    return holds


def tree_rules(x: np.ndarray, target: np.ndarray, cuts: list[np.ndarray], depth: int, least: int) -> tuple[list[Rule], np.ndarray]:
    """All paths of one regression tree, and its prediction of ``target``."""
    rules, predicted = [], np.zeros(len(x))

    def grow(rows: np.ndarray, path: Rule) -> None:
        part = target[rows]
        predicted[rows] = part.mean()
        if path:
            rules.append(path)
        if len(path) == depth or len(rows) < 2 * least:
            return
        best = (1e-9, None)
        for k, places in enumerate(cuts):
            if not len(places):
                continue
            place = np.searchsorted(places, x[rows, k], side="left")
            n = np.cumsum(np.bincount(place, minlength=len(places) + 1))[:-1]
            s = np.cumsum(np.bincount(place, part, len(places) + 1))[:-1]
            m = len(rows) - n
            gain = np.where((n >= least) & (m >= least), s**2 / np.maximum(n, 1) + (part.sum() - s) ** 2 / np.maximum(m, 1), -1)
            gain = gain - part.sum() ** 2 / len(rows)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (gain[at], (k, float(places[at])))
        if best[1]:
            k, cut = best[1]
            above = x[rows, k] > cut
            grow(rows[~above], path + ((k, cut, False),))
            grow(rows[above], path + ((k, cut, True),))

    grow(np.arange(len(x)), ())
    return rules, predicted


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.002, steps: int = 400,
              seed: int = 1) -> RuleModel:
    """Grow boosted trees, then weigh their rules by logistic regression with an L1 penalty (proximal gradient)."""
    if len(y) == 0 or y.min() == y.max():
        return RuleModel([], np.zeros(0), 0.0 if len(y) == 0 else (4.0 if y[0] else -4.0))
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(c, np.linspace(0.01, 0.99, 50))) for c in x.T]
    score = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        part = rng.permutation(len(y))[: max(len(y) // 2, min(len(y), 50))]
        found, _ = tree_rules(x[part], (y - 1 / (1 + np.exp(-score)))[part], cuts, depth, max(3, len(part) // 500))
        leaves = [r for r in found if not any(o[: len(r)] == r and len(o) > len(r) for o in found)]
        rest = y - 1 / (1 + np.exp(-score))
        for leaf in leaves:
            holds = _covers(leaf, x)
            if holds.any():
                score[holds] += np.clip(2 * rest[holds].mean(), -1, 1)
        rules |= dict.fromkeys(found)
    names = list(rules)
    table = np.stack([_covers(r, x) for r in names], axis=1).astype(np.float32) if names else np.zeros((len(y), 0), np.float32)
    mean, spread = table.mean(axis=0), np.maximum(table.std(axis=0), 0.02)
    scaled = np.hstack([(table - mean) / spread, np.ones((len(y), 1), np.float32)])
    v = np.ones(scaled.shape[1], np.float32)
    for _ in range(20):
        v = scaled.T @ (scaled @ v)
        v /= np.linalg.norm(v)
    pace = 4 * len(y) / max(float(np.linalg.norm(scaled @ v)) ** 2, 1e-9) * 0.9
    w = ahead = np.zeros(scaled.shape[1], np.float32)
    t = 1.0
    for _ in range(steps):
        slope = scaled.T @ (1 / (1 + np.exp(-(scaled @ ahead))) - y).astype(np.float32) / len(y)
        new = ahead - np.float32(pace) * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - pace * penalty, 0)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + np.float32((t - 1) / later) * (new - w)
        w, t = new, later
    weights = w[:-1] / spread
    kept = np.flatnonzero(weights)
    return RuleModel([names[k] for k in kept], weights[kept], float(w[-1] - weights @ mean))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most: int = 20000) -> RuleModel:
    """Fit on at most ``most`` labelled documents, picked by a hash of their ids."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("_label"))
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_ids(usable, "doc_id", most)), "doc_id")
    table = text_statistics(sample, ["doc_id", "_label"]).toArrow().sort_by("doc_id")
    x = np.stack([table[f"stat_{s}"].to_numpy() for s in STATISTICS], axis=1)
    return fit_rules(x, table["_label"].to_numpy().astype(float))


def quality_scores(docs: DataFrame, model: RuleModel, keep: list[str], threshold: float = 0.7) -> DataFrame:
    """Add ``score``, the chance of good quality, and ``predicted`` to the columns ``keep`` of each document."""
    scored = text_statistics(docs, keep).select(*keep, model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every document; one fold in four is held out of the training."""
    docs = read(spark, folder, "documents").withColumn("held_out", fold("doc_id") == 2)
    labels = read(spark, folder, "labels").where(fold("doc_id") != 2)
    return quality_scores(docs, fit_quality_model(docs, labels), ["doc_id", "held_out"])
