"""Toxic texts found by non-negative positive-unlabelled learning.

Only texts confirmed as toxic are labelled; all others are a mixture. With the
share of toxic texts known (the class prior), the risk on clean texts is the risk
on the mixture less the prior times the risk on the toxic ones. That difference
cannot be negative in truth, so whenever it falls below zero in training, the step
goes against it instead of overfitting further.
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

BUCKETS = 1 << 20
#: Words longer than this also count by their first bytes, which catches inflected and compound forms.
HEAD_BYTES = 5
LETTERS = letters_table(fold_case=True, marks=False)
#: Texts with this score or more count as toxic.
THRESHOLD = 0.3


@dataclass
class WordModel:
    """Linear classifiers over the words that a text contains; ``place`` maps a word's bucket to its feature, or to the last."""

    place: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _word_sets(column: pa.Array):
    """Row and bucket of each distinct word, and of each distinct beginning of a longer word, of each text."""
    data, offsets = texts(column)
    for a, b in blocks(offsets):
        words = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], LETTERS, HEAD_BYTES)
        longer = words.end - words.start > HEAD_BYTES
        row = np.concatenate([words.row, words.row[longer]]).astype(np.uint64)
        code = np.concatenate([words.hash, ~words.head[longer]])
        pair = np.unique(row << np.uint64(20) | code >> np.uint64(44))
        yield a + (pair >> np.uint64(20)).astype(np.int64), (pair & np.uint64(BUCKETS - 1)).astype(np.int64)


def word_sets(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``words``, the hashed distinct words of each text."""
    schema = T.StructType(fields(docs, *keep) + [T.StructField("words", T.ArrayType(T.IntegerType()))])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = list(_word_sets(batch.column(len(keep))))
        row = np.concatenate([r for r, _ in found])
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
        values = pa.array(np.concatenate([w for _, w in found]).astype(np.int32))
        words = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], words], names=schema.names)

    return map_batches(docs.select(*keep, text_col), run, schema)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def train_nnpu(positive: np.ndarray, mixture: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
               decay: float = 1e-4, seed: int = 0) -> tuple[np.ndarray, float]:
    """A linear classifier under the non-negative risk with logistic loss, fitted with Adam. Returns weights and bias."""
    rng = np.random.default_rng(seed)
    w = np.zeros(positive.shape[1] + 1, np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        drawn = (x[rng.integers(0, len(x), min(len(x), 1024))] for x in (positive, mixture))
        p, u = (np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float32) for x in drawn)
        zp, zu = p @ w, u @ w
        clean_risk = _softplus(zu).mean() - prior * _softplus(zp).mean()
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        clean = su @ u / len(u) - prior * (sp @ p) / len(p)
        slope = -clean if clean_risk < 0 else prior * ((sp - 1) @ p) / len(p) + clean
        slope[:-1] += decay * w[:-1]
        m += 0.1 * (slope - m)
        v += 0.001 * (slope * slope - v)
        w -= np.float32(rate) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity_model(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text",
                       most_toxic: int = 8000, most_unlabelled: int = 16000, features: int = 1000, least_evidence: float = 3.0,
                       members: int = 3) -> WordModel:
    """Train ``members`` classifiers from confirmed toxic texts and unlabelled ones.

    At most ``most_toxic`` and ``most_unlabelled`` texts are used, picked by a hash
    of their ids. The features are words at least twice as frequent among the toxic
    texts, by a difference of more than ``least_evidence`` standard errors. ``toxic_ids`` has the ids of the confirmed texts in a column named
    like ``id_col``.
    """
    known = docs.where(F.col(id_col).isNotNull())
    toxic = sampled_ids(toxic_ids.select(id_col).distinct(), id_col, most_toxic).withColumn("_toxic", F.lit(1))
    other = sampled_ids(known.select(id_col), id_col, most_unlabelled).withColumn("_toxic", F.lit(0))
    sample = known.select(id_col, text_col).join(F.broadcast(toxic.union(other)), id_col)
    table = word_sets(sample, [id_col, "_toxic"], text_col).toArrow().combine_chunks().sort_by([("_toxic", "ascending"), (id_col, "ascending")])
    is_toxic = table["_toxic"].to_numpy().astype(bool)
    lists = table["words"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    word = lists.flatten().to_numpy()
    place = np.full(BUCKETS, features, np.int16)
    n_toxic, n_other = int(is_toxic.sum()), int((~is_toxic).sum())
    if not n_toxic or not n_other:
        return WordModel(place, np.zeros((features + 1, 1)), np.full(1, -20.0))
    with_toxic = np.bincount(word[is_toxic[row]], minlength=BUCKETS)
    with_other = np.bincount(word[~is_toxic[row]], minlength=BUCKETS)
    a, b = (with_toxic + 0.5) / (n_toxic + 1), (with_other + 0.5) / (n_other + 1)
    telling = (a - b) / np.sqrt(a * (1 - a) / n_toxic + b * (1 - b) / n_other)
    telling[(with_toxic < 4) | (a < 2 * b)] = 0
    chosen = np.argsort(-telling, kind="stable")[:features]
    chosen = chosen[telling[chosen] > least_evidence]
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(lists), features), np.uint8)
    used = place[word] < features
    x[row[used], place[word[used]]] = 1
    x = x[:, : max(1, len(chosen))]
    others = np.flatnonzero(~is_toxic)
    fitted = [train_nnpu(x[is_toxic], x[others[k::members] if n_other >= members else others], prior, seed=k) for k in range(members)]
    weights = np.zeros((features + 1, members))
    weights[: x.shape[1]] = np.array([w for w, _ in fitted]).T
    return WordModel(place, weights, np.array([b for _, b in fitted]))


def toxicity_score(text: Column, model: WordModel) -> Column:
    """The classifiers' mean chance that a text is toxic. NULL and empty texts get that of a text without any word."""

    def run(column: pa.Array) -> pa.Array:
        total = np.tile(model.bias, (len(column), 1))
        for row, word in _word_sets(column):
            at = model.place[word]
            known = at < len(model.weights) - 1
            # buckets are distinct per text, and so are features
            for k in range(total.shape[1]):
                total[:, k] += np.bincount(row[known], model.weights[at[known], k], len(column))
        return pa.array((1 / (1 + np.exp(-np.clip(total, -50, 50)))).mean(axis=1))

    return F.arrow_udf(run, "double")(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> WordModel:
    """Train on the labelled toxic documents outside the held-out fold; their share there is the class prior."""
    usable = labels.where((fold("doc_id") != 2) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.05
    return fit_toxicity_model(docs.where(fold("doc_id") != 2), usable.where("toxic = 1"), min(max(prior, 0.001), 0.9))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in four is held out of the training."""
    docs = read(spark, folder, "documents").withColumn("held_out", fold("doc_id") == 2)
    score = toxicity_score(F.col("text"), fit_on_labels(docs, read(spark, folder, "labels")))
    return docs.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    model = fit_on_labels(docs, read(spark, folder, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < THRESHOLD)
