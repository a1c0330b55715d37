"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a window of bytes; the strongest response of
each filter feeds a softmax over the languages. As the input is one byte out of
256 per place, a filter is a table with one row per byte and place, and applying
it is a sum of table rows. The network is trained with numpy on a bounded sample
of labelled texts and applied to all windows of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.tables import fields, fold, map_batches, read, thinned
from tradelake.llm.words import texts

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)


@dataclass
class ByteNetwork:
    """``tables[i][j]`` holds the weights of byte values at place j of the filters of width ``WIDTHS[i]``."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def paired(self) -> list[list[np.ndarray]]:
        """For each width, the summed weights of every two neighbouring bytes."""
        return [[(t[j][:, None] + t[j + 1]).reshape(65536, -1) for j in range(0, len(t) - 1, 2)] for t in self.tables]

    def responses(self, windows: np.ndarray, paired: list[list[np.ndarray]]) -> list[np.ndarray]:
        """Responses of each width's filters, by place, window and filter; with places first, their maximum is fast."""
        windows = np.ascontiguousarray(windows.T)
        pairs = windows[:-1].astype(np.int64) << 8 | windows[1:]
        out = []
        for width, table, sums in zip(WIDTHS, self.tables, paired):
            places = len(windows) - width + 1
            total = None
            for j, both in enumerate(sums):
                part = both.take(pairs[2 * j : 2 * j + places], axis=0)
                total = part if total is None else np.add(total, part, out=total)
            if width % 2:
                total += table[width - 1].take(windows[width - 1 : width - 1 + places], axis=0)
            out.append(total)
        return out

    def log_probabilities(self, windows: np.ndarray, paired: list[list[np.ndarray]]) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=0) for r in self.responses(windows, paired)], axis=1)
        return log_softmax(np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train(samples: list[bytes], labels: list[str], filters: int = 8, steps: int = 700, batch: int = 96,
          rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the network with Adam on random windows of the samples, every language equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    of = [[s for s, x in zip(samples, labels) if x == language and s] for language in languages]
    languages, of = [x for x, s in zip(languages, of) if s], [s for s in of if s]
    total = filters * len(WIDTHS)
    weights = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    weights += [np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    net = ByteNetwork(languages, weights[:3], *weights[3:])
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        target = rng.integers(0, len(languages), batch)
        windows = np.zeros((batch, 128), np.uint8)
        for i, y in enumerate(target):
            text = of[y][rng.integers(len(of[y]))]
            length = int(rng.integers(12, 129))
            at = int(rng.integers(0, max(1, len(text) - length + 1)))
            part = text[at : at + length]
            part = part.decode("utf-8", "ignore").upper().encode()[:128] if rng.random() < 0.15 else part
            windows[i, : len(part)] = np.frombuffer(part, np.uint8)
        responses = net.responses(windows, net.paired())
        best = [r.argmax(axis=0) for r in responses]
        pooled = np.concatenate([np.take_along_axis(r, b[None], 0)[0] for r, b in zip(responses, best)], axis=1) + net.bias
        hidden = np.maximum(pooled, 0)
        error = np.exp(log_softmax(hidden @ net.output + net.output_bias))
        error[np.arange(batch), target] -= 1
        error /= batch
        back = (error @ net.output.T) * (pooled > 0)
        slopes = [np.zeros_like(t) for t in net.tables]
        column = np.arange(filters)
        for k, width in enumerate(WIDTHS):
            part = back[:, k * filters : (k + 1) * filters]
            for j in range(width):
                seen = np.take_along_axis(windows, best[k] + j, 1)
                np.add.at(slopes[k][j], (seen, column), part)
        slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 800, sample_chars: int = 2000, **options) -> ByteNetwork:
    """Train on at most ``per_language`` texts of each language, ``sample_chars`` from a random place of each."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("id IS NOT NULL AND lang IS NOT NULL")
    order = F.xxhash64(F.lit(3), "id")
    # one row per language, each of which is a class of the model
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"))
    likely = known.select("id", "lang").join(F.broadcast(sizes), "lang").where(thinned(order, F.col("rows"), per_language))
    ranked = likely.select("id", F.row_number().over(Window.partitionBy("lang").orderBy(order, "id")).alias("n"))
    picked = ranked.where(F.col("n") <= per_language).select("id").distinct()
    spare = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    part = F.substring(F.col("text"), (F.pmod(F.xxhash64(F.lit(4), "id"), spare) + 1).cast("int"), F.lit(sample_chars))
    rows = known.join(F.broadcast(picked), "id", "left_semi").where("text IS NOT NULL").select("lang", part.alias("part")).toArrow().to_pydict()
    pairs = sorted(zip(rows["lang"], rows["part"]))
    return train([t.encode() for _, t in pairs], [x for x, _ in pairs], **options)


def identify_languages(docs: DataFrame, model: ByteNetwork, keep: list[str], text_col: str = "text", batch: int = 256) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns ``keep`` of each document.

    All windows of a text vote with their log probabilities, weighted by their
    length. Texts that are NULL or hold no letter get ``und`` and score 0, and so
    does every text when the model has seen no language.
    """
    schema = T.StructType(fields(docs, *keep) + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    languages = np.array([*model.languages, UNDETERMINED], object)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = texts(part.column("_text"))
        size = np.diff(offsets)
        votes = np.zeros((len(size), max(1, len(model.languages))))
        count = -(-size // WINDOW) if model.languages else np.zeros_like(size)
        row = np.repeat(np.arange(len(size)), count)
        start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
        data = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        paired = model.paired()
        for i in range(0, len(row), batch):
            r, s = row[i : i + batch], start[i : i + batch]
            length = np.minimum(offsets[r + 1] - s, WINDOW)
            windows = data[s[:, None] + np.arange(WINDOW)]
            windows[np.arange(WINDOW) >= length[:, None]] = 0
            np.add.at(votes, r, model.log_probabilities(windows, paired) * (length / size[r])[:, None])
        chance = np.exp(log_softmax(votes))
        best = chance.argmax(axis=1)
        known = part.column("_letter").to_numpy(zero_copy_only=False).astype(bool) & (count > 0)
        return pa.RecordBatch.from_arrays(
            [*(part.column(k) for k in keep), pa.array(languages[np.where(known, best, len(languages) - 1)], pa.string()),
             pa.array(np.where(known, chance[np.arange(len(best)), best], 0.0))], names=schema.names)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return map_batches(docs.select(*keep, text.alias("_text"), text.rlike(r"\p{L}").alias("_letter")), run, schema)


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document; one fold in four is held out of the training."""
    docs = read(spark, folder, "documents").withColumn("held_out", fold("doc_id") == 2)
    return identify_languages(docs, fit_language_model(docs.where("not held_out")), ["doc_id", "held_out"])
