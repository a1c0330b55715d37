"""Token ids of texts by a byte-pair vocabulary, cut into pieces that fit a sequence."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelake.llm.tables import fields, map_batches

#: The vocabulary's one special token. Its id follows those of all others, and it is recognised inside texts.
SPECIAL = "<|endoftext|>"
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary, in ``folder`` or ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of words seen before.

    The split pattern never joins a blank to the characters before it. A text
    can therefore be cut before any single blank between two other characters,
    and its parts encoded alone. Texts with longer runs of white space are
    encoded whole.
    """

    def __init__(self, ranks: bytes, most: int = 150_000):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "texts", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.special = np.array([self.encoding.max_token_value + 1], "<u4").tobytes()
        self.seen: dict[str, bytes | None] = {}
        self.most = most

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def word(self, word: str) -> bytes | None:
        ids = None if not word or word[0].isspace() or word[-1].isspace() else self.whole(" " + word)
        self.seen[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        return self.special.join([self.plain(part) for part in text.split(SPECIAL)])

    def plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        if len(self.seen) > self.most:
            self.seen.clear()
        seen, word = self.seen, self.word
        ids = [seen[w] if w in seen else word(w) for w in rest]
        return self.whole(text) if None in ids else self.whole(first) + b"".join(ids)


def token_pieces(docs: DataFrame, vocabulary: str, most_tokens: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode each text, add ``end_id``, and cut what is longer than ``most_tokens``.

    Returns per piece: the document's id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian 32-bit
    numbers). All pieces of a long text are full but the first, which takes the
    remainder. NULL and empty texts give one piece that holds only ``end_id``.
    ``vocabulary`` is a rank file that the driver can open.
    """
    schema = T.StructType(fields(docs, id_col) + [
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    end = np.array([end_id], "<u4").tobytes()
    held: list[Encoder] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(Encoder(ranks))
        row, piece, start, ids = [], [], [], []
        for i, text in enumerate(batch.column(1).to_pylist()):
            coded = held[0](text or "") + end
            total = len(coded) // 4
            cuts = [0, *range(total % most_tokens or most_tokens, total + 1, most_tokens)] if total > most_tokens else [0, total]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                row.append(i)
                piece.append(k)
                start.append(a)
                ids.append(coded[4 * a : 4 * b])
        return pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
            pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
        ], names=schema.names)

    return map_batches(docs.select(id_col, text_col), run, schema)
