import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import documents
from tradelake.llm.packing import best_fit, pack_texts, packed
from tradelake.llm.tokens import token_pieces, vocabulary_file

TEXTS = ["One two  three.\n four", None, "", " leading", "trailing ", "don't stop's wide", "word " * 3000, "a\n\nb c", "Été 123 é",
         "x" * 5000, "tab\t x", "one two", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|"]


def test_ids_equal_the_reference_encoder_and_join_to_the_text(spark):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = token_pieces(documents(spark, list(enumerate(TEXTS))), vocabulary_file(), 64).orderBy("doc_id", "piece").collect()
    of = defaultdict(list)
    for r in rows:
        assert r.start == len(of[r.doc_id]) and r.length <= 64 and (r.piece == 0 or r.length == 64)
        of[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(TEXTS):
        assert of[i] == encoder.encode(text or "", add_special_tokens=False).ids + [2]


def test_packing_places_every_piece_once(spark):
    got = pack_texts(documents(spark, list(enumerate(TEXTS * 3)), "offset"), 64).collect()
    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= sum(r.length for r in got) / 64 * 1.1 + 1
    assert {r.ids_crc32 for r in got if r.doc_id == 1} == {zlib.crc32(b"\x02\0\0\0")}
    assert pack_texts(documents(spark, [])).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(0).integers(1, 60, 500)
    sequence = best_fit(lengths, np.array([100.0, 4, 5000]), np.array([1.0, 1, 1]), rule)
    for s in set(sequence):
        part = lengths[sequence == s]
        assert part.sum() <= 100 and len(part) <= 4 and (part**2).sum() <= 5000


def test_repeated_rows_get_places_of_their_own(spark):
    pieces = spark.createDataFrame([(1, 5)] * 4, "id long, length long")
    places = {(r.sequence_id, r.offset) for r in packed(pieces, ["id"], 10).collect()}
    assert len(places) == 4
