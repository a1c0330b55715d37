import hashlib
import os
from collections import Counter

import pytest

from tests.llm.rows import documents
from tradelake.llm import alignment
from tradelake.llm.tokens import vocabulary_file

#: Made up for the test: white space of all kinds, special tokens' names, characters that only bytes can spell, repeats.
TEXTS = [
    None, "", " ", "word", "the cat sat on the mat", "the cat sat on the mat", "two  blanks and\n\na break ", " led by a blank",
    "<|endoftext|> and </s><unk> <0x41> are words", "nul\x00 inside", "marked ▁ so not the same bytes", "Größe naïve Ñandú 漢字 👩‍👧",
    "a b 　c", "x" * 3000, "\n", "unbelievable antidisestablishmentarianism " * 30,
]


def expected(texts):
    """Per text: A ids, B ids, links, groups, by tokenizing whole texts and comparing all pairs."""
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    with open(vocabulary_file(), "rb") as ranks, open(alignment.piece_file(), "rb") as model:
        names, second = alignment.BytePairs(ranks.read()).tokens, alignment.Pieces(model.read())
    out = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.model.encode(text)) if text else ([], [])
        parts = [[names[i] for i in a], [second.tokens[i] for i in b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            out.append(([], [], [], ""))
            continue
        spans = []
        for side in parts:
            at, placed = 0, []
            for token in side:
                placed.append((at, at + len(token)))
                at += len(token)
            spans.append(placed)
        links = [(a[i], b[j]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups, low = [], 0
        for end in ends:
            ids = [",".join(str(i) for i, s in zip(known, placed) if low <= s[0] < end) for known, placed in zip((a, b), spans)]
            groups.append("|".join(ids))
            low = end
        out.append((a, b, links, ";".join(groups)))
    return out


@pytest.mark.parametrize("most_broadcast", [2_000_000, 0])
def test_alignment_equals_comparing_all_tokens(spark, most_broadcast):
    docs = documents(spark, list(enumerate(TEXTS)))
    with open(vocabulary_file(), "rb") as ranks, open(alignment.piece_file(), "rb") as model:
        aligned = alignment.aligned_tokens(docs, ranks.read(), model.read())
    got = {r.doc_id: r for r in alignment.with_link_counts(aligned, most_broadcast).collect()}
    want = expected(TEXTS)
    counts = Counter(p for _, _, links, _ in want for p in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    assert len(got) == len(TEXTS)
    for i, (a, b, links, groups) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (len(a), len(b), len(links), groups), TEXTS[i]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(counts[p] for p in links)
        assert r.n_best == sum(counts[p] == highest[p[0]] for p in links)


def test_registered_columns_repeated_ids_and_empty_table(spark, tmp_path):
    docs = documents(spark, [(0, "same text"), (1, "same text")]).selectExpr("0 as doc_id", "text", "'x' as pairs", "1 as _row")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
    assert len(rows[0].groups_sha256) == len(hashlib.sha256().hexdigest())
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.aligned_documents(spark, f"{tmp_path}/none").count() == 0
