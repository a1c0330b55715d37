import random

from tests.llm.rows import documents
from tradelake.llm.substring_dedup import without_repeated_words


def brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words, gone = (text or "").split(), set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "The", "ü"]) if rng.random() < 0.3 else "w" + str(rng.randrange(3000))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 25, 40, 60, 200)] + [["a"] * 70, ["x", "y"] * 30, ["p", "q", "r"] * 15]
    rows = []
    for i in range(150):
        parts = [p[rng.randrange(3) :] if rng.random() < 0.5 else p for p in rng.choices(passages, k=rng.randint(0, 3))]
        rows.append((i, " \n".join(" ".join([word() for _ in range(rng.randint(0, 30))] + p) for p in parts)))
    rows += [(500, None), (501, ""), (502, "few words"), (503, "long " * 60_000), (504, "\0 a\0b " * 30), (None, " ".join(passages[5]))]
    want = brute_force(rows)
    got = without_repeated_words(documents(spark, rows + rows[:3], "anchors"), ["doc_id"]).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    assert without_repeated_words(documents(spark, []), ["doc_id"]).count() == 0
