import random

from tests.llm.rows import documents
from tradelake.llm.line_dedup import documents_without_repeated_lines, without_repeated_lines


def brute_force(rows, min_words):
    """Delete every line of each later copy of any number of lines with enough words."""
    seqs = []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        seqs.append((i, [(k, line) for k, line in enumerate((text or "").split("\n")) if line.split()], set()))
    for h in range(1, max(len(lines) for _, lines, _ in seqs) + 1):
        seen = set()
        for _, lines, gone in seqs:
            for at in range(len(lines) - h + 1):
                part = lines[at : at + h]
                key = tuple(line for _, line in part)
                if key in seen and sum(len(line.split()) for line in key) >= min_words:
                    gone |= {k for k, _ in part}
                seen.add(key)
    return {i: gone for i, _, gone in seqs}


def test_equals_brute_force(spark):
    rng = random.Random(4)
    lines = ["a", "b c", "d e f", "g h i j k l m n o", "Ü p", "  ", "q r s t"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(60)] + [(100, None), (None, "g h i j k l m n o\na")]
    want = brute_force(rows, 8)
    got = without_repeated_lines(documents(spark, rows, "lines"), 8).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.lines_removed for r in got} == {i: len(gone) for i, gone in want.items()}


def test_runs_of_every_length(spark):
    rows = []
    for n in range(1, 12):
        menu = "\n".join(f"m{n}.{k}" + " x" * (-(-8 // n) - 1) for k in range(n))
        rows += [(2 * n, f"a{n}\n{menu}\nb{n}"), (2 * n + 1, f"c{n}\n{menu}\nd{n}")]
    for words in (5, 8):
        got = without_repeated_lines(documents(spark, rows), words).collect()
        assert {r.doc_id: r.lines_removed for r in got} == {i: len(gone) for i, gone in brute_force(rows, words).items()}
        assert all(r.lines_removed == r.doc_id // 2 * (r.doc_id % 2) for r in got)


def test_text_keeps_its_other_lines(spark):
    shared = "this licence line stands in very many different documents"
    rows = [(1, f"{shared}\nfirst"), (2, f"second\n{shared}\n\nmore"), (2, f"second\n{shared}\n\nmore"), (3, shared), (4, ""), (5, f"{shared} \nx")]
    docs = documents(spark, rows, "lines_removed")
    got = documents_without_repeated_lines(spark, docs.drop("lines_removed"), "").collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in got) == [
        (1, f"{shared}\nfirst", len(shared) + 6), (2, "second\nmore", 11), (2, "second\nmore", 11), (3, "", 0), (4, "", 0), (5, f"{shared} \nx", len(shared) + 3)]
    assert without_repeated_lines(documents(spark, [])).count() == 0
