import random

import numpy as np
import pytest
import xxhash

from tests.llm.rows import documents
from tradelake.llm.components import components
from tradelake.llm.near_dedup import fingerprint_links, near_duplicates, one_of_each_group, simhash


def slow_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, most_bits):
    """Brute force: the members reachable from each number through pairs within ``most_bits``."""
    out = {}
    for p in prints:
        if p not in out:
            reached, queue = {p}, [p]
            while queue:
                x = queue.pop()
                new = {y for y in prints if y not in reached and (x ^ y).bit_count() <= most_bits}
                reached |= new
                queue += new
            out |= dict.fromkeys(reached, frozenset(reached))
    return out


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices(["ab", "Cd", "é", "fgh", "ij", "k"], k=150)) for _ in range(30)]
    texts = base + [t.replace("fgh", "FGH") for t in base] + [" ".join(t.split()[:-1]) for t in base for _ in range(2)]
    rows = list(enumerate(texts + [None, "", " \n", "one", "one two", "x y " * 30_000], 10)) + [(None, base[0]), (10, base[0]), (11, base[0])]
    prints = {t: slow_simhash(t) for _, t in rows}
    reach = grouped(set(prints.values()), 3)
    smallest = {}
    for i, t in rows:
        key = reach[prints[t]]
        smallest[key] = min([x for x in (i, smallest.get(key)) if x is not None], default=None)
    got = near_duplicates(documents(spark, rows, "component_id"), ["doc_id"]).drop("component").collect()
    want = [(i, prints[t] - (prints[t] >> 63 << 64), smallest[reach[prints[t]]]) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert simhash(base[0].encode()) == prints[base[0]]


# blocks far smaller than a crowded key, so that it is split
@pytest.mark.parametrize("block", [4096, 7])
def test_links_connect_all_close_fingerprints(spark, block):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(80)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    df = spark.createDataFrame(signed, "fingerprint long")
    got = {r.node: r.component for r in components(fingerprint_links(df, 3, block)).collect()}
    want = grouped(prints, 3)
    sets = {}
    for (s,), p in zip(signed, prints):
        sets.setdefault(got.get(s, s), set()).add(p)
    assert {frozenset(s) for s in sets.values()} == set(want.values())


def test_components_of_long_chains(spark):
    order = np.random.default_rng(0).permutation(200).tolist()
    links = [(a, b) for a, b in zip(order, order[1:]) if b != order[100]] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: min(half) for half in (order[:100], order[100:]) for x in half}


def test_one_document_of_each_group_stays(spark):
    text = "some words that stand in both of these documents"
    rows = [(3, text), (1, text), (1, text), (2, text.upper()), (4, "alone here"), (5, None), (6, ""), (1, "same id but other words"), (None, text)]
    docs = documents(spark, rows, "_id")
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "same id but other words"), (1, text), (4, "alone here"), (5, None)]
    assert one_of_each_group(spark, documents(spark, []), "").count() == 0
