import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.rows import documents
from tradelake.llm.exact_dedup import chunk_hash, combined, exact_duplicates, fingerprint

ODD = [(1, "Abc d"), (2, "aBC d"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "x" * 300_000), (8, "X" * 300_000),
       (9, "x" * 299_999 + "y"), (None, "only"), (None, "abc D"), (10, "ab"), (11, "ba"), (12, "ab"), (12, "ab"), (13, "ab"), (13, "other")]


def folded(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[folded(t)].append(i)
    out = []
    for i, t in rows:
        ids = groups[folded(t)]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(folded(t).encode()).hexdigest()))
    return sorted(out, key=str)


# a tiny modulus makes different texts share a fingerprint, which the comparison has to tell apart
@pytest.mark.parametrize("modulus", [2**120 - 8417, 3])
def test_groups_equal_brute_force(spark, modulus):
    got = exact_duplicates(documents(spark, ODD, "kept"), modulus=modulus, chunk_bytes=1000).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(ODD)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_parts_combine_to_the_whole():
    data = random.Random(1).randbytes(5000)
    for cut in (0, 1, 777, 5000):
        assert combined(chunk_hash(data[:cut]), chunk_hash(data[cut:])) == chunk_hash(data)
    assert fingerprint(data, 64) == fingerprint(data, 4999) == chunk_hash(data)[0]
