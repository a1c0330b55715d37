import hashlib
import random
from collections import defaultdict

import pytest

from tradelake.llm.prefix_trie import conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, key string"


def by_walking(conversations):
    """The trie's rows from the lists of turns, by looking at every beginning of every conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(not any(m[: len(n)] == n and m != n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [4096, 7])
def test_trie_equals_looking_at_every_beginning(spark, shard):
    """Chat turns here are made up for the test."""
    rng = random.Random(5)
    said = [("user", "hi"), ("assistant", "hello"), ("user", "é"), ("", ""), ("user", "hello")]
    conversations = {c: [said[rng.choice((0, 0, 1, 2, 3, 4))] for _ in range(rng.randrange(7))] for c in range(-3, 90)}
    conversations |= {c: [("user", "copied"), ("assistant", "many times")] for c in range(100, 140)} | {200: [("user", "long")] * 300}
    rows = [(c, 10 * i if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to no conversation", "x")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in conversation_trie(spark.createDataFrame(rows, COLUMNS), ids, shard).collect()]
    assert len(got) == len(set(got)) and set(got) == by_walking(conversations)


def test_equal_turn_numbers_and_empty_table(spark):
    rows = [(1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (2, 0, "user", "a", "x")]
    table = spark.createDataFrame(rows, COLUMNS)
    assert {(r.conv_id, r.depth, r.n_convs) for r in conversation_trie(table).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert conversation_trie(table.limit(0)).count() == 0
