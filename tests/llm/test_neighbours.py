import numpy as np
import pytest

from tradelake.llm.neighbours import nearest

COLUMNS = "vec_id long, embedding array<float>, query string"


def by_comparing_all(vectors, queries, k):
    """Per query id, its k nearest (score, id) by exact products with every other vector."""
    ids, x = np.array(list(vectors)), np.array(list(vectors.values()), float)
    out = {}
    for q in queries:
        score = x @ np.array(vectors[q], float)
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(score[i])) for i in best]
    return out


@pytest.mark.parametrize("per_shard", [16_384, 500])
def test_recall_is_high_on_spread_and_clustered_vectors(spark, per_shard):
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, size=(1500, 1))
    cluster = rng.normal(size=24) + 0.01 * rng.normal(size=(700, 24))
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(np.concatenate([spread, cluster]))}
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], COLUMNS)
    rows = nearest(table, table.where("vec_id % 20 = 0"), per_shard=per_shard, per_block=60).orderBy("query_id", "rank").collect()
    want = by_comparing_all(vectors, range(0, 2200, 20), 20)
    got = {}
    for r in rows:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
        assert r.score == pytest.approx(np.dot(np.array(vectors[r.query_id], float), np.array(vectors[r.vec_id], float)), abs=1e-12)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95


def test_equal_vectors_are_ranked_by_id(spark):
    rng = np.random.default_rng(4)
    vectors = {i: [1.0, 2.0, 0.0] if i % 2 else rng.normal(size=3).astype(np.float32).tolist() for i in range(300)}
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], COLUMNS)
    got = nearest(table, table.where("vec_id = 7"), k=5, per_shard=100).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == by_comparing_all(vectors, [7], 5)[7]


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [-1.0, 0.0]), (9, [1.0, 1.0, 1.0]), (20, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    got = nearest(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [
        (0, 1, 1, 0.5), (0, 2, 8, -1.0), (1, 1, 0, 0.5), (1, 2, 8, -0.5), (8, 1, 1, -0.5), (8, 2, 0, -1.0)]
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0
