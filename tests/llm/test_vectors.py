"""Vector search against brute force, with repeated and unusable vectors."""

import numpy as np
import pytest

from tripstack.llm import neighbours
from tripstack.llm.neighbours import nearest_neighbours
from tripstack.llm.top_k import top_k, within_reach

SCHEMA = "vec_id long, embedding array<double>, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def best(vectors, query, k):
    usable = [(i, v) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and i != query]
    ranked = sorted((-float(np.dot(v, vectors[query])), i) for i, v in usable)
    return [(i, -s) for s, i in ranked[:k]]


def test_exact_top_k(spark, scratch):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in np.floor(rng.standard_normal((600, 12)) * 20)]
    vectors[100:300] = [vectors[5]] * 200
    vectors += [None, [], [None] * 12, [float("nan")] * 12, [0.0] * 12]
    df = table(spark, vectors)
    found = {}
    for r in top_k(df, df.where("vec_id % 50 = 0"), 5, scratch).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: best(vectors, q, 5) for q in range(0, 600, 50)}
    assert top_k(df.limit(0), df.limit(0), 5, f"{scratch}/none").count() == 0
    few = df.where("vec_id < 3")
    assert top_k(few, few, 5, f"{scratch}/few").count() == 6


def test_nearest_neighbours_recall(spark, scratch):
    rng = np.random.default_rng(2)
    vectors = [(v * rng.uniform(0.5, 2)).tolist() for v in rng.standard_normal((3000, 24))]
    vectors[1000:1100] = [vectors[7]] * 100
    vectors += [None, [0.0] * 24, [float("inf")] * 24]
    df = table(spark, vectors)
    rows = nearest_neighbours(df, df.where("vec_id % 100 = 0"), 20, scratch).collect()
    wanted = {(q, i) for q in range(0, 3000, 100) for i, _ in best(vectors, q, 20)}
    assert len(rows) == len(wanted) and len(wanted & {(r.query_id, r.vec_id) for r in rows}) >= 0.9 * len(wanted)
    assert all(abs(r.score - np.dot(vectors[r.query_id], vectors[r.vec_id])) < 1e-9 for r in rows)
    assert nearest_neighbours(df.limit(0), df.limit(0), 20, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("factor", [100, 10_000, 1_000_000])
def test_one_very_long_vector_does_not_blur_the_others(spark, scratch, factor):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.standard_normal((3000, 24))]
    vectors[40] = [x * factor for x in vectors[40]]
    vectors[200] = [x * factor for x in vectors[200]]
    df = table(spark, [*vectors, [1.0, 2.0], [3.0]])
    rows = nearest_neighbours(df, df.where("vec_id % 100 = 0"), 20, scratch).collect()
    wanted = {(q, i) for q in range(0, 3000, 100) for i, _ in best(vectors, q, 20)}
    assert len(rows) == len(wanted) == 600
    assert len(wanted & {(r.query_id, r.vec_id) for r in rows}) >= 0.9 * len(wanted)


def test_vectors_out_of_reach_are_not_scored(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.standard_normal((2000, 16)) * 20 * rng.uniform(0.05, 3, (2000, 1)))
    df = table(spark, [*vectors.tolist(), [1.0], [2.0, 3.0]])
    found = {}
    for r in top_k(df, df.where("vec_id % 50 = 0"), 5, scratch).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    listed = vectors.tolist()
    assert found == {q: best(listed, q, 5) for q in range(0, 2000, 50)}
    lengths = np.sort(np.sqrt((vectors**2).sum(axis=1)))[::-1]
    scored = sum(within_reach(vectors[[q]], np.array([found[q][-1][1]]), lengths) for q in found)
    assert scored < 0.7 * len(found) * len(vectors)


def test_every_query_gets_all_its_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(neighbours, "COVERAGE", 0.0)  # one list a query, with too few vectors for most
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.standard_normal((300, 40))]
    df = table(spark, vectors)
    found = {}
    for r in nearest_neighbours(df, df.where("vec_id % 10 = 0"), 20, scratch).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert found.keys() == set(range(0, 300, 10)) and {len(ids) for ids in found.values()} == {20}
    exact = sum(ids == {i for i, _ in best(vectors, q, 20)} for q, ids in found.items())
    assert exact >= 15
