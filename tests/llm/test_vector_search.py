"""Vector search against brute force, on small random vectors."""

import numpy as np
from pyspark.sql import functions as F

from matchbook.llm import neighbour_graph, vector_search

SCHEMA = "vec_id long, embedding array<double>, rank string"


def brute_force(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for i, v in usable:
        if i % 20 == 0:
            others = sorted((-float(v @ w), j) for j, w in usable if j != i and len(w) == len(v))
            found[i] = [(j, -s) for s, j in others[:k]]
    return found


def search(spark, rows, **options):
    data = spark.createDataFrame([(i, v, "mine") for i, v in rows], SCHEMA).repartition(3)
    found = vector_search.search_vectors(data, F.col("vec_id") % 20 == 0, **options)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return data, found, got


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    points = draw.standard_normal((900, 12)) * draw.choice([0.01, 1, 1.2, 50], (900, 1))
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(1000 + k, rows[40][1]) for k in range(60)]  # copies of one vector, queries among them
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None, 1.0]), (None, rows[1][1]),
             (2080, [1.0, 2.0]), (2100, [float("inf")] + [1.0] * 11)]
    wanted = {i: x for i, x in brute_force(rows, 8).items() if x}
    data, found, got = search(spark, rows, k=8, shard=200, block=20)
    assert got.keys() == wanted.keys()
    right = sum(len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert right >= 0.99 * sum(map(len, wanted.values()))
    for q in (40, 1000, 1020):
        assert [i for i, _ in got[q]] == [i for i, _ in wanted[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in wanted[q]], rtol=1e-12)
    assert vector_search.measure_recall(data, found, k=8) >= 0.99


def test_tables_without_queries_or_neighbours(spark):
    assert search(spark, [])[2] == {} and search(spark, [(1, [1.0, 2.0])])[2] == {} and search(spark, [(20, [1.0, 2.0])])[2] == {}


def test_graph_leads_to_nearest_points():
    points = np.random.default_rng(5).standard_normal((3000, 24)).astype(np.float32)
    near = neighbour_graph.build(points)
    assert near.shape == (3000, neighbour_graph.DEGREE) and (near < 3000).all()
    found, apart = neighbour_graph.walk(points, near, neighbour_graph.medoid(points), points[:200], 100)
    true = np.argsort(((points[:200, None] - points) ** 2).sum(2), 1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) for a, b in zip(found, true)]) > 9.7
    assert (np.diff(apart[:, :50], axis=1) >= 0).all() and (found[:, 0] == np.arange(200)).mean() > 0.98
