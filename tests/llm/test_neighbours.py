from __future__ import annotations

import numpy as np

from lakeshore.llm import neighbours
from lakeshore.llm.stored import Scratch

SCHEMA = "vec_id long, embedding array<float>, cell string"


def search(spark, rows, k=10):
    vectors = spark.createDataFrame([(i, v, "extra") for i, v in rows], SCHEMA).repartition(3)
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k, Scratch(spark, "test"))
    out: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 200)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 24))
    points = (centres[rng.integers(0, 30, 3000)] + 0.4 * rng.standard_normal((3000, 24))).astype(np.float32)
    points[500:1500] = points[500]  # one vector repeated a thousand times
    got = search(spark, [(i, p.tolist()) for i, p in enumerate(points)])
    hits = 0
    exact = points.astype(np.float64)
    for query in range(0, 3000, 20):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(3000), distance))[:10]
        assert np.allclose([s for s, _ in got[query]], [distance[i] for _, i in got[query]], rtol=1e-12, atol=1e-12)
        hits += len(set(want.tolist()) & {i for _, i in got[query]})
    assert hits / 1500 >= 0.95


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0, 2.0, 3.0]), (20, [0.0, 0.0]), (40, None), (None, [1.0, 0.5])]
    assert search(spark, rows) == {0: [(1.0, 2), (1.0, 3), (2 ** 0.5, 1)]}
    assert search(spark, []) == {}


def test_large_ids_and_repeated_rows(spark):
    large = 20 * (1 << 56)
    rows = [(large + i, [float(i), 1.0]) for i in (0, 1, 2, 3)]
    expected = {large: [(1.0, large + 1), (2.0, large + 2), (3.0, large + 3)]}
    assert search(spark, rows) == search(spark, rows + rows) == expected
