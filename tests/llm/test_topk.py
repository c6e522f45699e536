"""Top-k search against brute force, with ties, gaps and odd rows."""

from __future__ import annotations

import numpy as np

from yardsight.llm.topk import SlicedBlock, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    kept = sorted((i, np.floor(np.array(v, np.float32).astype(float) * 64).astype(int)) for i, v, _ in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    found = []
    for q, w in kept:
        if q % 20 == 0:
            best = sorted((-int(w @ v), i) for i, v in kept if i != q)[:k]
            found += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return found


def test_equals_brute_force_over_several_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 5)], "") for i in range(90)]
    rows += [(100 + i, rows[7][1], "") for i in range(30)]                       # ties
    rows += [(200, None, ""), (220, [1.0, None, 0.0, 0.0, 0.0], ""), (240, [float("nan")] * 5, ""),
             (260, [float("inf")] * 5, ""), (280, [0.0] * 5, "")]
    found = top_k(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 7, block_rows=32)
    assert sorted(map(tuple, found.collect())) == brute(rows, 7)


def test_fewer_rows_than_asked_for(spark):
    rows = [(0, [1.0, -1.0], ""), (1, [0.5, 0.5], "")]
    assert [tuple(r) for r in top_k(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()] == [(0, 1, 1, 0)]
    assert top_k(spark.createDataFrame([], SCHEMA), "vec_id = 0").count() == 0


def test_negative_weights_and_constant_values():
    values = np.array([[-3, 5], [-3, 5], [4, -2]])
    ids, scores = SlicedBlock(np.array([9, 2, 5]), values).best(np.array([-7, 2]), 2)
    assert sorted(zip(ids.tolist(), scores.tolist())) == [(2, 31), (9, 31)]


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (20, [1.0, 1.0]), (40, []), (41, [1.0]), (60, [1.0, 2.0, 3.0])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (0, 20), (20, 0), (20, 1)}
    only_empty = spark.createDataFrame([(0, []), (1, [])], "vec_id long, embedding array<float>")
    assert top_k(only_empty, "vec_id % 20 = 0").count() == 0
