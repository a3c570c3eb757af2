"""Top-k search against all products."""

import math

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import top_k


def test_best_products_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 40)
    rng = np.random.default_rng(3)
    v = (rng.normal(0, 0.3, (400, 8)) * rng.lognormal(0, 1, (400, 1))).astype("float32")
    v[50:120] = v[7]  # many equal vectors
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    rows += [(1000, None, 1), (1001, [None] * 8, 1), (1050, [math.nan] * 8, 1),
             (1100, [math.inf] * 8, 1), (1150, [0.0] * 8, 1), (None, [9.0] * 8, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = top_k.top_products(vectors, F.col("vec_id") % 50 == 0).collect()
    q = {i: np.floor(np.array(x, float) * 256).astype(int) for i, x, _ in rows
         if i is not None and x and None not in x and np.isfinite(x).all()}
    expected = []
    for a in q:
        if a % 50 == 0:
            best = sorted((-int(q[a] @ q[b]), b) for b in q if b != a)[:5]
            expected += [(a, n, b, -s) for n, (s, b) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_queries_go_only_to_buckets_in_reach(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 20)
    met, in_reach = [], top_k.in_reach

    def counted(asked, blocks):
        out = in_reach(asked, blocks)
        met.append((out.count(), asked.count() * blocks.count()))
        return out

    monkeypatch.setattr(top_k, "in_reach", counted)
    rng = np.random.default_rng(11)
    v = np.abs(rng.normal(0, 0.3, (600, 4))) * rng.lognormal(0, 1, (600, 1))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)],
                                    "vec_id long, embedding array<double>")
    found = top_k.top_products(vectors, F.col("vec_id") % 50 == 0).collect()
    scores = np.floor(v * 256) @ np.floor(v * 256).T
    expected = [(q, n, b, int(scores[q, b])) for q in range(0, 600, 50) for n, b in enumerate(
        sorted((b for b in range(600) if b != q), key=lambda b: (-scores[q, b], b))[:5], 1)]
    assert sorted(map(tuple, found)) == expected
    pairs, all_pairs = met[1]
    assert pairs < all_pairs / 2


def test_pruning_never_loses_a_vector():
    rng = np.random.default_rng(5)
    v = rng.normal(size=(500, 6)) * rng.uniform(0.8, 1.2, (500, 1))
    lengths = np.linalg.norm(v, axis=1)
    order = np.argsort(-lengths)
    v, lengths = v[order], lengths[order]
    pruned = 0
    for q in rng.normal(size=(60, 6)):
        scores = v @ q
        for limit in np.quantile(scores, [0.5, 0.9, 0.99, 1]):
            at = top_k.candidates(q, np.linalg.norm(q), limit, v / lengths[:, None], lengths)
            assert set(np.flatnonzero(scores >= limit)) <= set(at)
            pruned += len(v) - len(at)
    assert pruned > 10_000


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_k.top_products(vectors, F.col("vec_id") % 50 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 256 * 512)]
    assert top_k.top_products(vectors.where("false"), F.lit(True)).count() == 0
