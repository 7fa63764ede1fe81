"""Nearest neighbours against brute force, on random vectors with copies, nulls and odd components."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, score double, code string"


def plain(vectors: list[tuple[int, list[float]]], k: int) -> set[tuple]:
    """(query, rank, id) of each tenth vector's k nearest."""
    out = set()
    for q, x in vectors:
        if q % 10 == 0:
            near = sorted((-float((np.float32(x).astype(float) * np.float32(y).astype(float)).sum()), v) for v, y in vectors if v != q and len(x) == len(y))
            out |= {(q, rank, v) for rank, (_, v) in enumerate(near[:k], 1)}
    return out


@pytest.mark.parametrize("size", [64, 100, 3])
def test_neighbours_equal_brute_force(spark, monkeypatch, size):
    rng = np.random.default_rng(size)
    x = rng.normal(size=(1500, size)) * rng.uniform(0.5, 2, (1500, 1))
    x[200:260] = x[0]  # copies, whose ties go to the smaller id
    good = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, [1.0, 2.0]), (5010, [2.0, 1.0])]
    nan, inf = float("nan"), float("inf")
    odd = [(6000, None), (6010, []), (6020, [0.0] * size), (6030, [nan] * size), (6040, [inf] * size), (6050, [None] * size), (None, [1.0] * size), good[10]]
    df = spark.createDataFrame([(*row, 0.5, "x") for row in good + odd], VECTORS)
    want = plain(good, 7)
    for queries, vectors in ((neighbours.QUERIES, neighbours.VECTORS), (40, 300)):  # also over many blocks
        monkeypatch.setattr(neighbours, "QUERIES", queries)
        monkeypatch.setattr(neighbours, "VECTORS", vectors)
        got = neighbours.search_all(df, F.col("vec_id") % 10 == 0, 7).collect()
        assert len(got) == len(want)
        assert len({(r["query_id"], r["rank"], r["vec_id"]) for r in got} & want) >= 0.99 * len(want)
        by_id = dict(good)
        for r in got[:200]:
            assert r["score"] == (np.float32(by_id[r["query_id"]]).astype(float) * np.float32(by_id[r["vec_id"]]).astype(float)).sum()


def test_estimates_keep_their_error_bound():
    rng = np.random.default_rng(1)
    x, q = rng.normal(size=(2000, 96)), rng.normal(size=(50, 96))
    codes, scale, error = neighbours.encode(x)
    estimator = neighbours.Estimator(q)
    off = np.abs(estimator.products(codes) * scale - q @ x.T) / (estimator.length[:, None] * error)
    assert (off <= neighbours.ERRORS).mean() > 0.995


def test_no_vectors_give_no_neighbours(spark):
    assert neighbours.search_all(spark.createDataFrame([], VECTORS), F.lit(True)).isEmpty()
