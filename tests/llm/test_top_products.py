"""Exact top-k search against all products."""

from __future__ import annotations

import numpy as np
import pytest

from weekcohort.llm import top_products as search


def best(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[tuple]:
    others = ids != ids[query]
    scores = vectors[others] @ vectors[query]
    order = np.lexsort((ids[others], -scores))[:k]
    return [(int(ids[query]), rank, int(ids[others][i]), float(scores[i])) for rank, i in enumerate(order, 1)]


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_products_equal_brute_force(spark, monkeypatch, spread):
    # small buckets, so that there are many; equal and very different lengths
    monkeypatch.setattr(search, "BUCKET_ROWS", 50)
    monkeypatch.setattr(search, "QUERY_ROWS", 7)
    draw = np.random.default_rng(1)
    vectors = np.repeat(draw.standard_normal((40, 16)), 10, axis=0) + 0.1 * draw.standard_normal((400, 16))
    vectors *= np.exp(spread * draw.standard_normal((400, 1))) / np.linalg.norm(vectors, axis=1)[:, None]
    vectors = np.floor(64 * vectors)
    vectors[5], vectors[8], vectors[9] = 0, vectors[7], vectors[7]
    ids = draw.permutation(400)
    odd = [(1000, None, "x"), (1001, [], "x"), (1002, [1.0, None], "x"), (1003, [float("nan")] * 16, "x"), (1004, [float("inf")] * 16, "x"), (None, [1.0] * 16, "x")]
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, level string")
    asked = [*range(0, 400, 9), int(np.flatnonzero(ids == ids[5])[0])]
    queries = table.where(table.vec_id.isin([int(ids[i]) for i in asked]) | (table.vec_id >= 1000) | table.vec_id.isNull())
    found = [tuple(r) for r in search.top_products(table, queries.unionByName(queries), 5).collect()]
    assert sorted(found) == sorted({row for i in asked for row in best(ids, vectors, i, 5)})


def test_few_rows_and_copies(spark):
    table = spark.createDataFrame([(1, [1, 0]), (2, [2, 1]), (2, [2, 1]), (3, [-1, 0]), (4, [1, 1, 1])], "vec_id long, embedding array<long>")
    found = [tuple(r) for r in search.top_products(table, table.where("vec_id in (1, 4)")).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, 2, 2.0), (1, 2, 2, 2.0), (1, 3, 3, -1.0)]
    assert search.top_products(table.limit(0), table).count() == search.top_products(table, table.limit(0)).count() == 0
