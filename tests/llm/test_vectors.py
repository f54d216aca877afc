"""Vector operators against brute force on made-up vectors."""

import numpy as np
import pytest

from panelspark.llm import vector_search
from panelspark.llm.near_vectors import similar_vectors
from panelspark.llm.vector_search import top_k


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    v = rng.integers(-6, 7, (2500, 12))  # small numbers, so that there are ties
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, v array<long>")
    found = top_k(table.where("id % 50 = 0"), table, 5).toPandas().sort_values(["query_id", "rank"])
    for q, rows in found.groupby("query_id"):
        score = v @ v[q]
        best = [i for i in np.lexsort((np.arange(len(v)), -score)) if i != q][:5]
        assert list(rows["id"]) == best and list(rows["score"]) == list(score[best])
    assert found.query_id.nunique() == 50


@pytest.mark.parametrize("scale", [1, 1 << 20, 1 << 26])  # small, exact in doubles, and beyond them
def test_top_k_broadcasts_nothing_and_is_exact(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(vector_search, "LEAST_LANES", 3)
    v = np.random.default_rng(4).integers(-9, 10, (400, 6)) * scale + np.arange(400)[:, None] % 3
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, v array<long>")
    result = top_k(table.where("id % 20 = 0"), table, 5)
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
    found = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in result.collect()}
    for q in range(0, 400, 20):
        order = sorted((-int(v[i] @ v[q]), i) for i in range(400) if i != q)[:5]
        assert [found[q, rank + 1] for rank in range(5)] == [(i, -score) for score, i in order]


def test_top_k_of_odd_rows(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, None), (2, [None, 1]), (3, [4]), (3, [4]), (None, [9, 9])], "id long, v array<long>")
    assert [(r["query_id"], r["id"], r["score"]) for r in top_k(table, table, 5).orderBy("query_id").collect()] == [(0, 3, 4), (3, 0, 4)]
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    v = np.repeat(centres, 6, axis=0) + rng.normal(size=(360, 32)) * 0.25
    v[::6] = v[1::6]  # equal vectors
    label = [None if i % 50 == 7 else i // 6 % 3 for i in range(360)]
    rows = [(i, x.tolist(), k) for i, (x, k) in enumerate(zip(v, label))]
    rows += [(400, None, 1), (401, [0.0] * 32, 1), (402, [float("nan")] * 32, 1), (403, [None] * 32, 1), (404, [1.0], 1), (405, [], 1)]
    found = {r["id"]: (r["n_links"], r["component"]) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.array([[a is not None and a == b for b in label] for a in label])
    np.fill_diagonal(near, False)
    component = np.arange(360)
    for _ in range(360):
        component = np.minimum(component, np.where(near, component[None], 999).min(1))
    assert {i: found[i] for i in range(360)} == {i: (int(near[i].sum()), int(component[i])) for i in range(360)}
    assert all(found[i] == (0, i) for i in range(400, 406))
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
