import numpy as np
import pytest
from pyspark.sql import functions as F

from atelier.llm import vectors
from atelier.llm.vectors import scaled_to_integers, top_k


def expected(rows, k):
    held = [(i, np.array(w)) for i, w in rows if i is not None and w is not None and None not in w]
    out = set()
    for q, x in held:
        if q % 5 == 0:
            scores = []
            for i, y in held:
                if i != q:
                    n = min(len(x), len(y))
                    scores.append((-int(x[:n] @ y[:n]), i))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("query_block", [2048, 3])
def test_equals_brute_force(spark, monkeypatch, query_block):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(vectors, "SCORE_CELLS", 40)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 3, 6).tolist()) for i in range(50)]
    rows += [(i, rows[0][1]) for i in range(50, 60)] + [(60, None), (61, [1, None]), (None, [9] * 6), (65, []), (70, [3, 4])]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    got = {tuple(r) for r in top_k(table, F.col("vec_id") % 5 == 0, 4).collect()}
    assert got == expected(rows, 4)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_scaling(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [nan]), (2, [inf]), (3, [None]), (4, None), (5, [1e30]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r.weights for r in scaled_to_integers(table).collect()}
    assert got == {0: [128, -1], 1: None, 2: None, 3: None, 4: None, 5: None, 6: []}


def test_large_components_take_part(spark):
    rows = [(0, [1.0, -2.0]), (1, [70_000.0, 0.0]), (2, [1e7, 1e7]), (3, [1.0, 1.0]), (50, [1e7, -1e7])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_k(scaled_to_integers(table), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    whole = {i: [int(256 * c) for c in v] for i, v in rows}
    want = []
    for q in (0, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == want
    with pytest.raises(Exception, match="fit 64 bits"):
        top_k(scaled_to_integers(spark.createDataFrame([(0, [1e8]), (1, [1e8 * 256])], table.schema), 256 * 256), F.col("vec_id") == 0).collect()
