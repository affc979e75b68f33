import math

import numpy as np
import pytest

from atelier.llm import whitening
from atelier.llm.jobs import whiten_embeddings
from atelier.llm.whitening import column_totals, identity_error, whiten


def table(spark, vectors, kind="double"):
    rows = [(i if i % 7 else None, v, "t", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"vec_id long, vector array<{kind}>, task string, place long")


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_equals_local_principal_components(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1000
    x[-40:] = x[0]
    result = whiten(table(spark, x.tolist()).repartition(5), "vector", 4)
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ directions[:, ::-1] / np.sqrt(variances[::-1]))[:, :4]
    assert result.rows.columns == ["vec_id", "task", "place", "whitened"]
    rows = result.rows.orderBy("place").collect()
    got = np.array([r.whitened for r in rows])
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-9)
    assert [r.vec_id for r in rows] == [i if i % 7 else None for i in range(300)]
    assert np.allclose(result.variances, variances[::-1][:4]) and math.isclose(result.total, variances.sum())
    assert identity_error(result.rows, 4) < 1e-9


def test_odd_tables(spark):
    assert whiten(table(spark, []), "vector", 3).rows.count() == 0
    same = whiten(table(spark, [[1.0, 2.0]] * 3), "vector", 3)
    assert [r.whitened for r in same.rows.collect()] == [[]] * 3 and same.variances == [] == same.variances
    flat = whiten(table(spark, [[1.0, 5.0], [3.0, 5.0]]), "vector", 2)
    assert sorted(abs(r.whitened[0]) for r in flat.rows.collect()) == pytest.approx([1, 1]) and flat.variances == [1.0]
    with pytest.raises(ValueError, match="differ in length"):
        column_totals(table(spark, [[1.0], [1.0, 2.0]]), "vector")


def test_job_by_plain_numpy(spark, sf_small, tmp_path):
    given = spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding").collect()
    odd = [(9001, None), (9002, [None] + [0.5] * 63), (9003, [float("nan")] * 64), (9004, [float("inf")] * 64), (9005, [70_000.0] * 64)]
    rows = [tuple(r) for r in given] + odd + [tuple(given[0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whiten_embeddings(spark, str(tmp_path)).collect()
    held = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in held]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviations = {(i, sum((n * c - s) ** 2 for c, s in zip(v, sums))) for (i, _), v in zip(held, x)}
    assert len(got) == 8 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-4
    assert {(r.vec_id, r.deviation) for r in got} == {(i, d if d < 1 << 63 else None) for i, d in deviations}
    variances = np.linalg.eigvalsh(np.cov(np.array(x).T, bias=True))[::-1]
    explained = {r.component: r.explained for r in got}
    assert [explained[k + 1] for k in range(8)] == pytest.approx(variances[:8] / variances.sum(), rel=1e-4)
