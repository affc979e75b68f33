import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from atelier.llm import language_model
from atelier.llm.language_model import _PRIOR, CLASSES, ROWS, _add_up, _chances, _features, _tokens, language_model_scores, train_weights


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def corpus():
    """Two invented languages, whose words end differently."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        ending = ("an", "os")[i % 2]
        words = [f"{'bcdfg'[int(rng.integers(5))]}{int(rng.zipf(1.5)) % 300}{ending}" for _ in range(int(rng.integers(1, 60)))]
        rows.append((i, " ".join(words).title()))
    return rows + [(300, None), (301, ""), (302, "new\nwords  é"), (303, "new " * 3000)]


@pytest.mark.parametrize("frequent", [1 << 17, 40])
def test_counts_and_base_score(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = corpus()
    docs = spark.createDataFrame(rows + [(302, rows[302][1])], "doc_id long, text string")
    found = language_model_scores(docs, F.col("doc_id") % 5 != 2).collect()
    assert len(found) == len(rows) + 1
    counts = Counter(t for i, text in rows if i % 5 != 2 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    gains = []
    for r in found:
        own = tokens(dict(rows)[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base)
        if r.doc_id % 5 == 2 and r.doc_id < 300:
            gains.append((r.score - r.base_score) / r.n_tokens)
    assert np.mean(gains) > 0.05  # texts that were held out are likelier than by counts alone


def test_chances_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(ROWS, CLASSES)).astype(np.float32)
    features = [rng.integers(0, ROWS, 9000) for _ in range(4)]
    chances = _chances(features, weights, np.zeros(CLASSES, np.float32))
    assert np.allclose(chances.sum(0), 1, atol=1e-5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = language_model_scores(docs, F.lit(False)).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(3, 0, 0), (1, 0, 0)}
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert language_model_scores(docs.limit(0), F.lit(True)).count() == 0


def test_training_goes_on_until_weights_settle(spark):
    texts = [text for _, text in corpus() if text]
    weights, bias = train_weights(spark.createDataFrame([(t,) for t in texts], "text string"))
    tokens_, classes, counts = _tokens(pa.array(texts))
    features = _features(tokens_, counts)
    chances = _chances(features, weights, bias)
    assumed = _PRIOR * np.exp(bias)
    moved = 0
    for c in range(CLASSES):
        observed, expected = (sum(np.bincount(rows, x, ROWS) for rows in features) for x in (classes == c, chances[c]))
        moved += (observed * np.abs(np.log((observed + assumed[c]) / (expected + assumed[c] * np.exp(weights[:, c]))))).sum()
    assert moved < 0.02 * len(features) * len(tokens_)


def test_many_small_partitions_make_few_tables(spark):
    docs = spark.range(100).selectExpr("string(id) AS text").repartition(100, "text")
    tables = spark.sparkContext.accumulator(0)

    def length(texts, table):
        tables.add(int(not table.any()))
        table += len(texts)

    assert (_add_up(docs, length) == 100).all()
    assert tables.value <= 2 * spark.sparkContext.defaultParallelism
