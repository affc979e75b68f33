import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from atelier.llm.quality import STATISTICS, keep_good, quality_scores, text_statistics


def samples(n):
    rng = np.random.default_rng(2)
    words = ["the", "old", "mill", "stands", "near", "water,", "and", "turns", "slowly."]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(words, int(rng.integers(3, 80))))
        rows.append((i, text.replace(" ", "$$ ").upper() if i % 4 == 0 else text, int(i % 4 != 0)))
    return rows


def test_held_out_accuracy(spark):
    rows = samples(400)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (900, ""), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 0), (1, None)], "doc_id long, quality int")
    scored = quality_scores(docs, labels, F.col("doc_id") < 250).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    held = [(r.predicted, rows[r.doc_id][2]) for r in scored if r.doc_id is not None and 250 <= r.doc_id < 400]
    assert np.mean([a == b for a, b in held]) > 0.97


def test_filter_keeps_good_rows_whole(spark):
    rows = samples(200)
    docs = spark.createDataFrame([(i, t, None, i) for i, t, _ in rows], "doc_id long, text string, x string, row long")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    good = {i for i, _, q in rows if q}
    assert len(ids ^ good) <= 4


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, none).collect()} == {0.5}
    assert all(r.score >= 0.5 for r in quality_scores(docs, one).collect())
    assert quality_scores(docs.limit(0), none).count() == 0


def test_statistics_of_one_text_do_not_depend_on_others():
    texts = ["Ab cd!! cd", None, "", "é 1\n2 " * 50]
    together = text_statistics(pa.array(texts))
    alone = np.vstack([text_statistics(pa.array([t], pa.string())) for t in texts])
    assert together.shape == (4, len(STATISTICS)) and np.allclose(together, alone)
