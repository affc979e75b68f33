import zlib
from collections import defaultdict

import numpy as np

from atelier.llm.shards import shard_documents, shard_plan


def check(rows, texts, shards, within):
    by = defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        by[r.shard].append(r)
    for held in by.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    sizes = [sum(r["size"] for r in by[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= within


def test_equal_bytes_and_gapless_slots(spark):
    rng = np.random.default_rng(4)
    texts = ["é" * int(rng.integers(0, 50)) + str(i) for i in range(3000)] + ["copy"] * 1500 + [None, "", "x" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_plan(docs, 8, 0.02).collect()
    assert len(rows) == len(texts)
    check(rows, texts, 8, 1000)


def test_copies_stay_together_where_possible(spark):
    texts = [f"text {i // 3}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = defaultdict(set)
    for r in shard_plan(docs, 4).collect():
        shards[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_documents_keep_their_columns(spark):
    rows = [(1, "a", "old", 7), (1, "a", "old", 7), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, key int")
    placed = shard_documents(docs, 2)
    assert placed.columns == ["doc_id", "text", "key", "shard", "slot"]
    assert sorted(((r.doc_id, r.text, r.key) for r in placed.collect()), key=str) == [(1, "a", 7), (1, "a", 7), (None, None, None)]
    assert shard_documents(docs.limit(0), 2).count() == 0
