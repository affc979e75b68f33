"""The corpus pipeline on a small folder with nulls, repeated rows and benchmark passages."""

from collections import Counter

import corpus_pipeline
from atelier.llm.contamination import contamination_report


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")


def test_every_stage_takes_effect_on_odd_rows(spark, sf_small, tmp_path):
    given = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [tuple(r) for r in given.collect()]
    item = "one passage of the test set that no document may repeat in its own text at all"  # made up for the test
    odd = [(None, None, None, None, None), (None, "", "en", None, 0), (rows[0][0], *rows[0][1:]), (90_001, rows[5][1], *rows[5][2:])]
    leaked = (90_002, f"{rows[7][1]} {item} {rows[8][1]}", *rows[7][2:])
    write(spark, tmp_path, "documents", rows + odd + odd + [leaked], given.schema)
    write(spark, tmp_path, "benchmark", [("a", item), ("b", None), (None, "")], "item_id string, text string")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    write(spark, tmp_path, "labels", [tuple(r) for r in labels.collect()] + [(-1, None, None)], labels.schema)

    kept = corpus_pipeline.run(spark, str(tmp_path))
    result = kept.collect()
    assert kept.columns == [*given.columns, "shard", "slot"] and result
    known = set(rows + odd)
    assert all(tuple(r)[: len(given.columns)] in known for r in result)
    # a text stays under one id, and the mixture takes it twice at most
    assert max(Counter(r.text for r in result if r.text).values()) <= 2
    assert len({(r.doc_id, r.text) for r in result if r.text}) == len({r.text for r in result if r.text})
    benchmark = spark.read.parquet(f"{tmp_path}/benchmark.parquet")
    assert contamination_report(kept.drop("shard", "slot"), benchmark).where("contaminated").isEmpty()
    slots = Counter(r.shard for r in result)
    assert {(r.shard, r.slot) for r in result} == {(s, i) for s, n in slots.items() for i in range(n)}
    assert set(slots) <= set(range(16))


def test_empty_tables(spark, sf_small, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        write(spark, tmp_path, name, [], table.schema)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
