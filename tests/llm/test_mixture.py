import numpy as np
import pytest
from pyspark.sql import functions as F

from atelier.llm.mixture import capped_targets, mix_documents, mixture_report, route, smoothed_targets


def documents(spark, n=600):
    rng = np.random.default_rng(1)
    names = ["a", "b", "c", None, 'é"1']
    rows = [(i, "w " * int(rng.integers(1, 40)), names[0 if i % 3 == 0 else int(rng.integers(5))]) for i in range(n)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_are_met(spark):
    rows, docs = documents(spark)
    odd = spark.createDataFrame([(None, None, "a"), (9000, "", "b"), (9001, " \n", "empty")], docs.schema)
    weights = lambda sizes: capped_targets(sizes, {s: 5 if s == "b" else 1 for s in sizes})
    report = mixture_report(docs.union(odd), "source", weights)
    got = report.collect()
    assert sorted(got, key=str) == sorted(report.collect(), key=str) and len(got) == 603
    source = {i: s for i, _, s in rows}
    for name in set(source.values()):
        mine = [r for r in got if r.doc_id in source and source[r.doc_id] == name]
        assert {r.source_size for r in mine} == {sum(r["size"] for r in mine)}
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 40
    assert all(r.taken <= 3 * r["size"] for r in got)


def test_capped_targets_share_everything():
    targets = capped_targets({"a": 10, "b": 100, "c": 1000, None: 0}, {"a": 5, "b": 5, "c": 1, None: 1})
    assert targets == {"a": 30, "b": 300, "c": 780, None: 0}


def test_flow_leaves_shared_words_to_the_source_that_needs_them():
    capacity, members = {"a": 10, "ab": 10, "b": 0}, {"a": ["a"], "ab": ["a", "b"], "b": ["b"]}
    assert route(capacity, members, {"a": 10, "b": 10}, 3) == {"a": 10, "ab": 10, "b": 0}
    assert route(capacity, members, {"a": 20, "b": 10}, 3) == {"a": 20, "ab": 10, "b": 0}


@pytest.mark.parametrize("seed", range(4))
def test_flow_has_least_cost(seed):
    rng = np.random.default_rng(seed)
    sources = "abc"
    members = {"".join(s for s, m in zip(sources, bits) if m): None for bits in np.ndindex(2, 2, 2) if any(bits)}
    members = {p: list(p) for p in members}
    capacity = {p: int(rng.integers(0, 4)) for p in members}
    quota = {s: int(rng.integers(0, 9)) for s in sources}
    taken = route(capacity, members, quota, 2)

    def feasible(amounts):  # every set of patterns fits the sources it can reach
        return all(
            sum(a for p, a in amounts.items() if set(p) <= set(some)) <= sum(quota[s] for s in some)
            for some in members
        )

    def cost(amounts):
        return sum(max(0, amounts[p] - capacity[p]) for p in amounts)

    best = None
    for amounts in np.ndindex(*(2 * c + 1 for c in capacity.values())):
        amounts = dict(zip(capacity, amounts))
        if feasible(amounts):
            rank = (-sum(amounts.values()), cost(amounts))
            best = rank if best is None else min(best, rank)
    assert feasible(taken) and (-sum(taken.values()), cost(taken)) == best


def test_mix_repeats_whole_rows(spark):
    _, docs = documents(spark)
    docs = docs.withColumn("copies", F.lit("x")).withColumn("size", F.lit(None).cast("int"))
    mixed = mix_documents(docs, F.array("source"), smoothed_targets, repeats=2)
    assert mixed.columns == docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert len(times) == 600 and set(times.values()) == {1, 2}
    assert mix_documents(docs.limit(0), F.array("source"), smoothed_targets).count() == 0


def test_every_document_of_odd_and_many_sources_is_mixed(spark):
    names = ["\x1f", "\x7f\u2028", "\\", '"', "/", "\t", "", None] + [f"site {i}" for i in range(30_000)]
    rows = [(i, "word " * (1 + i % 3), name) for i, name in enumerate(names)] + [(-1, "long " * 300_000, "/")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixture_report(docs, "source", lambda sizes: capped_targets(sizes, dict.fromkeys(sizes, 1), 3)).collect()
    assert sorted(r.doc_id for r in report) == sorted(i for i, _, _ in rows)
    assert all(r.source_size >= r["size"] and r.taken <= 3 * r["size"] for r in report)
    assert mixture_report(docs.limit(0), "source", smoothed_targets).count() == 0
