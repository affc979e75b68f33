import re

import numpy as np
import pytest

from atelier.llm import near_duplicates
from atelier.llm.minhash import super_minhash
from atelier.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingle_set(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width):
    sets = [shingle_set(text, width) for _, text in rows]
    label = list(range(len(rows)))

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for i in range(len(rows)):
        for k in range(i):
            common = len(sets[i] & sets[k])
            if common and 100 * common >= 80 * (len(sets[i]) + len(sets[k]) - common):
                a, b = sorted((root(i), root(k)))
                label[b] = a
    return {rows[i][0]: (len(sets[i]), rows[root(i)][0]) for i in range(len(rows))}


def corpus():
    """Texts with copies that differ in a few to many words, one group of them large."""
    rng = np.random.default_rng(7)
    texts = []
    for family in range(25):
        base = rng.integers(0, 5000, int(rng.integers(3, 150)))
        for _ in range(150 if family == 0 else 5):
            changed = np.where(rng.random(len(base)) < rng.choice([0, 0.01, 0.02, 0.04, 0.1]), rng.integers(0, 5000, len(base)), base)
            texts.append(" ".join(f"W{w}" for w in changed))
    texts += [None, "", " \n", "one", "ONE", "one two", "long " * 5000]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1024, 40])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(docs, 4).collect()
    want = expected(rows, 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want and len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays_whole(spark):
    text = "a b c d e f g h"
    rows = [(3, text, 1, "x"), (2, text, 2, None), (None, text, 3, "y"), (5, None, 4, "z"), (6, None, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int, label string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[1], *rows[3:]]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    """Rows are grouped by text: a row loaded twice stays once, and a text of its own stays whatever its id."""
    one, two, three = ("a b c d e f g h", "i j k l m n o p", "q r s t u v w x")
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, one), (4, "y z"), (4, "y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [(1, one), (2, two), (4, "y z"), (None, three)]
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 4
    assert sorted(str(r.component_id) for r in found) == ["1"] * 4 + ["2"] + ["4"] * 2 + ["None"] * 2


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    errors = []
    for size in (5, 40, 3000):
        for _ in range(40):
            pool = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
            common = int(rng.integers(0, size + 1))
            both = np.concatenate([pool[:size], pool[size - common:2 * size - common]])
            a, b = super_minhash(both, np.array([0, size, 2 * size]))
            errors.append((a == b).mean() - common / (2 * size - common))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045
