import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from atelier.llm import contamination
from atelier.llm.contamination import contamination_report, find_contamination, remove_contaminated, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, width):
    out = []
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for k in range(max(1, len(item) - width + 1) if item else 0):
                window = item[k:k + width]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(doc), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(rng.choice(["Ab", "b,", "c-d", "é", "e5"], n))
    docs = [(i, text(int(rng.integers(0, 60)))) for i in range(60)]
    docs += [(60, None), (61, ""), (None, "ab b c d"), (3, docs[3][1]), (62, "ab " * 3000)]
    items = [(i, text(int(rng.integers(1, 9)))) for i in range(12)] + [(20, None), (21, "..."), (22, "e5"), (23, "e5")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_equals_brute_force(spark, tables, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    docs, items = tables
    got = contamination_report(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4
    )
    assert sorted((tuple(r)[:6] for r in got.collect()), key=str) == expected(docs, items, 4)


def test_longest_match_and_place(spark):
    docs = spark.createDataFrame([(1, "x a b c d e y a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "q a b c d e z")], "item_id long, text string")
    row = find_contamination(docs, items, ["doc_id"], 3).first()
    assert [tuple(m) for m in row.matches] == [("7", 5, 1, 1)]
    assert [tuple(s) for s in row.spans] == [(1, 6), (7, 10)]


def test_removal_keeps_columns_and_clean_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, None), (2, "a c b", 6, "s")], "doc_id long, text string, n_words long, spans string")
    items = spark.createDataFrame([(7, "A, B! C")], "item_id long, text string")
    assert [tuple(r) for r in remove_contaminated(docs, items).collect()] == [(2, "a c b", 6, "s")]
    assert remove_contaminated(docs, items.limit(0)).count() == 2
    assert contamination_report(docs.limit(0), items).count() == 0


def test_suffix_array_orders_suffixes():
    keys = np.random.default_rng(1).integers(1, 4, 300).astype(np.uint64)
    assert suffix_array(keys, 300).tolist() == sorted(range(300), key=lambda i: keys[i:].tolist())


def longest_match(text, item, width):
    """The longest run of words in both, at least a window of the item, and its first place in the text."""
    best = (0, 0)
    least = min(width, len(item))
    for at in range(len(text)):
        for offset in range(len(item)):
            n = 0
            while at + n < len(text) and offset + n < len(item) and text[at + n] == item[offset + n]:
                n += 1
            if n >= least and (-n, at) < best:
                best = (-n, at)
    return -best[0], best[1]


@pytest.mark.parametrize("width", [1, 2, 4])
def test_longest_match_equals_brute_force_on_repetitive_texts(width):
    rng = np.random.default_rng(width)
    draw = lambda most: [" ".join(rng.choice(["a", "b", "c"], int(rng.integers(0, most)), p=[0.7, 0.2, 0.1])) for _ in range(40)]
    texts, items = draw(40), draw(20)
    windows = contamination._windows(list(range(len(items))), pa.array(items), width)
    _, _, matches = contamination._search(pa.array(texts), None, windows)
    for text, found in zip(texts, matches.to_pylist()):
        expected = {str(i): longest_match(text.split(), item.split(), width) for i, item in enumerate(items) if item}
        assert {m["item"]: (m["words"], m["doc_word"]) for m in found} == {i: m for i, m in expected.items() if m[0]}
        for m in found:
            item = items[int(m["item"])].split()
            assert item[m["item_word"]:][:m["words"]] == text.split()[m["doc_word"]:][:m["words"]]


def test_one_word_a_million_times_needs_little_memory():
    windows = contamination._windows(["i"], pa.array(["ab " * 500]), 10)
    tracemalloc.start()
    counts, _, matches = contamination._search(pa.array(["ab " * 1_000_000]), None, windows)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts.to_pylist() == [1_000_000] and matches.to_pylist()[0][0]["words"] == 500
    assert peak < 1 << 30
