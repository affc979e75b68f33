import re

import numpy as np

from atelier.llm.repeated_passages import remove_repeated_passages


def sentence(rng, words=8):
    return " ".join(f"é{w}" for w in rng.integers(0, 10**6, words)) + "."


def split(text):
    return re.findall(r"\S[^.!?\n]*(?:[.!?\n]\s*|$)", text)


def expected(rows, sentences, words):
    """Texts of short sentences, without those that an earlier run covers."""
    seen, gone = {}, {}
    for doc_id, text in sorted(rows):
        parts = split(text or "")
        for i in range(len(parts)):
            k = i + sentences
            while k <= len(parts) and sum(len(p.split()) for p in parts[i:k]) < words:
                k += 1
            if k <= len(parts):
                run = tuple(" ".join(parts[i:k]).lower().split())
                if seen.setdefault(run, (doc_id, i)) != (doc_id, i):
                    gone.setdefault(doc_id, set()).update(range(i, k))
    return {d: "".join(p for i, p in enumerate(split(t)) if i not in gone[d]) if d in gone else t for d, t in rows}


def test_equals_plain_search(spark):
    rng = np.random.default_rng(8)
    shared = [" ".join(sentence(rng) for _ in range(6)) for _ in range(4)]
    rows = []
    for i in range(80):
        parts = [sentence(rng, int(rng.integers(1, 12))) for _ in range(int(rng.integers(1, 9)))]
        if i % 3 == 0:
            parts.insert(int(rng.integers(0, len(parts) + 1)), shared[i % 4])
        rows.append((i, rng.choice([" ", "\n"]).join(parts)))
    rows += [(100, rows[0][1]), (101, None), (102, ""), (103, "a. b. c. " * 20), (104, " \n ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, covered string")
    found = remove_repeated_passages(docs).collect()
    assert {r.row.doc_id: r.row.text for r in found} == expected(rows, 3, 20)
    assert all(r.row.covered == "x" for r in found) and len(found) == len(rows)


def test_long_passages_without_stops_are_found_inside_other_text(spark):
    rng = np.random.default_rng(9)
    word = lambda n: " ".join(f"w{w}" for w in rng.integers(0, 10**6, n))
    passage = word(120)
    docs = spark.createDataFrame([(i, f"{word(30)} {passage} {word(30)}") for i in range(5)], "doc_id long, text string")
    found = {r.row.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[0].n_removed == 0
    assert all(60 < len(found[i].row.text.split()) < 120 for i in range(1, 5))


def test_any_fifty_shared_words_are_found(spark):
    """Passages that begin and end inside sentences, with short sentences or none in between, and one repeated word."""
    rng = np.random.default_rng(10)
    word = lambda n: [f"w{w}" for w in rng.integers(0, 10**6, n)]
    rows, passages = [], []
    for i in range(300):
        passage = word(50)
        for at in range(int(rng.integers(5, 30)), 50, int(rng.integers(18, 40))):
            passage[at] += "."
        passages.append(passage)
        rows += [(2 * i + k, " ".join(word(int(rng.integers(0, 30))) + passage + word(int(rng.integers(0, 30))))) for k in (0, 1)]
    rows += [(600, " ".join(["same"] * 90)), (601, " ".join(word(9) + ["same"] * 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.row.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, passage in enumerate(passages):
        assert found[2 * i].row.text == rows[2 * i][1] and found[2 * i].n_removed == 0
        own, left = rows[2 * i + 1][1].split(), found[2 * i + 1].row.text.split()
        assert len(own) - len(left) >= 20 and found[2 * i + 1].n_removed > 0
        assert [w for w in own if w not in passage] == [w for w in left if w not in passage]
    assert len(found[601].row.text.split()) == 9


def test_repeated_rows_and_empty_table(spark):
    text = "One two three four five six seven. A b c d e f g h. I j k l m n o p q."
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    found = sorted((r.row.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert found == [(0, 3), (1, 0), (1, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
