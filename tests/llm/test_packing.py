import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atelier.llm import packing
from atelier.llm.jobs import pack_documents
from atelier.llm.packing import Encoder, pack, plan_sequences, sequences, token_pieces

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")

# Made up for the test: marks, digits, other alphabets, special tokens and odd white space.
TEXTS = [
    "", None, "  \n ", "Don't stop,it's 10:00 o'clock.. e.g.,a.'s a.b,c É.x,", "0", "0 0 a0b 00", "É́té ÜBER straße ΣΑΣ 漢字 😀 é",
    "<|endoftext|> <|STARTOFTEXT|> x<|endoftext|>y", "a b c\x0bd\x1ce", "word " * 50, "́ ́a", "the " * 5000 + "end",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr(packing, "VOCABULARY", 20)
    path = os.path.join(TOKENIZERS, name)
    encoder, plain = Encoder(path), Tokenizer.from_file(path)
    for _ in range(2):
        ids, counts = encoder.encode(packing.pa.array(TEXTS))
        found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def check(pieces, room):
    """Every sequence is filled from its start without gaps; returns how many there are."""
    filled = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= room for n in filled.values())
    return len(filled)


def test_packed_documents_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack(token_pieces(docs, ["doc_id"], WORDS, room=64), room=64)
    got = packed.collect()
    plain = Tokenizer.from_file(WORDS)
    want = [(i, plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, _ in rows]
    cut = [(i, n, n * 64, ids[n * 64: n * 64 + 64]) for i, ids in want for n in range(-(-len(ids) // 64))]
    found = [(r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(found, key=str) == sorted(cut, key=str)
    total = sum(len(ids) for _, ids in want)
    assert check(got, 64) == -(-total // 64)
    joined = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(joined[r.sequence_id][4 * r.offset:].startswith(r.ids) for r in got)
    assert sum(len(ids) for ids in joined.values()) == 4 * total


def test_odd_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, ["doc_id"], WORDS)).count() == 0
    with pytest.raises(Exception, match="between 1 and 8"):
        pack(spark.createDataFrame([(9,)], "length long"), room=8).collect()


def fewest(lengths, room):
    """No packing needs fewer: pieces of at least k beside a longer half must share what that half leaves."""
    bounds = []
    for k in range(room // 2 + 1):
        alone, long = lengths > room - k, (lengths > room // 2) & (lengths <= room - k)
        short = lengths[(lengths >= k) & (lengths <= room // 2)].sum()
        free = long.sum() * room - lengths[long].sum()
        bounds.append(alone.sum() + long.sum() + max(0, -(-(short - free) // room)))
    return max(bounds)


@pytest.mark.parametrize("seed", range(6))
def test_plans_are_near_the_least_number(seed):
    rng = np.random.default_rng(seed)
    room = 256
    lengths = np.minimum(room, rng.lognormal([3, 4, 4.5, 5, 3, 4][seed], 0.8, 3000 if seed < 4 else 300_000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=room + 1)
    plan = plan_sequences(counts, room)
    used = np.zeros(room + 1, int)
    for taken, repeats in plan:
        assert sum(taken) <= room
        np.add.at(used, taken, repeats)
    assert (used == counts).all()
    assert sum(repeats for _, repeats in plan) <= fewest(lengths, room) * 1.002 + 1


def test_job_over_the_documents(spark, sf_small):
    rows = pack_documents(spark, sf_small).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    plain = Tokenizer.from_file(WORDS)
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in docs.items()}
    want = {
        (i, n, n * 2048, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        for i, all_ids in ids.items() for n in range(-(-len(all_ids) // 2048)) for part in [all_ids[n * 2048: (n + 1) * 2048]]
    }
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    assert check(rows, 2048) <= -(-sum(map(len, ids.values())) // 2048) + 1
