"""Groups of near-duplicate documents: those that share most of their word shingles.

1. Every document's set of shingles is reduced to a SuperMinHash signature.
   Documents with equal sets are one node from here on.
2. Nodes that agree in a band of their signatures meet in a bucket, where whole
   signatures are compared. Large buckets are cut into blocks that meet in pairs.
3. Each node is first linked to its most similar predecessor in each bucket,
   which joins most of a large group with few links. Then all likely pairs
   that are not yet in one group are looked at.
4. A link counts only if the full sets confirm it. Groups are the connected
   components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.minhash import SLOTS, super_minhash
from atelier.llm.words import find_words, mix, shingles, text_slices
from atelier.operators.components import connected_components
from atelier.session import run_dir, written

#: A band of 3 slots; two sets of similarity 0.8 miss each other in all 20 once in two million times.
BANDS, BAND_SLOTS = 20, 3
#: Most nodes of a bucket that are compared in one place (twice as many where two blocks meet).
BLOCK = 1024
#: How far an estimate from signatures may fall short of the similarity: 3.5 standard errors.
SLACK = 0.06


def _sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct shingles of each text, in order, and a hash of each set (0 if empty)."""
    hashes, first = shingles(find_words(texts), width)
    sets = [np.unique(hashes[begin:end]) for begin, end in zip(first[:-1].tolist(), first[1:].tolist())]
    return sets, np.array([np.add.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D))) if len(s) else 0 for s in sets], np.uint64)


def _identified(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    """Rows with the id and hash of the text that tell documents apart; those without an id come last."""
    known = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    return docs.select(known.alias("id"), F.xxhash64(text).alias("version"), *columns)


def _signed(docs: DataFrame, width: int, text: str) -> DataFrame:
    """Per row: a key, what identifies it, set size, node, and the node's bands and shortened signature; written once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                sets, nodes = _sets(part["text"], width)
                sizes = np.array([len(s) for s in sets])
                values = super_minhash(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])).astype(np.uint64)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
                for slot in range(BAND_SLOTS):
                    bands = mix(bands * np.uint64(31) + values[:, slot: BANDS * BAND_SLOTS: BAND_SLOTS])
                offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
                short = mix(values).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"], "version": part["version"], "doc_id": part["doc_id"], "size": pa.array(sizes, pa.int64()), "node": pa.array(nodes.view(np.int64)),
                    "bands": pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                    "signature": pa.array([row.tobytes() for row in short], pa.binary()),
                })

    path = run_dir(docs.sparkSession, "signatures")
    rows = _identified(docs, text, F.col("doc_id").cast("bigint"), F.col(text).alias("text"))
    schema = "id bigint, version bigint, doc_id bigint, size bigint, node bigint, bands array<bigint>, signature binary"
    rows.mapInArrow(sign, schema).withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _meetings(nodes: DataFrame) -> DataFrame:
    """(meeting, place, node): nodes to be compared, a bounded number in each meeting, and the band that they share."""
    banded = nodes.select("node", F.posexplode("bands").alias("place", "band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    pair = F.transform(others, lambda other: F.xxhash64("band", F.least("block", other), F.greatest("block", other)))
    rows = banded.join(shared, "band").withColumn("blocks", blocks).withColumn("block", block)
    return rows.select("node", "place", F.explode(F.when(F.col("blocks") == 1, F.array("band")).otherwise(pair)).alias("meeting"))


def _compare(rows: pa.Table, least: float, every: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Likely pairs within each meeting: every one between groups, or each node with its best predecessor.

    Rows at a distance of 1 are compared first, then those at 2, and so on. Of
    the meetings of a pair, only that of the first band they share names it.
    """
    meeting, node = rows["meeting"].to_numpy(), rows["node"].to_numpy()
    group = rows["label"].to_numpy()
    chunks = rows["signature"].combine_chunks()
    signature = np.frombuffer(b"".join(chunks.to_pylist()), np.uint64).reshape(len(node), SLOTS // 8).view(np.uint8)
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    band = rows["place"].to_numpy()
    place = np.arange(len(node)) - np.searchsorted(meeting, meeting)
    best, partner = np.zeros(len(node)), np.arange(len(node))
    later = np.flatnonzero(place)
    distance = 1
    while len(later):
        pairs = later[group[later] != group[later - distance]]
        alike = np.concatenate([
            (signature[some] == signature[some - distance]).mean(1) for some in np.array_split(pairs, len(pairs) // 8192 + 1)
        ])
        if every:
            found = pairs[alike >= least]
            found = found[(bands[found] == bands[found - distance]).argmax(1) == band[found]]
            yield node[found], node[found - distance]
        else:
            better = alike > best[pairs]
            best[pairs[better]], partner[pairs[better]] = alike[better], pairs[better] - distance
        distance += 1
        later = later[place[later] >= distance]
    if not every:
        found = np.flatnonzero(best >= least)
        yield node[found], node[partner[found]]


def _likely_pairs(meetings: DataFrame, least: float, every: bool) -> DataFrame:
    """Distinct pairs a < b that meet with different labels and whose signatures agree in a share of ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in chain(batches, [None]):  # None: the last meeting is complete
            if batch is None:
                whole, held = held, None
            else:
                held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
                meeting = held["meeting"].to_numpy()
                cut = int(np.searchsorted(meeting, meeting[-1])) if len(meeting) else 0
                whole, held = held.slice(0, cut), held.slice(cut)
            if whole is not None and len(whole):
                for a, b in _compare(whole, least, every):
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    ordered = meetings.repartition("meeting").sortWithinPartitions("meeting", "node")
    return ordered.mapInArrow(compare, "a bigint, b bigint").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    a = sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _grouped(docs: DataFrame, width: int, percent: int, text: str) -> DataFrame:
    """Per row: id, version, doc_id, n_shingles, component_id and ``kept``, true for one row of each group."""
    spark = docs.sparkSession
    signed = _signed(docs, width, text)
    nodes = signed.where("size > 0").groupBy("node").agg(
        F.min(F.struct("id", "version", "key")).alias("least"), F.min("doc_id").alias("doc_id"),
        F.first("bands").alias("bands"), F.first("signature").alias("signature"),
    )
    path = run_dir(spark, "similar-nodes")
    meetings = _meetings(nodes).join(nodes.select("node", "signature", "bands"), "node")
    meetings.write.parquet(f"{path}/meetings")
    meetings = spark.read.parquet(f"{path}/meetings")

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                sets, found = _sets(batch["text"].slice(begin, end - begin), width)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32))
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_pydict({"node": found.view(np.int64), "elements": pa.ListArray.from_arrays(offsets, values)})

    least = percent / 100 - SLACK
    alone = meetings.withColumn("label", F.col("node"))
    _likely_pairs(alone, least, every=False).write.parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")
    met = meetings.select("node").distinct().join(nodes.select("node", "least"), "node").select("least.id", "least.version")
    texts = _identified(docs, text, F.col(text).alias("text")).join(met, ["id", "version"])
    texts.select("text").mapInArrow(elements, "node bigint, elements array<bigint>").dropDuplicates(["node"]).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    _confirmed(first, sets, percent).write.parquet(f"{path}/links")
    labels = connected_components(spark.read.parquet(f"{path}/links"))

    grouped = meetings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    rest = _likely_pairs(grouped, least, every=True).join(first, ["a", "b"], "left_anti")
    _confirmed(rest, sets, percent).write.mode("append").parquet(f"{path}/links")
    labels = connected_components(spark.read.parquet(f"{path}/links"))

    labelled = nodes.select("node", "least", "doc_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("label").agg(F.min("least").alias("least"), F.min("doc_id").alias("component_id"))
    members = labelled.join(groups.select("label", "component_id", F.col("least.key").alias("first")), "label")
    found = signed.join(members.select("node", "component_id", "first"), "node", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    kept = (F.col("size") == 0) | (F.col("key") == F.col("first"))
    return found.select("id", "version", "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), kept.alias("kept"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Group documents that share ``percent`` of their distinct shingles of ``width`` words.

    Words are lower-cased (A-Z) and separated by white space. Returns for every
    row doc_id, n_shingles, component_id, the smallest id of the row's group,
    and ``kept``, true for exactly one row of the group: one with that id. Rows
    are grouped by their texts alone, whether they repeat an id or have none;
    the component is null if no row of the group has an id. A text of fewer
    words is one shingle; one without words, or null, is linked with nothing.
    """
    return _grouped(docs, width, percent, text).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """One row of each group, with all its columns; of rows that repeat an id and a text, any one."""
    found = _grouped(docs, width, percent, text).where("n_shingles > 0")
    documents = found.groupBy("id", "version").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    copies = written(documents.where("not kept or n > 1"), "near-copies")
    repeated = written(copies.where("kept").select("id", "version"), "repeated-rows")
    rows = _identified(docs, text, F.struct(*docs.columns).alias("row"))
    single = rows.join(copies, ["id", "version"], "left_anti").select("row")
    one_of_each = rows.join(repeated, ["id", "version"], "left_semi").groupBy("id", "version").agg(F.first("row").alias("row"))
    return single.unionByName(one_of_each.select("row")).select("row.*")
