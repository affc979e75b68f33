"""Mix overlapping sources to target sizes by a minimum-cost flow.

A document may belong to several sources. Documents that belong to the same
ones form a pattern, and only the patterns' total sizes matter for the plan:
words flow from patterns to the sources they belong to, up to each source's
target. Taking a pattern once is free, and each repetition costs more than
the one before, so nothing is repeated while unused documents could serve.
Which documents of a pattern are taken follows from a seeded hash, so reruns
agree.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.words import count_words, text_slices
from atelier.session import run_dir

#: The plan is made on the driver. A source is a collection, not a site or an author.
MAX_PATTERNS = 200_000

_STEP_BITS, _STEPS = 12, 4

Sizes = dict[str | None, float]


def route(capacity: dict[str, int], members: dict[str, list], quota: dict, repeats: int) -> dict[str, int]:
    """Words to take from each pattern so that sources reach their quotas at least cost.

    Costs depend on the repetition alone, so cheapest paths are those that use
    the lowest repetition still open: one maximum flow after another.
    """
    flow: dict[tuple, int] = defaultdict(int)
    served_by: dict = defaultdict(set)
    left = dict(quota)
    taken = dict.fromkeys(capacity, 0)

    def path_from(pattern: str) -> list | None:
        """Pattern, source, pattern, ..., source: the last has room, each inner pattern gives way."""
        came: dict = {("p", pattern): None}
        queue = deque([("p", pattern)])
        while queue:
            node = queue.popleft()
            kind, name = node
            if kind == "s" and left.get(name, 0) > 0:
                path = []
                while node:
                    path.append(node[1])
                    node = came[node]
                return path[::-1]
            following = [("s", s) for s in members[name]] if kind == "p" else [("p", p) for p in sorted(served_by[name])]
            for step in following:
                if step not in came:
                    came[step] = node
                    queue.append(step)
        return None

    for _ in range(repeats):
        for pattern in sorted(capacity):
            supply = capacity[pattern]
            while supply and (path := path_from(pattern)):
                gives_way = list(zip(path[2::2], path[1::2]))
                amount = min(supply, left[path[-1]], *(flow[pair] for pair in gives_way))
                for pair in gives_way:
                    flow[pair] -= amount
                    if not flow[pair]:
                        served_by[pair[1]].discard(pair[0])
                for pair in zip(path[::2], path[1::2]):
                    flow[pair] += amount
                    served_by[pair[1]].add(pair[0])
                left[path[-1]] -= amount
                supply -= amount
                taken[pattern] += amount
    return taken


def capped_targets(sizes: Sizes, weights: Sizes, most: float = 3) -> Sizes:
    """Share out the total size by weight; what exceeds ``most`` times a source's size goes to the others."""
    targets: Sizes = {}
    rest, open_ = float(sum(sizes.values())), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        share = {s: rest * weights[s] / total for s in open_}
        above = {s for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return targets | share
        targets |= {s: float(most * sizes[s]) for s in above}
        rest -= sum(most * sizes[s] for s in above)
        open_ -= above
    return targets


def smoothed_targets(sizes: Sizes, power: float = 0.8) -> Sizes:
    """Take the largest source once and smaller ones more often: targets grow with ``size ** power``."""
    largest = max(sizes.values(), default=0)
    return {s: largest * (n / largest) ** power if n else 0.0 for s, n in sizes.items()}


def _pattern(sources: Column) -> Column:
    """Sources that a document belongs to, as JSON; null is a source of its own."""
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string"))))))


def _draw(seed: int, text: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col(text))


def _measured(docs: DataFrame, sources: Column, seed: int, text: str) -> DataFrame:
    """Per document its id, pattern, place in the seeded order and words, written once."""
    rows = docs.select(F.struct("doc_id", _pattern(sources).alias("pattern"), _draw(seed, text).alias("draw")).alias("row"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_pydict({"row": part["row"], "size": pa.array(count_words(part["text"]), pa.int64())})

    path = run_dir(docs.sparkSession, "mixture")
    sized = rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, size bigint")
    sized.select("row.*", "size").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("draw", 64 - bits)


def _cuts(sized: DataFrame, sought: dict[str, int]) -> dict[str, int]:
    """Per pattern the place in the seeded order before which about ``sought`` words lie.

    Words are summed by ever longer prefixes of the place: each step looks
    only into the range where the sum passes what is sought.
    """
    spark = sized.sparkSession
    at = {pattern: (0, words) for pattern, words in sought.items()}
    for step in range(1, _STEPS + 1):
        if not at:
            break
        state = spark.createDataFrame([(p, a, w) for p, (a, w) in at.items()], "pattern string, at bigint, sought bigint")
        rows = sized.join(F.broadcast(state), "pattern")
        if step > 1:
            rows = rows.where(_prefix(_STEP_BITS * (step - 1)) == F.col("at"))
        cells = rows.groupBy("pattern", "sought", _prefix(_STEP_BITS * step).alias("cell")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("pattern").orderBy("cell")) - F.col("size")
        passed = cells.withColumn("before", before).where("before <= sought and sought < before + size")
        found = {r.pattern: (r.cell, r.sought - r.before, r["size"]) for r in passed.collect()}
        at = {p: (cell, rest) for p, (cell, rest, _) in found.items()}
    # of the last range, which mostly holds one document, take all if that comes nearer
    return {p: cell + (2 * rest > size) for p, (cell, rest, size) in found.items()} if at else {}


def _plan(sized: DataFrame, targets: Callable[[Sizes], Sizes], repeats: int) -> DataFrame:
    """Per pattern how often each document is taken, and before which place once more.

    Also the size and target of its sources together.
    """
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources; group the sources first")
    capacity = {r.pattern: r["size"] for r in rows}
    members = {pattern: json.loads(pattern) for pattern in capacity}
    sizes: Sizes = defaultdict(int)
    for pattern, size in capacity.items():
        for source in members[pattern]:
            sizes[source] += size
    wanted = targets(dict(sizes)) if sizes else {}
    taken = route(capacity, members, {s: round(t) for s, t in wanted.items()}, repeats)
    whole = {p: taken[p] // size if size else 1 for p, size in capacity.items()}
    cuts = _cuts(sized, {p: taken[p] % size for p, size in capacity.items() if size and taken[p] % size})
    # the patterns go back as Spark wrote them, since Python may write the same JSON differently
    return sized.sparkSession.createDataFrame(
        [
            (p, whole[p], cuts.get(p, 0), sum(sizes[s] for s in members[p]), float(sum(wanted[s] for s in members[p])))
            for p in capacity
        ],
        "pattern string, whole bigint, cut bigint, source_size bigint, target double",
    )


def _copies() -> Column:
    return F.col("whole") + (_prefix(_STEP_BITS * _STEPS) < F.col("cut")).cast("bigint")


def mixture_report(
    docs: DataFrame, source: str, targets: Callable[[Sizes], Sizes], repeats: int = 3, seed: int = 0, text: str = "text"
) -> DataFrame:
    """What the mix takes of every document that belongs to the one source in column ``source``.

    Sizes are words. Returns doc_id, size, its source's size and target, and
    ``taken``, the words taken with repetitions. ``targets`` maps the sizes of
    all sources to their targets. A null source is a source of its own; null
    and empty texts have size 0. Rows that agree in id and text are taken
    alike. Without rows the result is empty.
    """
    sized = _measured(docs, F.array(F.col(source).cast("string")), seed, text)
    plan = _plan(sized, targets, repeats)
    taken = (_copies() * F.col("size")).alias("taken")
    return sized.join(F.broadcast(plan), "pattern").select("doc_id", "size", "source_size", "target", taken)


def mix_documents(
    docs: DataFrame, sources: Column, targets: Callable[[Sizes], Sizes], repeats: int = 3, seed: int = 0, text: str = "text"
) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    ``sources`` is an array column: the sources that a document belongs to.
    """
    plan = _plan(_measured(docs, sources, seed, text), targets, repeats)
    rows = docs.select(F.struct(*docs.columns).alias("row"), _pattern(sources).alias("pattern"), _draw(seed, text).alias("draw"))
    taken = rows.join(F.broadcast(plan), "pattern").select("row", _copies().cast("int").alias("copies")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
