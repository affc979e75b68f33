"""Exact top-k search by inner product, term at a time.

A vector is a sparse row of integer weights. Every task turns its candidates
into posting lists, one per component, and adds each posting, times the
queries' weight there, to a dense array of scores. The best of a block are
then selected by partition and merged. Queries go to the candidates in blocks
of a fixed size, so a growing set of queries never has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import run_dir

#: Queries sent to the candidates at once, on average.
QUERY_BLOCK = 2048
#: Scores held at once by a task.
SCORE_CELLS = 1 << 21
#: Components beyond this aren't 64-bit integers.
LARGEST = 1 << 62

_TOP = np.iinfo(np.int64).max


def _matrix(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and weight of every non-zero component."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    weights = lists.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = weights != 0
    return row[held], term[held], weights[held]


def _by_term(row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The posting list, rows and weights, of each component."""
    order = np.argsort(term, kind="stable")
    terms, begins = np.unique(term[order], return_index=True)
    parts = zip(np.split(row[order], begins[1:]), np.split(weight[order], begins[1:]))
    return dict(zip(terms.tolist(), parts))


def accumulate(queries: dict, postings: dict, n_queries: int, n_rows: int, kind: type = np.int64) -> np.ndarray:
    """Inner products of all queries and rows, added up one component after another."""
    scores = np.zeros((n_queries, n_rows), kind)
    for term in queries.keys() & postings.keys():
        (query, query_weight), (row, weight) = queries[term], postings[term]
        if len(row) == n_rows:
            if len(query) == n_queries:
                scores += query_weight[:, None] * weight
            else:
                scores[query] += query_weight[:, None] * weight
        else:
            for q, w in zip(query.tolist(), query_weight.tolist()):
                scores[q, row] += w * weight
    return scores


def _largest(lists: dict) -> int:
    return max((max(int(weight.max()), -int(weight.min())) for _, weight in lists.values()), default=0)


def inner_products(queries: dict, postings: dict, own: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; one that doesn't fit is an error, unless it is between a query and its ``own`` row.

    Where weights are so large that a sum could pass 64 bits, Python's integers do the sums.
    """
    if len(queries) * _largest(queries) * _largest(postings) <= _TOP:
        return accumulate(queries, postings, *own.shape)
    queries, postings = ({t: (at, weight.astype(object)) for t, (at, weight) in lists.items()} for lists in (queries, postings))
    scores = accumulate(queries, postings, *own.shape, object)
    scores[own] = 0
    if scores.max() > _TOP or scores.min() < -_TOP:
        raise ValueError("a score doesn't fit 64 bits; use a smaller scale")
    return scores.astype(np.int64)


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    begin = np.searchsorted(query, query)
    kept = np.arange(len(query)) - begin < k
    return query[kept], vec[kept], score[kept]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", weights: str = "weights") -> DataFrame:
    """For each query vector the ``k`` other vectors of highest inner product.

    ``weights`` is an array of integers. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller id, and a query with fewer
    partners returns them all. Rows without an id or weights, with a null
    weight or one beyond ``LARGEST`` take no part. A score that doesn't fit
    64 bits is an error. Rows that share a query's
    id are not its partners; a repeated query is answered once.
    """
    spark = vectors.sparkSession
    valid = F.col(vec_id).isNotNull() & F.forall(weights, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    rows = vectors.where(valid).select(F.col(vec_id).cast("bigint").alias("vec"), F.col(weights).cast("array<bigint>").alias("weights"))
    queries = vectors.where(valid & is_query).select(F.col(vec_id).cast("bigint").alias("vec"), F.col(weights).cast("array<bigint>").alias("weights"))
    queries = queries.dropDuplicates(["vec"])
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    path = run_dir(spark, "top-k")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = part["vec"].to_numpy()
        lists = pa.concat_arrays([pa.array([], pa.list_(pa.int64())), *part["weights"].cast(pa.list_(pa.int64())).chunks])
        sent = spark.sparkContext.broadcast((ids, _by_term(*_matrix(lists))))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, terms = sent.value
            best = tuple(np.zeros(0, np.int64) for _ in range(3))
            step = max(1, SCORE_CELLS // max(1, len(ids)))
            for batch in batches:
                for begin in range(0, len(batch) if len(ids) else 0, step):
                    some = batch.slice(begin, step)
                    vec = some["vec"].to_numpy()
                    own = ids[:, None] == vec
                    scores = inner_products(terms, _by_term(*_matrix(some["weights"])), own)
                    scores[own] = np.iinfo(np.int64).min
                    cut = max(0, len(vec) - k)
                    least = np.partition(scores, cut, axis=1)[:, cut]
                    query, at = np.nonzero((scores >= least[:, None]) & (scores > np.iinfo(np.int64).min))
                    found = query, vec[at], scores[query, at]
                    best = _best(*(np.concatenate(pair) for pair in zip(best, found)), k)
            yield pa.RecordBatch.from_pydict({"query_id": ids[best[0]], "vec_id": best[1], "score": best[2]})

        rows.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint").write.mode("append").parquet(path)
        sent.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return spark.read.parquet(path).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_to_integers(vectors: DataFrame, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the components as whole numbers of 1/``scale``, null for vectors that aren't finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.coalesce(F.forall(scaled, lambda x: F.abs(x) <= LARGEST), F.lit(False))
    whole = F.transform(scaled, lambda x: F.floor(x).cast("bigint"))
    return vectors.select("vec_id", F.when(finite & fits, whole).alias("weights"))
