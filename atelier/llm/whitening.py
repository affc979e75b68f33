"""Whiten vectors: turn them so that their components are uncorrelated and all have variance one.

The centred rows are kept as blocks of an MLlib ``BlockMatrix``. The product
of its transpose with itself is their scatter, a small matrix whose
eigenvectors are found locally; multiplying the blocks by the scaled
eigenvectors projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import written

#: Rows of a block. MLlib keeps the number of every block on the driver, so it should grow with the table.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Totals:
    """How many vectors there are, and the sum of each dimension."""

    count: int
    sums: list


def column_totals(vectors: DataFrame, column: str) -> Totals:
    """Totals of an array column; whole numbers are added exactly. Arrays of different lengths are an error."""
    entries = vectors.select(F.posexplode(column).alias("dimension", "entry"))
    rows = entries.groupBy("dimension").agg(F.sum("entry").alias("total"), F.count("*").alias("n")).orderBy("dimension").collect()
    count = vectors.count()
    if any(r.n != count for r in rows):
        raise ValueError(f"the vectors in {column} differ in length")
    return Totals(count, [r.total for r in rows])


@dataclass(frozen=True)
class Whitening:
    """The whitened ``rows``, the ``variances`` of their components before scaling, and the ``total`` variance."""

    rows: DataFrame
    variances: list[float]
    total: float


def _scatter(tall: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose times the matrix itself, summed in ``splits`` tasks instead of one."""
    model = tall._java_matrix_wrapper._java_model
    product = tall.transpose()._java_matrix_wrapper.call("multiply", model, splits)
    return BlockMatrix(product, tall.colsPerBlock, tall.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str, components: int, totals: Totals | None = None) -> Whitening:
    """Project vectors on their leading principal components, each scaled to variance one.

    ``column`` is an array of finite numbers, of one length in all rows; the
    other columns are kept, whatever their names. ``whitened`` holds the
    components by falling variance, at most ``components``. Directions
    without variance are left out, so equal vectors, or none at all, have no
    components. Repeated rows count as often as they occur. The covariance
    matrix, of as many rows as there are dimensions, must fit on the driver.
    """
    spark = vectors.sparkSession
    totals = totals or column_totals(vectors, column)
    size, mean = len(totals.sums), np.array([s / totals.count for s in totals.sums])
    others = [c for c in vectors.columns if c != column]
    rows = vectors.select(F.struct(*others).alias("row"), F.col(column).alias("vector"))
    kept = rows.schema["row"].dataType.simpleString()
    if not size:
        none = rows.select("row.*", F.array().cast("array<double>").alias("whitened"))
        return Whitening(none, [], 0.0)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                block = np.zeros((BLOCK_ROWS, size))
                block[: len(part)] = part["vector"].flatten().to_numpy().reshape(-1, size) - mean
                yield pa.RecordBatch.from_pydict({
                    "task": pa.array([task], pa.int32()), "place": pa.array([place], pa.int32()), "values": [block.tobytes()],
                    "rows": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["row"]),
                })
                place += 1

    # a last block is filled up with zeros, which add nothing to the scatter
    blocks = written(rows.mapInArrow(index, f"task int, place int, values binary, rows array<{kept}>"), "centred-blocks")
    tasks, places = blocks.agg(F.max("task") + 1, F.max("place") + 1).first()
    matrices = blocks.select("task", "place", "values").rdd.map(
        lambda r: (r.task, r.place, DenseMatrix(BLOCK_ROWS, size, np.frombuffer(r["values"]), isTransposed=True))
    )
    tall = BlockMatrix(matrices.map(lambda b: ((b[0] * places + b[1], 0), b[2])), BLOCK_ROWS, size, tasks * places * BLOCK_ROWS, size)
    tall.persist(StorageLevel.DISK_ONLY)
    covariance = _scatter(tall, matrices.getNumPartitions()) / totals.count

    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    held = variances > max(variances[0], 0) * size * np.finfo(float).eps
    variances, directions = variances[held], directions[:, held]
    found = len(variances)
    scaled = spark.sparkContext.broadcast(directions / np.sqrt(variances))

    # MLlib deals the blocks of a square grid to all tasks, those of a single column only to a few.
    # So blocks made by one task are a column of the grid, and the same small matrix multiplies each column.
    grid = BlockMatrix(matrices.map(lambda b: ((b[1], b[0]), b[2])), BLOCK_ROWS, size, places * BLOCK_ROWS, tasks * size)
    turns = spark.sparkContext.range(tasks).map(
        lambda t: ((t, t), DenseMatrix(size, found, scaled.value.ravel(), isTransposed=True))
    )
    if found:
        projected = grid.multiply(BlockMatrix(turns, size, found, tasks * size, tasks * found)).blocks.map(
            lambda b: (b[0][1], b[0][0], b[1].toArray().ravel().tolist())
        )
    else:
        projected = matrices.map(lambda b: (b[0], b[1], []))
    projected = spark.createDataFrame(projected, "task int, place int, numbers array<double>")
    by_row = blocks.select("task", "place", "rows").join(projected, ["task", "place"]).select("numbers", F.posexplode("rows").alias("at", "row"))
    whitened = by_row.select("row", F.slice("numbers", F.col("at") * found + 1, F.lit(found)).alias("whitened"))
    return Whitening(written(whitened, "whitened").select("row.*", "whitened"), variances.tolist(), float(np.trace(covariance)))


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of the first ``components`` of ``whitened`` is from the identity, at most in any entry."""
    entry = lambda i: F.get("whitened", F.lit(i))
    errors = [F.abs(F.covar_pop(entry(i), entry(j)) - int(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*errors)).alias("error")).first().error if errors else None
