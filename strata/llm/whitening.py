"""Whiten embeddings: independent directions with unit variance.

Entries are rounded to integers, so equal vectors are told exactly and each
counts once for the statistics. Centred rows form a distributed block matrix;
its transpose times itself is the scatter, whose eigenvectors are found on the
driver (one number per pair of dimensions). A second block product projects
all rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import ship_package

#: Steps into which one unit of an entry is divided.
STEPS = 256
ROWS_PER_BLOCK = 1024
#: Row blocks that one task multiplies for the scatter.
BLOCKS_PER_TASK = 16
#: Directions with less than this share of the largest variance hold no data.
FLAT = 1e-12


class Whitened(NamedTuple):
    """``rows`` has vec_id, fitted (whether the row stands for its vector in
    the statistics), deviation (squared distance from the mean times n * n,
    null beyond 64 bits) and whitened (one number per direction)."""

    rows: DataFrame
    n: int
    variances: np.ndarray
    total_variance: float


def quantized(vectors: DataFrame, column: str) -> DataFrame:
    """vec_id and integer entries x of the rows whose vector is complete."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.when(finite, F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).filter("x is not null")


def numbered(df: DataFrame, name: str) -> DataFrame:
    """The stored rows of ``df`` with their number ``row``, from 0 without gaps."""
    kept = stored(df.withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)
    sizes = kept.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    # One row for each task that wrote the table.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select("part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return kept.join(F.broadcast(shifts), part == F.col("part")).withColumn("row", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def blocks_of(rows: DataFrame, mean: list[float], count: int) -> BlockMatrix:
    """Rows (row, x) less the mean, as blocks of a matrix with ``count`` rows.
    Rows that are absent are zero."""
    centred = F.zip_with("x", F.array(*map(F.lit, mean)), lambda entry, m: entry - m)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, len(mean)).toBlockMatrix(ROWS_PER_BLOCK, len(mean))


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. The long middle dimension is dealt
    over tasks; only the JVM's method has the argument for it, and without it
    all blocks would meet in one task."""
    matrix = rows._java_matrix_wrapper._java_model
    tasks = max(1, -(-rows.numRowBlocks // BLOCKS_PER_TASK))
    product = BlockMatrix(matrix.transpose().multiply(matrix, tasks), rows.colsPerBlock, rows.colsPerBlock)
    return product.toLocalMatrix().toArray()


def _deviation(n: int, sums: list[int]) -> Column:
    """Sum over all dimensions of (n * x - sum) squared, in whole numbers."""
    wide = "decimal(38,0)"

    def total(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0).cast("long"), F.try_add)

    squares = total(F.transform("x", lambda x: F.try_multiply(x, x))).cast(wide)
    products = total(F.zip_with("x", F.array(*(F.lit(str(s)).try_cast("long") for s in sums)), F.try_multiply)).cast(wide)
    exact = F.try_add(
        F.try_subtract(F.try_multiply(squares, F.lit(str(n * n)).cast(wide)), F.try_multiply(products, F.lit(2 * n).cast(wide))),
        F.lit(str(sum(s * s for s in sums))).try_cast(wide),
    )
    return exact.try_cast("long")


def whiten(vectors: DataFrame, components: int, column: str = "embedding") -> Whitened | None:
    """Project ``column`` on its ``components`` widest directions, each scaled
    to variance 1.

    ``vectors`` needs vec_id and the array column; other columns are ignored.
    Rows whose vector is null or holds a null, infinite or undefined entry are
    dropped, and so are vectors of another length than most. Repeated rows and
    null ids are kept. Fewer directions come back where the vectors vary in
    fewer; None means that they do not vary at all or that there is no row.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = numbered(quantized(vectors, column), "vectors")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None or not lengths["length"]:
        return None
    length = lengths["length"]
    count = rows.agg(F.max("row")).first()[0] + 1
    rows = rows.filter(F.size("x") == length)
    fitted = stored(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    entries = fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total"), F.count(F.lit(1)).alias("n"))
    found = sorted(entries.collect())
    n, sums = found[0]["n"], [int(r["total"]) for r in found]
    mean = [s / n for s in sums]
    covariance = scatter(blocks_of(fitted, mean, count)) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1], directions[:, ::-1]
    used = min(components, int((variances > FLAT * max(variances[0], 0)).sum())) if variances[0] > 0 else 0
    if not used:
        return None
    scaled = directions[:, :used] / np.sqrt(variances[:used])
    block = spark.sparkContext.parallelize([((0, 0), DenseMatrix(length, used, scaled.ravel("F")))], 1)
    product = blocks_of(rows, mean, count).multiply(BlockMatrix(block, length, used, length, used))
    projected = product.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    projected = spark.createDataFrame(projected, "row long, whitened array<double>")
    stands = fitted.select("row", F.lit(True).alias("fitted"))
    out = rows.select("row", "vec_id", _deviation(n, sums).alias("deviation")).join(projected, "row").join(stands, "row", "left")
    out = stored(out.select("vec_id", F.coalesce("fitted", F.lit(False)).alias("fitted"), "deviation", "whitened"), "whitened")
    return Whitened(out, n, variances[:used], float(np.trace(covariance)))


def identity_error(result: Whitened) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    size = len(result.variances)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    of = F.col("whitened")
    found = result.rows.filter("fitted").agg(*(F.covar_pop(of[i], of[j]).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
