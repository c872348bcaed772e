"""Exact search for the vectors with the largest inner products.

Vectors are searched from the longest to the shortest.  No vector's product with a query exceeds the
product of their lengths, so whole blocks of short vectors are passed over.  Within a block, the few
leading coordinates of a rotation that gathers most of the length there (from a singular value
decomposition of the longest vectors) are multiplied first; what the others can add is at most the
product of the remaining lengths.  Only vectors that may still reach a query's k-th best score are
multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.best import LOWEST, Best, exact_products
from qalake.llm.graph import groups
from qalake.session import ship_package, stored

#: Vectors searched first, from which every query gets a score that its k best must reach.
LONGEST = 1024
#: log2 of the vectors in a block.
BLOCK_BITS = 13
#: Queries that a task holds at once.
QUERIES_AT_ONCE = 1 << 14
#: Vectors multiplied at once, and queries.
STEP = 1024
#: Part of all coordinates that counts as leading.
LEADING = 0.25


def scaled_to_integers(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """`id_column` and the vector with each component x as floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias(vector_column)
    return vectors.where(F.col(vector_column).isNotNull() & finite).select(id_column, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; short ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy())
    sizes = np.diff(ends, prepend=0)
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both without the coordinates that one of them lacks, which add nothing to products."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width], b[:, :width]


class Rotated:
    """Vectors with their lengths, leading rotated coordinates and the length of all others."""

    def __init__(self, rows: np.ndarray, axes: np.ndarray):
        self.rows = rows
        real = rows.astype(np.float64)
        squares = (real * real).sum(axis=1)
        self.lengths = np.sqrt(squares)
        known, directions = _same_width(real, axes)
        self.leading = known @ directions.T
        # the small share of the length outweighs rounding
        self.rest = np.sqrt(np.maximum(squares - (self.leading**2).sum(axis=1), 0) + 1e-12 * squares)


def _search(queries: Rotated, query_ids: np.ndarray, least: np.ndarray, vectors: Rotated, ids: np.ndarray, k: int) -> Best:
    """The best of one block of vectors, which are in descending order of length."""
    best = Best(least, k)
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        if not (queries.lengths * vectors.lengths[start] * (1 + 1e-9) >= best.floors()).any():
            break
        for at in range(0, len(query_ids), STEP):
            some = slice(at, at + STEP)
            reach = queries.leading[some] @ vectors.leading[part].T + np.outer(queries.rest[some], vectors.rest[part])
            chosen = np.flatnonzero((reach * (1 + np.sign(reach) * 1e-9) + 1e-6 >= best.floors(some)[:, None]).any(axis=0)) + start
            if len(chosen):
                bound = queries.lengths[some].max() * vectors.lengths[start]
                scores = exact_products(*_same_width(queries.rows[some], vectors.rows[chosen]), bound)
                scores[query_ids[some, None] == ids[chosen]] = LOWEST
                best.offer(scores, ids[chosen], at)
    return best


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the `k` other vectors with the largest inner products.

    Both tables hold integer ids and lists of integers.  Returns `query_id`, `rank` (from 1), the
    vector's id and `score`; equal scores go to the smaller id.  A query never finds vectors with its
    own id.  Null vectors and ids take no part, short vectors end in zeros, and an id that is given
    twice is one vector: the smaller of the two.  Queries with fewer than `k` others get them all.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def described(rows: DataFrame) -> DataFrame:
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        narrow = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
        return narrow.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.sqrt(square))

    ordered = described(vectors).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    ordered = stored(ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "vectors")
    longest = ordered.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "vector").toArrow()
    first_ids, first_rows = longest.column("id").to_numpy(), _matrix(longest.column("vector"))
    axes = np.zeros((0, 0))
    if first_rows.size:
        directions = np.linalg.svd(first_rows.astype(np.float64), full_matrices=False)[2]
        axes = directions[: max(1, int(LEADING * first_rows.shape[1]))]

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = Rotated(first_rows, axes)
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("id").to_numpy()
                best = _search(Rotated(_matrix(batch.column("vector")), axes), ids, np.full(len(ids), LOWEST), first, first_ids, k)
                yield pa.RecordBatch.from_pydict({"id": ids, "vector": batch.column("vector"), "length": batch.column("length"), "least": best.floors()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for table in groups(batches, ["block", "part"]):
            ids, rows, block = table.column("id").to_numpy(), Rotated(_matrix(table.column("vector")), axes), table.column("block")[0]
            if not table.column("part")[0].as_py():
                held = block, ids, rows
            elif held and held[0] == block:
                found, others, scores = _search(rows, ids, table.column("least").to_numpy(), held[2], held[1], k).found()
                yield pa.RecordBatch.from_pydict({"query_id": ids[found], "id": others, "score": scores})

    asked = described(queries).mapInArrow(with_floors, "id long, vector array<long>, length double, least long")
    asked = stored(asked, "queries")
    blocks = ordered.groupBy("block").agg(F.max("length").alias("longest"))
    # the stated queries meet all blocks but those of vectors too short for them
    met = asked.join(blocks, F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
    # a block's vectors come first (part 0), then the queries in parts that fit into memory
    parts = asked.count() // QUERIES_AT_ONCE + 1
    met = met.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)) + 1)
    held = ordered.withColumns({"least": F.lit(None).cast("long"), "part": F.lit(0).cast("long")})
    columns = ["block", "part", "length", "id", "vector", "least"]
    dealt = held.select(columns).union(met.select(columns)).repartition("block").sortWithinPartitions("block", "part", F.desc("length"), "id")
    found = dealt.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
