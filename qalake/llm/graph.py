"""Connected components of large graphs, and groups of rows inside sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalake.session import stored

#: Parts into which the rows of each key are dealt, so that no task meets all rows of a frequent one.
SLICES = 1000


def add_least(rows: DataFrame, key: str, value: Column, spread: Column) -> DataFrame:
    """`rows` with `least`, the least `value` among those of the same `key`, and their number `group_size`.

    `spread` deals a key's rows over the slices and must not change when it is computed again.  Rows
    with a null key are left out.
    """
    sliced = rows.withColumn("__slice", F.pmod(F.xxhash64(spread), F.lit(SLICES)))
    parts = sliced.groupBy(key, "__slice").agg(F.min(value).alias("least"), F.count("*").alias("group_size"))
    whole = Window.partitionBy(key)  # at most one row per slice
    totals = parts.select(key, "__slice", F.min("least").over(whole).alias("least"), F.sum("group_size").over(whole).alias("group_size"))
    return sliced.join(totals, [key, "__slice"]).drop("__slice")


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected with, for the nodes of edges (`a`, `b`).

    Every round ties each node's neighbours to the smallest of them, first the larger ones and then
    the smaller, until nothing changes; the number of rounds grows with the logarithm of the graph.
    Roots themselves are left out, as are edges from a node to itself.
    """
    star = lambda rows, least: add_least(rows, "a", F.col("b"), F.col("b")).withColumn("least", least)
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = star(both, F.least("a", "least")).where("b > a").selectExpr("b as a", "least as b").distinct()
        small = star(large, F.col("least"))
        edges = stored(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by non-null integer keys."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        borders = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *borders.tolist()], [*borders.tolist(), batch.num_rows]):
            if waiting and tuple(values[:, a]) != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = tuple(values[:, a])
    if waiting:
        yield pa.Table.from_batches(waiting)
