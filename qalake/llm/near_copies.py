"""Near copies of documents: b-bit MinHash for candidates, full shingle sets for the decision.

A document is the set of its word shingles.  160 minima of hashed shingles form 32 bands of five;
documents that share a band are candidates.  Of each minimum only the low four bits are kept, packed
into 80 bytes, and equal bits, corrected for those equal by chance, estimate the similarity.  That
leaves small cells of documents that may be linked; there every link is confirmed on the full sets.

No step lists all pairs of a group.  Documents with equal sets count once, a group passes on only
the edges that hold it together, and groups over a bounded size are dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.graph import components, groups
from qalake.llm.words import hash_words, join_hashes, scramble, slices
from qalake.session import ship_package, stored

BANDS, ROWS = 32, 5
#: An estimate may fall short of the similarity by five standard deviations.
MARGIN = 0.17
BLOCK_MEMBERS = 2_000
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * 2 + 1).astype(np.uint32)[:, None]
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]
_NIBBLES = np.uint64(0x1111111111111111)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, hashed and sorted; a shorter text is one shingle, an empty one none."""
    hashes, sizes = hash_words(column)
    joined = join_hashes(hashes, words)
    start = 0
    for size in sizes.tolist():
        yield np.unique(joined[start : start + size - words + 1] if size >= words else join_hashes(hashes[start : start + size], size) if size else joined[:0])
        start += size


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' values under each of the hash functions."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 8192):
        np.minimum(least, (short[at : at + 8192] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def sketch(least: np.ndarray) -> bytes:
    """The low four bits of each minimum; they are scrambled first, as small values have plain low bits."""
    low = (scramble(least.astype(np.uint64)) & np.uint64(15)).astype(np.uint8)
    return (low[::2] | (low[1::2] << 4)).tobytes()


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarities of a sketch with others, less what equals by chance."""
    other = one ^ many
    other |= other >> np.uint64(2)
    other |= other >> np.uint64(1)
    differing = np.bitwise_count(other & _NIBBLES).sum(axis=1)
    return 1 - differing / (BANDS * ROWS) * 16 / 15


def forest(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Edges from a first member to all that can be reached from it, over `near(member, others)`."""
    roots, members = [], []
    left = np.arange(count)
    while len(left):
        root, left = int(left[0]), left[1:]
        waiting = [root]
        while waiting and len(left):
            hit = near(waiting.pop(), left)
            found = left[hit].tolist()
            roots += [root] * len(found)
            members += found
            waiting += found
            left = left[~hit]
    return roots, members


def _edges(batches: Iterator[pa.RecordBatch], threshold: float, exact: bool) -> Iterator[pa.RecordBatch]:
    """Edges that hold each group together: by estimates, or confirmed on full sets."""
    for table in groups(batches, ["key", "one", "two"]):
        nodes, sizes = table.column("node").to_numpy(), table.column("size").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(nodes), -1)
        likely = lambda k, others: (np.minimum(sizes[others], sizes[k]) >= threshold * np.maximum(sizes[others], sizes[k]) - 1e-9) & (estimate(sketches[k], sketches[others]) >= threshold - MARGIN)
        near = likely
        if exact:
            elements, places = np.unique(np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint64), return_inverse=True)
            ends = np.cumsum(sizes)
            own = np.zeros(len(elements), np.int32)

            def near(k, others):
                hit = likely(k, others)
                if (chosen := others[hit]).size:
                    own[places[ends[k] - sizes[k] : ends[k]]] = 1
                    lengths = sizes[chosen]
                    first = np.cumsum(lengths) - lengths
                    at = np.repeat(ends[chosen] - lengths - first, lengths) + np.arange(lengths.sum())
                    shared = np.add.reduceat(own[places[at]], first)
                    own[places[ends[k] - sizes[k] : ends[k]]] = 0
                    hit[hit] = 100 * shared >= round(100 * threshold) * (sizes[k] + lengths - shared)
                return hit

        roots, members = forest(len(nodes), near)
        if roots:
            yield pa.RecordBatch.from_pydict({"a": nodes[roots], "b": nodes[members]})


def _dealt(members: DataFrame, blocks) -> DataFrame:
    """Rows of `key` and `node` with the pairs of blocks, `one` and `two`, in which their node meets all others."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = members.withColumn("blocks", blocks.cast("long")).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("blocks", "block", "other")


def _linked(rows: DataFrame, threshold: float, exact: bool) -> DataFrame:
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "key", "one", "two").sortWithinPartitions("key", "one", "two")
    return rows.mapInArrow(lambda batches: _edges(batches, threshold, exact), "a long, b long")


def find_near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that chains of links connect: shingle sets whose Jaccard similarity reaches `threshold`.

    Returns a row per input row: `id_column`, `n_shingles` (the size of its set of shingles of
    `words` words), `component_id` (the smallest id of its group) and `kept` (whether it has that
    id).  Texts with fewer words are one shingle; null, empty and blank texts have none and are
    linked with nothing.  A pair at the very threshold is missed with a chance of 3 in a million.  Rows
    that repeat an id share its fate.  Other columns are not carried, so they may have any names.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch], sets: bool) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = {name: [] for name in ("size", "sum", "mix", "sketch", "shingles" if sets else "bands")}
            for shingles in shingle_sets(batch.column("text"), words):
                least = minima(shingles)
                rows["size"].append(len(shingles))
                rows["sum"].append(int(shingles.sum().view(np.int64)))
                rows["mix"].append(int(scramble(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum().view(np.int64)))
                rows["sketch"].append(sketch(least))
                rows["shingles" if sets else "bands"].append(shingles.tobytes() if sets else band_keys(least))
            rows["size"] = pa.array(rows["size"], pa.int64())
            if not sets:
                rows["bands"] = pa.array(rows["bands"], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(rows if sets else {"id": batch.column("id"), **rows})

    same = ["size", "sum", "mix"]  # equal for equal sets only
    described = texts.mapInArrow(lambda b: describe(b, False), f"id {kind}, size long, sum long, mix long, sketch binary, bands array<long>")
    described = stored(described.withColumn("row", F.monotonically_increasing_id()), "sketches")
    filled = described.where("size > 0")
    classes = stored(filled.groupBy(*same).agg(F.min("row").alias("node"), F.min("id").alias("least_id")), "classes")
    nodes = filled.join(classes.select("node"), F.col("row") == F.col("node")).drop("row")

    members = nodes.select("node", F.explode("bands").alias("key"))
    shared = members.groupBy("key").count().where("count > 1")
    buckets = _dealt(members.join(shared, "key"), F.ceil(F.col("count") / BLOCK_MEMBERS)).drop("count")
    candidates = components(_linked(buckets.join(nodes.select("node", "size", "sketch"), "node"), threshold, False))

    cells = candidates.union(candidates.select("root", "root").distinct()).toDF("node", "key").join(nodes.select("node", "id", *same), "node")
    weights = cells.groupBy("key").agg(F.sum("size").alias("weight"))
    cells = stored(_dealt(cells.join(weights, "key"), F.ceil(F.col("weight") / BLOCK_SHINGLES)).drop("weight"), "cells")
    wanted = cells.select(F.col("id").alias("wanted")).distinct()
    again = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    full = again.mapInArrow(lambda b: describe(b, True), "size long, sum long, mix long, sketch binary, shingles binary").dropDuplicates(same)
    links = components(_linked(cells.drop("id").join(full, same), threshold, True))

    rooted = classes.join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(smallest, "root").select(*same, "component_id")
    return described.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, with all columns; documents without words stay."""
    gone = find_near_copies(docs, words, threshold, id_column, text_column).where("not kept").select(F.col(id_column).alias("__gone")).distinct()
    return docs.join(gone, docs[id_column].eqNullSafe(gone["__gone"]), "left_anti")
