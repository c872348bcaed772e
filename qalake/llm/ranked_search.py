"""Exact ranked search of many queries at once with two trees.

Every query and every document is a vector over terms; a document's score for a query is their inner
product.  Queries and documents each lie in a tree whose nodes hold, for every term, the largest value
below them.  No pair of a query and a document under two nodes scores more than the product of the
nodes' maxima, so where that stays below the weakest k-th best score of the node's queries, the whole
batch of pairs is passed over.

Scores are whole numbers.  A term that `df` of `N` documents hold weighs floor(1000 ln((2N+2)/(2df+1)));
`tf` occurrences in a document of `n` terms count (10^9 tf) div (1000 tf + 8m), where m is
25 + (75 n N) div L and L is the number of terms of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.llm.best import Best, exact_products
from qalake.llm.words import slices, text_bytes
from qalake.session import ship_package, stored

#: Bytes of query text searched for together; more queries take several passes over the documents.
QUERY_BYTES = 1 << 17
#: Numbers in the matrix of one block of documents.
BLOCK_NUMBERS = 1 << 22
#: About so many documents, or one in 10,000, are scored first: those with most of the wanted terms.  They
#: give each query a score that its k best must reach.
FIRST_DOCUMENTS = 4096
DOCUMENT_LEAF, QUERY_LEAF = 32, 8

#: Letters, digits and everything beyond ASCII make up terms; only A-Z are lower-cased.
IS_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def runs(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts cut wherever terms begin or end: all pieces, which of them are terms, and the text of each."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = IS_TERM[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = inside[1:] != inside[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]) if len(data) else pa.array([], pa.large_binary())
    return pieces, inside[starts[:-1]], np.searchsorted(offsets, starts[:-1], "right") - 1


def term_counts(column: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text; and text, term and count of each term of the vocabulary in it."""
    pieces, is_term, text = runs(column)
    totals = np.bincount(text[is_term], minlength=len(column))
    known = pc.index_in(pieces, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    hit = is_term & (known >= 0)
    keys, counts = np.unique(text[hit] * max(1, len(vocabulary)) + known[hit], return_counts=True)
    return totals, *np.divmod(keys, max(1, len(vocabulary))), counts


class Tree:
    """Rows of a matrix in a binary tree; each node has its rows' maxima.

    A node's rows are split by the term that nearest half of them hold, so that alike rows share nodes.
    `order` lists the rows so that each node's lie together, from `start` to `end`.
    """

    def __init__(self, matrix: np.ndarray, leaf: int):
        self.order = np.arange(len(matrix))
        held = matrix > 0
        self.nodes: list[tuple[int, int, int, int]] = []  # start, end and both children, or -1
        self.maxima: list[np.ndarray] = []

        def grow(start: int, end: int) -> int:
            rows = self.order[start:end]
            node = len(self.nodes)
            self.nodes.append((start, end, -1, -1))
            self.maxima.append(None)
            if end - start <= leaf:
                self.maxima[node] = matrix[rows].max(axis=0)
                return node
            holders = np.count_nonzero(held[rows], axis=0)
            term = int(np.abs(2 * holders - len(rows)).argmin())
            first = held[rows, term]
            size = int(first.sum())
            if min(size, len(rows) - size) * 8 < len(rows):  # no term parts them well
                size = len(rows) // 2
            else:
                self.order[start:end] = np.concatenate([rows[first], rows[~first]])
            left, right = grow(start, start + size), grow(start + size, end)
            self.nodes[node] = (start, end, left, right)
            self.maxima[node] = np.maximum(self.maxima[left], self.maxima[right])
            return node

        grow(0, len(matrix))
        self.bounds = np.stack(self.maxima)
        del self.maxima


class Queries:
    """The queries' tree with the parts of their matrix that its leaves need."""

    def __init__(self, matrix: np.ndarray):
        self.tree = Tree(matrix, QUERY_LEAF)
        self.matrix = matrix[self.tree.order]
        self.leaves = {}
        for node, (start, end, left, _) in enumerate(self.tree.nodes):
            if left < 0:
                terms = np.flatnonzero(self.tree.bounds[node])
                self.leaves[node] = terms, self.matrix[start:end, terms]


def search(queries: Queries, documents: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Offer each query the documents of one block that may be among its best; `best` is in tree order."""
    tree = Tree(documents, DOCUMENT_LEAF)
    documents, ids = documents[tree.order], ids[tree.order]
    bounds = tree.bounds @ queries.tree.bounds.T
    waiting = [(0, 0)]
    while waiting:
        d, q = waiting.pop()
        start, end, left, right = tree.nodes[d]
        first, last, low, high = queries.tree.nodes[q]
        if bounds[d, q] * (1 + 1e-12) < best.floors(slice(first, last)).min():
            continue
        if left < 0 and low < 0:
            terms, weights = queries.leaves[q]
            best.offer(exact_products(weights, documents[start:end, terms], bounds[d, q] * (1 + 1e-12)), ids[start:end], first)
        elif low < 0 or left >= 0 and end - start > DOCUMENT_LEAF * (last - first) // QUERY_LEAF:
            waiting += sorted([(left, q), (right, q)], key=lambda pair: bounds[pair])  # the most promising is next
        else:
            waiting += sorted([(d, low), (d, high)], key=lambda pair: bounds[pair])


def _values(batch: pa.RecordBatch, terms: int, documents: int, total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Matrices of what each term counts in each document, a block at a time, with the documents' ids."""
    sizes, distinct = np.unique(batch.column("n").to_numpy(), return_inverse=True)
    lengths = np.array([25 + 75 * int(n) * documents // total for n in sizes], np.int64)[distinct]
    step = max(DOCUMENT_LEAF, BLOCK_NUMBERS // terms)
    for at in range(0, batch.num_rows, step):
        part = batch.slice(at, step)
        rows = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
        tf = part.column("counts").flatten().to_numpy().astype(np.int64)
        matrix = np.zeros((part.num_rows, terms))
        matrix[rows, part.column("terms").flatten().to_numpy()] = 10**9 * tf // (1000 * tf + 8 * lengths[at : at + step][rows])
        yield matrix, part.column("id").to_numpy()


def _ranked(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """`item` (its place in the table), `id` and `score` of documents that may be among the best `k`."""
    pieces, is_term, _ = runs(items.column("text"))
    vocabulary = pieces.filter(pa.array(is_term)).unique()
    terms = max(1, len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            totals, text, term, counts = term_counts(batch.column("text"), vocabulary)
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (term, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals), *lists], ["id", "n", "terms", "counts"])

    vectors = stored(docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>").where("n > 0"), "term_counts")
    documents, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(terms)
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[found.column("term").to_numpy()] = found.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders])
    _, text, term, counts = term_counts(items.column("text"), vocabulary)
    matrix = np.zeros((items.num_rows, terms))
    matrix[text, term] = counts * weights[term]
    queries = Queries(matrix)
    order = queries.tree.order

    def best_of(batches: Iterator[pa.RecordBatch], least: np.ndarray) -> Iterator[pa.RecordBatch]:
        best = Best(least, k)
        for batch in batches:
            for values, ids in _values(batch, terms, documents, total):
                search(queries, values, ids, best)
        rows, ids, scores = best.found()
        yield pa.RecordBatch.from_pydict({"item": order[rows], "id": ids, "score": scores})

    schema = "item long, id long, score long"
    least = np.ones(items.num_rows)
    if documents > FIRST_DOCUMENTS:
        held = F.size("terms")
        few = vectors.agg(F.percentile_approx(held, 1 - FIRST_DOCUMENTS / documents)).first()[0]
        known = vectors.where(held > few).mapInArrow(lambda b: best_of(b, np.ones(items.num_rows)), schema)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        for row in known.withColumn("rank", rank).where(F.col("rank") == k).collect():
            least[row["item"]] = row["score"]
    return vectors.mapInArrow(lambda b: best_of(b, least[order]), schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each item the `k` documents that score highest for its text, if above 0.

    Returns `item_column`, `rank` (from 1), the document's id and `score`; equal scores go to the
    smaller id.  Document ids are integers.  Null and empty texts have no terms and find nothing and
    are not found; terms that an item repeats count each time.  Equal rows of items are one item.

    Items are searched for in groups of bounded size, each held by every task; documents are read
    once for each group.
    """
    ship_package(docs.sparkSession)
    items = stored(items.select(F.col(item_column).alias("item_id"), F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("text")).distinct(), "items")
    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // QUERY_BYTES + 1
    ranked = None
    for group in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == group).toArrow()
        if not some.num_rows:
            continue
        names = docs.sparkSession.createDataFrame(some.select(["item_id"]).append_column("item", pa.array(range(some.num_rows), pa.int64())))
        found = _ranked(narrow, some, k).join(F.broadcast(names), "item")
        ranked = found if ranked is None else ranked.union(found)
    if ranked is None:
        ranked = items.select("item_id", F.lit(0).cast("long").alias("item"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "id"))
    ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_column), "rank", F.col("id").alias(id_column), "score")
