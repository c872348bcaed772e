"""Ranked search and inner products, against searches that try every pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from qalake.llm import inner_products, jobs, ranked_search
from qalake.llm.best import HIGHEST, LOWEST, Best, exact_products

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def every_rank(documents, items, k):
    held = {i: c for i, text in documents if (c := terms(text))}
    total, df = sum(sum(c.values()) for c in held.values()), Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 25 + 75 * sum(c.values()) * len(held) // total
            score = sum(q * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def test_ranks_equal_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_DOCUMENTS", 30)
    documents = [(k, " ".join(f"w{(k * j) % (7 + k % 5)}" for j in range(k % 40))) for k in range(300)]
    # copies tie; the other rows are empty, blank, without a term, in capitals and beyond ASCII
    documents += [(k, "w1 w2 w3 Größe") for k in range(1000, 1040)]
    documents += [(2000, None), (2001, ""), (2002, " \n"), (2003, "!?"), (2004, "W1-W2_W3"), (2005, "GRÖßE größe")]
    items = [(1, "w1 w2 w2"), (2, "Größe, w3"), (3, None), (4, "absent"), (5, "w1"), (6, "")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    found = ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == every_rank(documents, items, 7)


def test_ranks_of_many_queries_in_several_passes(spark, monkeypatch):
    documents = [(k, f"a{k % 17} b{k % 5} c{k % 3} d") for k in range(200)]
    items = [(k, f"a{k} b{k} c{k}") for k in range(20)]
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 50)
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    found = ranked_search.rank_documents(frame(documents, "doc_id"), frame(items, "item_id"), k=3)
    assert sorted(map(tuple, found.collect())) == every_rank(documents, items, 3)


def test_ranks_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_stored_documents_rank_as_in_a_search_of_all_pairs(spark, sf0001):
    table = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    found = jobs.search_documents(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == every_rank(table("documents"), table("benchmark"), 10)


def every_product(vectors, queries, k):
    rows = []
    for q, a in queries:
        scores = sorted((-max(LOWEST, min(HIGHEST, sum(x * y for x, y in zip(a, b)))), i) for i, b in vectors if i != q)
        rows += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(rows)


@pytest.mark.parametrize("spread", [1, 1000, 2**28, 2**40])
def test_products_equal_a_search_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(inner_products, "LONGEST", 20)
    random = np.random.default_rng(spread)
    lengths = random.integers(1, spread + 1, 400)
    vectors = [(k, (random.integers(-9, 10, 12) * int(n)).tolist()) for k, n in enumerate(lengths)]
    # many copies of one vector tie; one is short, one all zeros, one empty
    vectors += [(k, [3] * 12) for k in range(500, 560)] + [(600, [5, -5]), (601, [0] * 12), (602, [])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<long>").repartition(3)
    found = inner_products.top_products(frame, frame.where("vec_id % 50 = 0"), k=6)
    assert sorted(map(tuple, found.collect())) == every_product(vectors, [v for v in vectors if v[0] % 50 == 0], 6)


def test_products_of_few_vectors(spark):
    frame = spark.createDataFrame([(1, [1]), (2, [2]), (None, [3]), (3, None)], "vec_id long, embedding array<long>")
    assert sorted(map(tuple, inner_products.top_products(frame, frame).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert inner_products.top_products(frame.limit(0), frame).count() == 0


def test_only_finite_vectors_are_scaled(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [])]
    scaled = inner_products.scaled_to_integers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1024)
    assert sorted(map(tuple, scaled.collect())) == [(1, [512, -1]), (6, [])]


def test_stored_embeddings_equal_a_search_of_all_pairs(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    vectors = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in rows]
    found = jobs.search_embeddings(spark, sf0001)
    assert sorted(map(tuple, found.collect())) == every_product(vectors, [v for v in vectors if v[0] % 100 == 0], 10)


def test_best_keeps_smaller_ids_of_equal_scores():
    best = Best(np.array([5, LOWEST]), 2)
    best.offer(np.array([[4, 7, 7, 7], [1, 1, 1, 0]]), np.array([8, 3, 2, 9]))
    best.offer(np.array([[7, 5], [1, 2]]), np.array([1, 4]))
    assert sorted(zip(*map(np.ndarray.tolist, best.found()))) == [(0, 1, 7), (0, 2, 7), (1, 1, 1), (1, 4, 2)]


def test_products_beyond_floating_point_are_exact():
    a, b = np.array([[2**31, 1]]), np.array([[2**30, 1]])
    assert exact_products(a, b, 2.0**61).item() == 2**61 + 1
