"""Tag dictionaries, counts and sketches against brute-force answers."""

import math
from collections import Counter

from qalake.operators import tags
from qalake.plans import batch

ROWS = [
    (1, ["disk", "Disk", "disk"], 10),
    (2, [None], 20),
    (3, ["linux", "disk"], None),
    (4, ["linux"], 5),
    (5, ["linux"], 5),
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, "line_id bigint, category array<string>, views bigint")


def test_distinct_tags_and_counts(spark):
    df = frame(spark)
    assert sorted(tags.distinct_tags(df).collect(), key=repr) == sorted(
        [(t,) for t in {"disk", "Disk", "linux", None}], key=repr
    )
    assert tags.count_rows(tags.distinct_tags(df)).collect()[0]["n"] == 4
    got = {r["tag"]: (r["questions"], r["first"]) for r in tags.tag_question_counts(df).collect()}
    assert got == {"disk": (2, 1), "Disk": (1, 0), "linux": (3, 3)}


def test_explode_keeps_positions_and_null_elements(spark):
    out = sorted(tuple(r) for r in tags.explode_tags(frame(spark), ["line_id"]).collect() if r["line_id"] <= 2)
    assert out == [(1, 0, "disk"), (1, 1, "Disk"), (1, 2, "disk"), (2, 0, None)]


def test_sketches_on_stored_questions(spark, sf001):
    clean = batch.clean_shards(spark, sf001)
    rows = clean.select("category", "views").collect()
    exact_tags = {t for r in rows for t in r["category"] if t is not None}
    est = tags.approx_distinct_tags(clean).collect()[0]["est"]
    assert abs(est - len(exact_tags)) <= 0.05 * len(exact_tags)

    counts = Counter(t for r in rows for t in set(r["category"]) if t is not None)
    n = len(rows)
    top = tags.top_tags(clean, 20).collect()
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(top) == 20
    for r in top:
        assert abs(r["est"] - counts[r["tag"]]) <= 0.005 * n
        assert counts[r["tag"]] >= kth - 0.01 * n

    views = sorted(r["views"] for r in rows if r["views"] is not None)
    q = tags.view_quantiles(clean).collect()[0]
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        target = math.ceil(p * len(views))
        ranks = [i + 1 for i, v in enumerate(views) if v == q[name]]
        assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * len(views)
