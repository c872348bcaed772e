"""Tag groups: as good as joining groups greedily, and the same however rows are stored."""

import pytest

from qalake.operators.tag_groups import group_tags
from qalake.plans import batch

PAIRS = "tag string, companion string, questions long"


def quality(weight, group):
    """Share of pairs inside groups beyond what the tags' weights would give by chance."""
    total = sum(weight.values())
    own = {}
    for (a, _), w in weight.items():
        own[group[a]] = own.get(group[a], 0) + w
    return sum(w for (a, b), w in weight.items() if group[a] == group[b]) / total - sum((s / total) ** 2 for s in own.values())


def joined_greedily(weight):
    """Every tag alone at first; the two groups whose union gains most are joined until none gains."""
    total = sum(weight.values())
    links, own, group = dict(weight), {}, {a: a for a, _ in weight}
    for (a, _), w in weight.items():
        own[a] = own.get(a, 0) + w
    while True:
        gain, a, b = max((w / total - own[a] * own[b] / total**2, a, b) for (a, b), w in links.items() if a != b)
        if gain <= 1e-15:
            return group
        group = {tag: a if g == b else g for tag, g in group.items()}
        own[a] += own.pop(b)
        merged = {}
        for (x, y), w in links.items():
            key = (a if x == b else x, a if y == b else y)
            merged[key] = merged.get(key, 0) + w
        links = {k: w for k, w in merged.items() if k[0] != k[1]}
        if not links:
            return group


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_groups_are_as_good_as_greedy_ones(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = batch.tag_groups(spark, tables).collect()
    weight = {(r["tag"], r["companion"]): r["questions"] for r in batch.tag_co_usage(spark, tables).collect()}
    group = {r["tag"]: r["tag_group"] for r in found}
    assert len(found) == len(group) and set(group) == {r["tag"] for r in batch.tag_question_counts(spark, tables).collect()}
    assert all(r["weight"] == sum(w for (a, _), w in weight.items() if a == r["tag"]) for r in found)
    assert all(name == min(tag for tag in group if group[tag] == name) for name in set(group.values()))
    assert all(r["tag_group"] == r["tag"] for r in found if r["weight"] == 0)
    assert quality(weight, group) >= 0.95 * quality(weight, joined_greedily(weight))


def test_two_subjects_and_a_lone_tag(spark):
    links = [("a", "b", 5), ("b", "c", 5), ("a", "c", 5), ("x", "y", 5), ("y", "z", 5), ("x", "z", 5), ("c", "x", 1)]
    pairs = spark.createDataFrame([*links, *[(b, a, n) for a, b, n in links]], PAIRS)
    tags = spark.createDataFrame([(t,) for t in "abcxyzq"], "tag string")
    rows = [sorted(map(tuple, group_tags(tags.repartition(n), pairs.repartition(n, "companion")).collect())) for n in (1, 5)]
    assert rows[0] == rows[1]
    assert {t: g for t, g, _ in rows[0]} == dict(a="a", b="a", c="a", x="x", y="x", z="x", q="q")


def test_without_pairs_every_tag_is_its_own_group(spark):
    tags = spark.createDataFrame([("a",), ("b",)], "tag string")
    assert sorted(map(tuple, group_tags(tags, spark.createDataFrame([], PAIRS)).collect())) == [("a", "a", 0), ("b", "b", 0)]
    assert not group_tags(tags.limit(0), spark.createDataFrame([], PAIRS)).collect()
