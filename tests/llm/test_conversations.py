"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

import hashlib
import heapq
import itertools
import random

import pytest

from qalake.llm import conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, letters and remaining lines of the best edits; `turns` are (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, lines
        if (at, last) in seen:
            continue
        seen.add((at, last))
        made = FOLLOWS[last]
        heapq.heappush(heap, (cost + 2, letters + "I", at, made, (*lines, f"{ROLES[made]}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last, lines))
            if fault in (None, "truncated"):
                more = cost + (fault == "truncated")
                heapq.heappush(heap, (more + 2, letters + "R", at + 1, made, (*lines, f"{ROLES[made]}:{text}")))
                if role[:1] == made or role[:1] == "s" and last == "":
                    heapq.heappush(heap, (more, letters + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))


def expected(turns):
    """The report of one conversation; `turns` are (number, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        rest = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else None if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, letters, lines = cheapest([(role, text, fault) for (_, role, text), fault in zip(turns, faults)])
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (_, a, _), (_, b, _) in itertools.pairwise(turns))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, length):
    pick = random.Random(seed)
    numbers = [None, *range(length + length // 4)]
    return [(n, pick.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), pick.choice([f"Yes {n}.", f"No {n}!", f"Then {n}", " \n", "Same.", "Same"])) for n in numbers if pick.random() < 0.8]


def report(spark, talks, parts=3):
    rows = [(c, *turn) for c, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(parts)
    return {r[0]: tuple(r)[1:] for r in conversations.repair_report(frame).collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    talks = {k: turns for k in range(150) if (turns := made_up(k, k % 12))}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hi")]
    assert report(spark, talks) == {k: expected(turns) for k, turns in talks.items()}


@pytest.mark.parametrize("seed", range(3))
def test_long_conversations_lie_in_several_sections(spark, seed):
    talks = {1: made_up(seed, 5), 2: made_up(seed + 10, 900), 3: made_up(seed + 20, 7), 4: made_up(seed + 30, 300)}
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 13)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert report(spark, talks) == {k: expected(turns) for k, turns in talks.items()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_equal_turns_are_deleted_together(spark):
    turns = [(0, "user", "Why?"), *[(1, "assistant", "So.")] * 50, *[(2, "user", "")] * 3]
    assert report(spark, {7: turns})[7] == expected(turns)


def test_edits_name_roles_and_texts(spark):
    rows = [(1, 0, None, None), (1, 1, "assistant", "Sure."), (1, 2, "user", "Fine."), (1, 3, "user", "And now")]
    edits = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = [(r.edit, r.role, r.text, r.fault) for r in edits.orderBy("place", "step").collect()]
    assert found == [
        ("D", None, None, "blank"), ("I", "user", "", None), ("K", "assistant", "Sure.", None), ("K", "user", "Fine.", None),
        ("R", "assistant", "And now", "truncated"),
    ]


def test_no_conversations(spark):
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
