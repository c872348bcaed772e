"""Recommended tags and similar questions against brute-force versions; all questions are made up."""

import math
import os
import random
from collections import Counter

import pytest

from qalake.operators import recommend

QUESTION = "line_id long, title string, content string, category array<string>"


def test_tags_follow_the_words_that_go_with_them(spark, scratch):
    rng = random.Random(4)
    topics = {"disk": ["sector", "mount"], "mail": ["inbox", "sender"], "font": ["glyph", "kerning"]}
    rows = []
    for k in range(300):
        tag = rng.choice(list(topics))
        rows.append((k, f"How about {rng.choice(topics[tag])}?", "please help " + rng.choice(topics[tag]), [tag, None, "help", tag]))
    questions = spark.createDataFrame(rows, QUESTION)
    folder = os.path.join(scratch, "model")
    recommend.learn_tags(questions.where("line_id < 200").repartition(5), folder)
    asked = questions.where("line_id >= 200").union(spark.createDataFrame([(900, "", "", [])], QUESTION))
    best = {(r.line_id, r["rank"]): r.tag for r in recommend.recommend(asked, folder).collect()}
    assert all(best[k, 1] == tags[0] for k, _, _, tags in rows[200:])
    # four tags are known, and every question gets all of them
    assert len(best) == 4 * 101 and {best[900, k] for k in range(1, 5)} == {"disk", "mail", "font", "help"} and best[900, 1] == "help"


def test_votes_are_added_up_beside_the_questions(spark, scratch, monkeypatch):
    """Not sent as rows of their own; groups and steps of any size give the sums of a plain count."""
    monkeypatch.setattr(recommend, "GROUP_QUESTIONS", 15)
    monkeypatch.setattr(recommend, "STEP", 50)
    rng = random.Random(8)
    text = lambda: " ".join(f"w{int(40 * rng.random() ** 2)}" for _ in range(rng.randint(0, 9)))
    rows = [(k, text(), text(), rng.sample([f"t{n}" for n in range(9)], 2)) for k in range(150)]
    folder = os.path.join(scratch, "model")
    recommend.learn_tags(spark.createDataFrame(rows, QUESTION), folder)
    asked = [(k % 60 or None, text(), text(), []) for k in range(80)]
    found = recommend.recommend(spark.createDataFrame(asked, QUESTION), folder, k=4)
    assert "sum(" not in found._jdf.queryExecution().optimizedPlan().toString()

    weights, scores = spark.read.parquet(f"{folder}/weights").collect(), {}
    common = [t for t, _ in sorted(spark.read.parquet(f"{folder}/tags").collect(), key=lambda r: (-r.questions, r.tag))[:4]]
    for key, title, content, _ in asked:
        own = scores.setdefault(key, Counter())
        own.update({t: -at for at, t in enumerate(common)})
        for w in weights:
            if w.word in {*title.split(), *content.split()}:
                own[w.tag] += w.weight
    best = {(key, n, t) for key, own in scores.items() for n, t in enumerate(sorted(own, key=lambda t: (-own[t], t))[:4], 1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(best) and set(rows) == best


def test_without_training_rows_nothing_is_recommended(spark, scratch):
    folder = os.path.join(scratch, "model")
    recommend.learn_tags(spark.createDataFrame([], QUESTION), folder)
    assert recommend.recommend(spark.createDataFrame([(1, "a", "b", ["c"])], QUESTION), folder).count() == 0
