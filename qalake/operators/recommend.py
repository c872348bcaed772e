"""Tags that a question's text deserves, learned from how words and tags occur together.

A word speaks for a tag that it accompanies more often than chance: by the share of its questions
that hold the tag, times the logarithm of how far that exceeds chance.  A question's tags are ranked
by the sum over its words.  Weights are whole numbers, so sums don't depend on their order.

A learned model is a folder with the tables `weights` (word, tag, weight) and `tags` (tag, questions).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalake.session import ship_package

#: How many times more often than by chance a word must accompany a tag to speak for it.
MIN_LIFT = 1.5
#: Questions added to each word's count, so that a word seen once or twice says little.
SMOOTHING = 2
WEIGHT_SCALE = 1_000_000
#: Questions that are ranked in one group, which gets the weights of all its words once.
GROUP_QUESTIONS = 20_000
#: Votes that are added up, and scores that are held, at a time.
STEP = 4 << 20


def text_words() -> Column:
    """The distinct words of title and content, in lower case and without punctuation."""
    text = F.lower(F.concat_ws(" ", "title", "content"))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def learn_tags(questions: DataFrame, folder: str) -> None:
    """Learn from all clean questions given and store the model in a new folder."""
    spark = questions.sparkSession
    rows = questions.select(text_words().alias("words"), F.filter(F.array_distinct("category"), lambda t: t.isNotNull()).alias("tags"))
    tags = rows.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))
    tags.write.parquet(f"{folder}/tags")
    words = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    pairs = rows.select("tags", F.explode("words").alias("word")).select("word", F.explode("tags").alias("tag"))
    counts = pairs.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("with_both")).join(words, "word")
    counts = counts.join(spark.read.schema("tag string, questions long").parquet(f"{folder}/tags"), "tag")
    lift = F.col("with_both") * F.lit(questions.count()) / (F.col("with_word") * F.col("questions"))
    weight = F.round(WEIGHT_SCALE * F.col("with_both") / (F.col("with_word") + SMOOTHING) * F.ln(lift)).cast("long")
    counts.where(lift > MIN_LIFT).select("word", "tag", weight.alias("weight")).write.parquet(f"{folder}/weights")


def _best_tags(asked: pa.Table, weights: pa.Table, common: list[str], k: int) -> pa.Table:
    """key, rank and tag of the k best tags of each key in `asked`, whose rows are (key, words)."""
    names = pc.unique(pa.concat_arrays([pa.array(common, pa.string()), *weights["tag"].chunks]))
    names = names.take(pc.sort_indices(names))
    usual = pc.index_in(pa.array(common, pa.string()), names).to_numpy()
    weights = weights.sort_by("word")
    tag, weight = pc.index_in(weights["tag"], names).to_numpy(), weights["weight"].to_numpy()
    runs = pc.run_end_encode(weights["word"].combine_chunks()) if len(weights) else None
    known = runs.values if runs else pa.array([], pa.string())
    ends = np.append(0, runs.run_ends.to_numpy() if runs else []).astype(np.int64)

    keys = asked["key"].combine_chunks().dictionary_encode("encode")
    words = asked["words"].combine_chunks()
    repeats = np.bincount(keys.indices.to_numpy(), minlength=len(keys.dictionary))
    question = keys.indices.to_numpy()[pc.list_parent_indices(words).to_numpy()]
    word = pc.fill_null(pc.index_in(pc.list_flatten(words), known), -1).to_numpy()
    order = np.flatnonzero(word >= 0)
    order = order[np.argsort(question[order], kind="stable")]
    question, word = question[order], word[order]
    votes = np.append(0, np.cumsum(ends[word + 1] - ends[word]))

    best, start = [], 0
    borders = np.searchsorted(question, np.arange(len(keys.dictionary) + 1))
    while start < len(keys.dictionary) and len(names):
        end = int(np.searchsorted(votes[borders], votes[borders[start]] + STEP, "right")) - 1
        end = min(max(end, start + 1), start + max(1, STEP // len(names)), len(keys.dictionary))
        a, b = borders[start], borders[end]
        size = np.diff(votes[a : b + 1])
        at = np.arange(votes[b] - votes[a]) + np.repeat(ends[word[a:b]] - votes[a:b] + votes[a], size)
        cell = np.repeat((question[a:b] - start).astype(np.int64) * len(names), size) + tag[at]
        # sums of whole numbers are exact in doubles up to 2^53
        score = np.bincount(cell, weight[at], (end - start) * len(names))
        voted = np.zeros(len(score), bool)
        voted[cell] = True
        score, voted = score.reshape(-1, len(names)), voted.reshape(-1, len(names))
        voted[:, usual] = True
        score[:, usual] -= np.arange(len(usual)) * repeats[start:end, None]
        score[~voted] = -np.inf
        for rank in range(1, min(k, len(names)) + 1):
            # of equal scores the first tag in order
            top = score.argmax(axis=1)
            own = np.flatnonzero(score[np.arange(end - start), top] > -np.inf)
            best.append((own + start, np.full(len(own), rank, np.int32), top[own]))
            score[np.arange(end - start), top] = -np.inf
        start = end
    key, rank, top = (np.concatenate(c) for c in zip((np.zeros(0, np.int64),) * 3, *best))
    return pa.table({"key": keys.dictionary.take(pa.array(key)), "rank": pa.array(rank, pa.int32()), "tag": names.take(pa.array(top))})


def recommend(questions: DataFrame, folder: str, k: int = 5, key: str = "line_id") -> DataFrame:
    """The k best tags of each question by a stored model: `key`, rank (from 1) and tag.

    Where the words speak for fewer than k tags, the most used ones follow.  Questions are ranked in
    large groups, to each of which the weights of its words are sent once, as the votes of all words
    for all tags are many times more than both.
    """
    spark = questions.sparkSession
    ship_package(spark)
    weights = spark.read.schema("word string, tag string, weight long").parquet(f"{folder}/weights")
    tags = spark.read.schema("tag string, questions long").parquet(f"{folder}/tags")
    common = [r["tag"] for r in tags.orderBy(F.desc("questions"), "tag").limit(k).collect()]
    groups = -(-questions.count() // GROUP_QUESTIONS) or 1
    asked = questions.select(F.pmod(F.xxhash64(key), F.lit(groups)).alias("group"), F.col(key).alias("key"), text_words().alias("words"))
    needed = asked.select("group", F.explode("words").alias("word")).distinct().join(weights, "word").select(F.col("group").alias("asking"), "word", "tag", "weight")

    def rank(asked: pa.Table, weights: pa.Table) -> pa.Table:
        return _best_tags(asked, weights, common, k)

    kind = questions.schema[key].dataType.simpleString()
    ranked = asked.groupBy("group").cogroup(needed.groupBy("asking")).applyInArrow(rank, f"key {kind}, rank int, tag string")
    return ranked.withColumnRenamed("key", key)
