"""Keeping the search index and the topic in line with the questions that were crawled.

A question is told by its title and asked time, compared exactly; records carry no id of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.schemas import QUESTION_FIELDS

QUESTION = ["title", "time"]


def index_changes(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """What brings the index in line: `action`, `origin_id`, `title`, `time`.

    'add' names a question without a hit by its smallest `line_id`; 'remove' names a surplus hit as
    index_name/hit_id.  A question's hit in the last index stays, the first id of several there.
    Hits (`index_name`, `hit_id`, `title`, `time`) without title or time match nothing and stay.
    Each side is reduced to a row per question before they meet.
    """
    known = hits.where("title is not null and time is not null").select("index_name", "hit_id", *QUESTION).distinct()
    of_index = known.groupBy(*QUESTION, "index_name").agg(F.min("hit_id").alias("hit_id"))
    best = of_index.groupBy(*QUESTION).agg(F.max(F.struct("index_name", "hit_id")).alias("best"))
    surplus = known.join(best, QUESTION).where(F.struct("index_name", "hit_id") != F.col("best"))
    removed = surplus.select(F.lit("remove").alias("action"), F.concat("index_name", F.lit("/"), "hit_id").alias("origin_id"), *QUESTION)
    wanted = questions.where("title is not null and time is not null").groupBy(*QUESTION).agg(F.min("line_id").alias("line_id"))
    added = wanted.join(best, QUESTION, "left_anti").select(F.lit("add").alias("action"), F.col("line_id").cast("string").alias("origin_id"), *QUESTION)
    return added.union(removed)


def changed_index(hits: DataFrame, questions: DataFrame, changes: DataFrame, index_name: str) -> DataFrame:
    """The hits after the changes; new documents go to `index_name` under a digest of title and time."""
    removed = changes.where("action = 'remove'").select("origin_id")
    kept = hits.join(removed, F.concat("index_name", F.lit("/"), "hit_id") == F.col("origin_id"), "left_anti")
    added = changes.where("action = 'add'").select(F.col("origin_id").cast("long").alias("line_id"))
    kinds = hits.schema["source"].dataType
    source = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in kinds])
    hit_id = F.sha2(F.to_json(F.struct(*QUESTION)), 256).alias("hit_id")
    new = questions.join(added, "line_id").select(F.lit(index_name).alias("index_name"), hit_id, source.alias("source"))
    return kept.select("index_name", "hit_id", "source").union(new)


def lost_questions(questions: DataFrame, arrived: DataFrame) -> DataFrame:
    """Questions of which no arrived record has the same title and time; null equals null."""
    there = arrived.select(*[F.col(c).alias(f"there_{c}") for c in QUESTION]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"there_{c}")) for c in QUESTION]
    return questions.join(there, same[0] & same[1], "left_anti").select("url", *QUESTION_FIELDS)
