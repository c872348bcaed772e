"""Cleaning of raw question records.

All operators pass through extra columns (keys such as line_id or hit_id), so
the same code serves shard lines, index hits and topic messages, in batch and
as a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.text import parse_count, solved_flag, strip_html_batch, strip_html_stream
from qalake.schemas import QUESTION_FIELDS, RAW

COUNTERS = ["views", "num_answer", "votes"]


def complete() -> F.Column:
    """No question field is null (empty strings and arrays still count as present)."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in QUESTION_FIELDS])


def tagged() -> F.Column:
    """The tag list has at least one element (a null element counts)."""
    return F.coalesce(F.size("category") > 0, F.lit(False))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows in which none of the eight question fields is null."""
    return df.where(complete())


def filter_tagged(df: DataFrame) -> DataFrame:
    """Keep rows that carry at least one tag."""
    return df.where(tagged())


def clean_fields(df: DataFrame, text_rule=strip_html_batch) -> DataFrame:
    """Clean content and convert counters and solved, keeping every row and column."""
    return df.withColumns(
        {
            "content": text_rule(F.col("content")),
            **{c: parse_count(F.col(c)) for c in COUNTERS},
            "solved": solved_flag(F.col("solved")),
        }
    )


def clean_questions(df: DataFrame) -> DataFrame:
    """The batch cleaning job on raw records.

    Incomplete and untagged rows are dropped first, so the regex work only runs
    on rows that are kept; then the body is stripped of markup and the counters
    converted.  Repeated records stay: the result is a bag.
    """
    return clean_fields(df.where(complete() & tagged()), strip_html_batch)


def clean_stream_questions(df: DataFrame) -> DataFrame:
    """The streaming cleaning rules: no row is dropped, Unicode white space collapses."""
    return clean_fields(df, strip_html_stream)


def empty_raw(spark: SparkSession) -> DataFrame:
    """An empty table with the raw record schema, the neutral element of `union_all`."""
    return spark.createDataFrame([], RAW)


def union_all(frames: list[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """Bag union of raw record tables, matching columns by name."""
    if not frames:
        if spark is None:
            raise ValueError("a session is needed to build an empty table")
        return empty_raw(spark)
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_questions(clean: DataFrame) -> DataFrame:
    """Questions seen more than once across sources, keyed by title and asked time.

    One row per (title, time) held by two or more clean records: how many copies,
    and how many came from each origin.  Only counts are aggregated (partially,
    per task), so a question copied a million times costs no more than any other.
    """
    per_origin = {o: F.count(F.when(F.col("origin") == o, 1)).alias(o) for o in ("shard", "index", "topic")}
    return (
        clean.groupBy("title", "time")
        .agg(F.count(F.lit(1)).alias("copies"), *per_origin.values())
        .where(F.col("copies") > 1)
    )
