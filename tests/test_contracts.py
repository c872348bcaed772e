"""Guarantees of single jobs: reproducible training, whole timestamps, merges, one object per line."""

import os

import pytest
from pyspark.sql import functions as F

from qalake.functions.text import parse_count
from qalake.plans import batch, crawl
from qalake.schemas import QUESTION_FIELDS
from qalake.streaming import jobs


def test_quarantine_returns_stored_values(spark, sf001):
    source = {(r["partition"], r["offset"]): r for r in spark.read.parquet(f"{sf001}/topic_messages.parquet").collect()}
    found = jobs.stream_quarantine_malformed(spark, sf001).collect()
    assert found
    for r in found:
        message = source[r["partition"], r["offset"]]
        assert r["timestamp"] == message["timestamp"]
        assert r["raw"] == (None if message["value"] is None else bytes(message["value"]).decode("utf-8", "replace"))


@pytest.mark.parametrize("fold_every", [2, 20])
def test_question_versions_merge_into_the_stored_table(spark, sf0001, scratch, monkeypatch, fold_every):
    monkeypatch.setattr(crawl, "FOLD_EVERY", fold_every)
    pages = spark.read.parquet(f"{sf0001}/question_pages.parquet")
    for half in (0, 1):
        pages.where(F.col("page_id") % 2 == half).write.parquet(f"{scratch}/{half}/question_pages.parquet")
    whole = sorted(crawl.latest_question_pages(spark, sf0001).select("url", "page_id").collect())
    for order in ((0, 1), (1, 0, 1)):
        target = os.path.join(scratch, f"target{len(order)}")
        os.makedirs(f"{target}/v000000000-interrupted")  # a merge that never finished
        for half in order:
            merged = crawl.latest_question_pages(spark, f"{scratch}/{half}", target)
        assert sorted(merged.select("url", "page_id").collect()) == whole
    last = max(path for path in os.listdir(target) if path.startswith("v000000002"))
    assert last.endswith("-whole") == (fold_every == 2)
    if fold_every == 20:
        assert spark.read.parquet(f"{target}/{last}").count() == 0  # the repeated half changed nothing


def test_counters_end_where_the_text_ends(spark):
    cases = {"12": 12, "12\n": 0, "1.2k": 1200, "1.2k\n": 0, "9223372036.854775808b": None, "9223372036854775808": None}
    found = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_count("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in found} == cases


def test_all_sources_may_be_empty(spark, sf0001, scratch):
    for table in ("shard_lines", "index_hits", "topic_messages"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert batch.clean_all_sources(spark, scratch).columns == ["origin", "origin_id", *QUESTION_FIELDS]
    assert batch.clean_all_sources(spark, scratch).count() == 0
