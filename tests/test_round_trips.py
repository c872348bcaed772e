"""Exact round trips: records → messages → records, index → JSON lines → records, pages → shards."""

import glob
import json
import os

from pyspark.sql import functions as F

from qalake.plans import batch, crawl
from qalake.sources.index import hit_records
from qalake.sources.tables import read_table
from qalake.sources.topic import decode_messages


def rows(df, cols):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()), key=repr)


FIELDS = ["title", "content", "time", "category", "views", "num_answer", "votes", "solved"]


def test_messages_decode_to_their_records(spark, data_root):
    tables = os.path.join(data_root, "odd")
    encoded = batch.encode_question_messages(spark, tables)
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    sample = json.loads(encoded.where(F.col("value").isNotNull()).first()["value"].decode("utf-8"))
    assert list(sample) == ["views", "num_answer", "votes", "solved", "title", "content", "time", "category"]
    decoded = decode_messages(encoded, keep=("index_name", "hit_id"))
    source = hit_records(read_table(spark, tables, "index_hits"))
    assert rows(decoded, ["index_name", "hit_id", *FIELDS]) == rows(source, ["index_name", "hit_id", *FIELDS])


def test_index_export_reads_back_equal(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    out = f"{scratch}/export"
    back = batch.export_search_index(spark, tables, out_dir=out)
    source = hit_records(read_table(spark, tables, "index_hits"))
    assert rows(back, ["index_name", "hit_id", *FIELDS]) == rows(source, ["index_name", "hit_id", *FIELDS])
    for path in glob.glob(f"{out}/*.json"):
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                obj = json.loads(line)
                assert set(obj) == {"_index", "_id", "_source"}
                assert obj["_source"] is None or set(obj["_source"]) == set(FIELDS)


def test_shards_append_and_partition_by_site_and_range(spark, sf0001, scratch):
    root = f"{scratch}/shards"
    first = crawl.crawl_pages_to_shards(spark, sf0001, root=root)
    n = first.count()
    assert n > 0
    parts = {os.path.relpath(p, root).split(os.sep)[0] for p in glob.glob(f"{root}/site=*/page_range=*")}
    assert parts and all(p.startswith("site=") for p in parts)
    again = crawl.crawl_pages_to_shards(spark, sf0001, root=root)
    assert again.count() == 2 * n
    expected = crawl.pages_to_questions(spark, sf0001)
    assert rows(first.dropDuplicates(["url"]), ["url", *FIELDS]) == rows(expected, ["url", *FIELDS])
