"""Streams on a replayed topic: equal to batch, exactly once across restarts, odd messages kept."""

import datetime as dt
import os
import json


from qalake.operators.clean import clean_stream_questions
from qalake.schemas import TOPIC
from qalake.sources.topic import decode_messages
from qalake.streaming import jobs

# Made-up records for the tests, shaped like the crawler's messages.
RECORD = {"views": "1.2k", "num_answer": "3", "votes": "-2", "solved": True, "title": "Disk full",
          "content": "<p>No space</p>", "time": "2023-12-01T10:20:30", "category": ["disk", "linux"]}


def message_rows():
    t = dt.datetime(2025, 1, 1)
    values = []
    for i in range(40):
        rec = dict(RECORD, title=f"q{i}", category=[f"t{i % 5}", "Disk" if i % 2 else "disk"])
        values.append(json.dumps(rec).encode())
    values[3] = values[2]  # a resend of the previous message
    values[10] = None
    values[11] = b"not json"
    values[12] = b'{"heartbeat": 1}'
    values[13] = b"\xff\xfe broken bytes"
    values[14] = b'{"title": "cut'
    values[15] = None
    rows = []
    for i, v in enumerate(values):
        # timestamps out of offset order; the resend at offset 3 is stamped earlier than offset 2
        ts = t + dt.timedelta(seconds=(i * 7) % 13) if i != 3 else t - dt.timedelta(seconds=5)
        rows.append((None, v, "question_feed", i % 2, i // 2, ts, 0))
    return rows


def replay(spark, scratch, files=4):
    folder = f"{scratch}/topic"
    spark.createDataFrame(message_rows(), TOPIC).repartitionByRange(files, "partition", "offset").write.parquet(folder)
    return folder


def rows_of(df, key=("partition", "offset")):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(r[: len(key)]))


def test_stream_equals_batch_and_drops_nothing(spark, scratch):
    folder = replay(spark, scratch)
    streamed = jobs.run_clean(spark, jobs.folder_source(folder), f"{scratch}/out")
    batch = clean_stream_questions(decode_messages(spark.read.parquet(folder)))
    assert streamed.count() == 40
    assert rows_of(streamed) == rows_of(batch.select(*streamed.columns))
    nbsp = streamed.where("partition = 0 and offset = 0").first()["content"]
    assert nbsp == "No space"


def test_restart_resumes_without_duplicates(spark, scratch):
    folder = replay(spark, scratch, files=6)
    resumed = jobs.run_resumable_clean(spark, jobs.folder_source(folder, 1), f"{scratch}/out", stop_after=1)
    keys = [(r["partition"], r["offset"]) for r in resumed.collect()]
    assert len(keys) == 40 and len(set(keys)) == 40


def test_quarantine_and_dedupe(spark, scratch):
    folder = replay(spark, scratch)
    bad = jobs.run_quarantine(spark, jobs.folder_source(folder), f"{scratch}/q")
    got = {(r["partition"], r["offset"]): r["raw"] for r in bad.collect()}
    assert got == {(0, 5): None, (1, 5): "not json", (0, 6): '{"heartbeat": 1}', (1, 6): "�� broken bytes",
                   (0, 7): '{"title": "cut', (1, 7): None}
    kept = jobs.run_dedupe(spark, jobs.folder_source(folder), f"{scratch}/d")
    keys = {(r["partition"], r["offset"]) for r in kept.collect()}
    distinct_non_null = {r[1] for r in message_rows() if r[1] is not None}
    assert len(keys) == len(distinct_non_null) + 2
    assert (1, 1) in keys and (0, 1) not in keys  # the earlier-stamped resend wins


def test_tag_dictionary_stream(spark, scratch):
    folder = replay(spark, scratch)
    tags = {r["category"] for r in jobs.run_tag_dictionary(spark, jobs.folder_source(folder), f"{scratch}/t").collect()}
    assert tags == {"t0", "t1", "t2", "t3", "t4", "disk", "Disk"}


def test_folded_tag_dictionary_keeps_the_latest_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 2)
    folder = replay(spark, scratch, files=5)
    jobs.run_tag_dictionary(spark, jobs.folder_source(folder), f"{scratch}/t")
    assert sorted(os.listdir(f"{scratch}/t/dictionary")) == ["batch=1", "batch=3"]
    expected = decode_messages(spark.read.parquet(folder)).selectExpr("explode(category) as tag").groupBy("tag").count()
    assert rows_of(jobs.tag_counts(spark, f"{scratch}/t")) == rows_of(expected)


def test_shard_ingest_processes_each_file_once(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    line = json.dumps(RECORD) + ","
    wave1 = [(1, 1, line, "a-1-250.json"), (2, 2, line, "a-1-250.json"), (3, 1, line, "a-251-500.json.tmp")]
    wave2 = [(4, 1, line, "b-1-250.json"), (5, 2, "not json", "b-1-250.json")]
    schema = "line_id bigint, line_no bigint, line string, shard string"
    spark.createDataFrame(wave1, schema).write.partitionBy("shard").json(landing)
    first = jobs.run_shard_ingest(spark, landing, root)
    assert sorted(r["line_id"] for r in first.collect()) == [1, 2]
    spark.createDataFrame(wave2, schema).write.mode("append").partitionBy("shard").json(landing)
    second = jobs.run_shard_ingest(spark, landing, root)
    assert sorted(r["line_id"] for r in second.collect()) == [1, 2, 4]


def test_object_store_keys_come_from_environment_and_are_not_written(spark, scratch, monkeypatch):
    import glob

    from qalake.streaming import sinks

    # made-up credentials for the test; they only have to be recognisable in files
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "MADEUPKEYFORTESTS")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "made-up-secret-for-tests")
    applied = sinks.apply_env_credentials(spark)
    assert applied == ["fs.s3a.access.key", "fs.s3a.secret.key"]
    folder = replay(spark, scratch)
    out = jobs.run_clean(spark, jobs.folder_source(folder), f"{scratch}/store", files_per_batch=1)
    assert out.count() == 40
    batches = len(glob.glob(f"{folder}/*.parquet"))  # one micro-batch per replayed file
    assert len(glob.glob(f"{scratch}/store/data/part-*")) == batches
    for path in glob.glob(f"{scratch}/store/**/*", recursive=True):
        if os.path.isfile(path):
            with open(path, "rb") as fh:
                body = fh.read()
            assert b"MADEUPKEYFORTESTS" not in body and b"made-up-secret-for-tests" not in body
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.unset("fs.s3a.access.key")
    conf.unset("fs.s3a.secret.key")


def test_hourly_arrivals_equal_a_plain_count(spark, scratch):
    from collections import Counter

    fields = set(RECORD)
    messages, malformed, complete = Counter(), Counter(), Counter()
    rows = [r[:5] + (r[5] + dt.timedelta(hours=i % 3), r[6]) for i, r in enumerate(message_rows())]
    rows.append((None, json.dumps(dict(RECORD, category=[])).encode(), "question_feed", 0, 99, dt.datetime(2025, 1, 2, 23, 59, 59, 999999), 0))
    for row in rows:
        hour = row[5].replace(minute=0, second=0, microsecond=0)
        try:
            record = json.loads(row[1])
        except (TypeError, ValueError):
            record = {}
        messages[hour] += 1
        malformed[hour] += not fields & set(record)
        complete[hour] += fields <= set(record) and bool(record["category"])
    folder = f"{scratch}/topic"
    spark.createDataFrame(rows, TOPIC).repartitionByRange(3, "offset").write.parquet(folder)
    for _ in range(2):  # a second run finds nothing new and counts nothing twice
        got = jobs.run_hourly_arrivals(spark, jobs.folder_source(folder), f"{scratch}/h").collect()
        assert {tuple(r) for r in got} == {(h, messages[h], malformed[h], complete[h]) for h in messages}


def test_late_and_repeated_messages_leave_one_document_each(spark, scratch):
    t = dt.datetime(2025, 1, 1, 0, 0, 0, 5)
    value = lambda **changed: json.dumps(dict(RECORD, **changed)).encode()
    first = [(None, value(votes="2"), "question_feed", 0, 5, t + dt.timedelta(microseconds=1), 0)]
    late = [
        (None, value(votes="1"), "question_feed", 0, 1, t, 0),
        (None, value(title="Other"), "question_feed", 1, 1, t, 0),
        (None, value(title="No tags", category=[]), "question_feed", 1, 2, t, 0),
    ]
    folder, root = f"{scratch}/topic", f"{scratch}/index"
    for rows in (first, late, first + late):
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(folder)
        documents = jobs.run_search_index(spark, jobs.folder_source(folder), root).collect()
    assert {(d["title"], d["votes"], d["offset"]) for d in documents} == {("Disk full", 2, 5), ("Other", -2, 1)}
    assert len({d["doc_id"] for d in documents}) == 2


def test_earliest_resend_wins_across_batches_and_restarts(spark, scratch):
    t = dt.datetime(2025, 1, 1, 0, 0, 0, 5)
    body = json.dumps(RECORD).encode()
    folder, root = f"{scratch}/topic", f"{scratch}/out"
    for offset, micros in ((1, 3), (2, 1), (3, 2)):  # closer together than a millisecond
        row = (None, body, "question_feed", 0, offset, t + dt.timedelta(microseconds=micros), 0)
        spark.createDataFrame([row], TOPIC).coalesce(1).write.mode("append").parquet(folder)
        kept = jobs.run_dedupe(spark, jobs.folder_source(folder), root)
    assert [r["offset"] for r in kept.collect()] == [2]


def test_a_backlog_gives_several_batches_with_one_file_each(spark, scratch):
    """Stored topics are read in micro-batches of bounded size, and no message is lost."""
    import os

    from pyspark.sql import functions as F

    values = spark.range(600).select(F.concat(F.lit('{"title": "'), F.sha2(F.col("id").cast("string"), 256), F.lit('"}')).cast("binary").alias("value"), "id")
    messages = values.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("question_feed").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("2024-12-01").cast("timestamp_ntz").alias("timestamp"), F.lit(0).alias("timestampType"))
    messages.repartition(6).write.parquet(f"{scratch}/topic_messages.parquet")
    largest = max(f.stat().st_size for f in os.scandir(f"{scratch}/topic_messages.parquet"))
    source = jobs.table_source(scratch, batch_bytes=2 * largest + 100)
    found = jobs.run_clean(spark, source, f"{scratch}/out", files_per_batch=1)
    assert sorted(r.offset for r in found.select("offset").collect()) == list(range(600))
    batches = [f for f in os.listdir(f"{scratch}/out/checkpoint/commits") if f.isdigit()]
    files = [f for f in os.listdir(f"{scratch}/out/data") if f.startswith("part-")]
    assert len(files) == len(batches) >= 3


def test_one_file_per_micro_batch_keeps_the_micro_batches_small(spark, scratch, monkeypatch):
    import glob

    monkeypatch.setattr(jobs, "ONE_FILE_BYTES", 1)
    stored = spark.read.parquet(replay(spark, scratch))
    stored.repartition(3).write.parquet(f"{scratch}/tables/topic_messages.parquet")
    out = jobs.stream_clean_to_object_store(spark, f"{scratch}/tables", f"{scratch}/store")
    assert out.count() == stored.count()
    assert len(glob.glob(f"{scratch}/store/data/part-*")) == 3
