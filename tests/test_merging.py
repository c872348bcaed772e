"""Merged stream files: every row once, at any moment and after any interruption."""

import os

from qalake.streaming import jobs, merging
from tests.test_streaming import message_rows, rows_of
from qalake.schemas import TOPIC


def clean_to(spark, scratch, rows, files):
    """Add messages to the stored topic and let the stream consume them, one file a micro-batch."""
    spark.createDataFrame(rows, TOPIC).repartitionByRange(files, "partition", "offset").write.mode("append").parquet(f"{scratch}/topic")
    return rows_of(jobs.run_clean(spark, jobs.folder_source(f"{scratch}/topic"), f"{scratch}/out"))


def read(spark, root):
    return rows_of(merging.read_merged(spark, root, jobs.CLEAN_MESSAGE))


def test_merged_files_hold_every_row_once(spark, scratch):
    root, rows = f"{scratch}/out", message_rows()
    before = clean_to(spark, scratch, rows[:20], 3)
    assert read(spark, root) == before
    early = merging.read_merged(spark, root, jobs.CLEAN_MESSAGE)
    assert merging.merge_files(spark, root)
    assert read(spark, root) == before == rows_of(early)
    streamed, merged = merging.current_files(spark, root)
    assert not streamed and len(merged) == 1
    assert not merging.merge_files(spark, root)
    assert merging.current_files(spark, root) == (streamed, merged)

    after = clean_to(spark, scratch, rows[20:], 3)
    assert len(after) == len(rows) and read(spark, root) == after
    assert merging.merge_files(spark, root)
    assert read(spark, root) == after
    assert len(merging.current_files(spark, root)[1]) == 1
    assert merged[0] in merging.replaced_files(spark, root) and os.path.exists(merged[0].removeprefix("file://"))


def test_an_interrupted_merge_changes_nothing(spark, scratch, monkeypatch):
    root = f"{scratch}/out"
    expected = clean_to(spark, scratch, message_rows(), 3)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(merging.pa, "table", stop)  # the merged lines are written, their sources not yet named
        try:
            merging.merge_files(spark, root)
        except KeyboardInterrupt:
            pass
    assert os.listdir(f"{root}/merged") and read(spark, root) == expected
    assert merging.merge_files(spark, root) and read(spark, root) == expected


def test_full_files_stay_as_they_are(spark, scratch):
    root, rows = f"{scratch}/out", message_rows()
    expected = clean_to(spark, scratch, rows[:30], 6)
    total = sum(os.path.getsize(path.removeprefix("file://")) for path in merging.current_files(spark, root)[0])
    size = int(total / 2.5)
    assert merging.merge_files(spark, root, size)
    full = merging.current_files(spark, root)[1]
    assert 1 < len(full) <= 1 + 1.1 * total / size
    expected = clean_to(spark, scratch, rows[30:], 2)
    assert merging.merge_files(spark, root, size) and read(spark, root) == expected
    kept = merging.current_files(spark, root)[1]
    assert [path for path in full if os.path.getsize(path.removeprefix("file://")) >= size / 1.1] == [path for path in full if path in kept]
