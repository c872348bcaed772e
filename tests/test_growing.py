"""Shard files that grow between and during runs."""

import io
import json
import os

from qalake.sources.growing import lines_ending_in
from qalake.streaming import jobs


def record(k):
    # made-up question
    fields = {"title": f"t{k}", "content": "<p>é b</p>", "time": "2020", "category": ["x"], "views": "1k", "num_answer": "0", "votes": "2", "solved": True}
    return json.dumps(fields, ensure_ascii=False) + ","


def test_every_line_belongs_to_one_block():
    text = "ab\n\nc" + "d" * 70_000 + "\né,\nunfinished"
    data = text.encode()
    for size in (1, 3, 1000, 66_000, 1 << 20):
        if size < 1000:  # short steps only where lines are short
            data = b"ab\n\nc\nde,\nlast"
        else:
            data = text.encode()
        found = [line for a in range(0, len(data), size) for line in lines_ending_in(io.BytesIO(data), a, min(a + size, len(data)))]
        assert found == data.decode().split("\n")[:-1]


def test_lines_appended_between_runs_are_read_once(spark, scratch):
    folder, root = os.path.join(scratch, "shards"), os.path.join(scratch, "out")
    os.makedirs(folder)
    lines = [record(0), "", "not json", record(1), record(1), record(2), record(3)]
    whole = "".join(line + "\n" for line in lines).encode()
    assert jobs.run_growing_shards(spark, folder, root).count() == 0
    for cut in (0, 30, len(whole) // 2, len(whole) // 2, len(whole) - 1, len(whole)):
        with open(os.path.join(folder, "site-1-2.json"), "wb") as file:
            file.write(whole[:cut])
        result = jobs.run_growing_shards(spark, folder, root)
        done = whole[:cut].count(b"\n")
        expected = [("site-1-2.json", k + 1, json.loads(line[:-1])["title"]) for k, line in enumerate(lines[:done]) if line.startswith("{")]
        assert sorted((r.shard, r.line_no, r.title) for r in result.collect()) == expected
        with open(os.path.join(folder, f"new-{cut}-9.json.tmp"), "w") as file:
            file.write(record(9) + "\n")
    with open(os.path.join(folder, "late-1-2.json"), "w") as file:
        file.write(record(7) + "\n")
    rows = jobs.run_growing_shards(spark, folder, root).where("shard = 'late-1-2.json'").collect()
    assert [(r.line_no, r.content, r.views, r.solved) for r in rows] == [(1, "é b", 1000, True)]
