"""Reading shard lines and files: trailing commas, blank and broken lines, inference, validation."""

import json
import os

from pyspark.sql import functions as F

from qalake.operators import clean
from qalake.sources import shards

# Made-up shard lines for the tests, shaped like the file crawler's output.
GOOD = (
    '{"views": "1.2k", "num_answer": "3", "votes": "-2", "solved": true, "title": "Disk full", '
    '"content": "<div class=\\"s-prose js-post-body\\"><p>No  space left</p></div>", '
    '"time": "2023-12-01T10:20:30", "category": ["disk", "linux"]},'
)
NO_TAGS = (
    '{"views": "7", "num_answer": "0", "votes": "0", "solved": false, "title": "No tags", '
    '"content": "<p>x</p>", "time": "2023-12-02T00:00:00", "category": []},'
)
NO_VIEWS = (
    '{"views": null, "num_answer": "1", "votes": "4", "solved": false, "title": "No views", '
    '"content": "<p>y</p>", "time": "2023-12-03T00:00:00", "category": ["boot"]},'
)
LINES = [GOOD, NO_TAGS, NO_VIEWS, "not json", "", "   ", "[1, 2]", '{"heartbeat": 1}', GOOD, '{"title": "cut']


def lines_df(spark, lines=LINES, shard="site-5501-6500.json"):
    rows = [(i + 1, shard, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, shard string, line_no bigint, line string")


def test_typed_scan_keeps_one_row_per_non_blank_line(spark):
    out = {r["line_id"]: r for r in shards.scan_shards_typed(lines_df(spark)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 7, 8, 9, 10]
    assert out[1]["views"] == "1.2k" and out[1]["solved"] == "true" and out[1]["category"] == ["disk", "linux"]
    assert all(out[i][f] is None for i in (4, 7, 8, 10) for f in ("title", "content", "views"))


def test_clean_keeps_complete_tagged_rows(spark):
    cleaned = clean.clean_questions(shards.scan_shards_typed(lines_df(spark))).collect()
    assert [r["line_id"] for r in sorted(cleaned, key=lambda r: r["line_id"])] == [1, 9]
    row = cleaned[0]
    assert row["content"] == "No space left" and row["views"] == 1200 and row["votes"] == -2 and row["solved"] is True


def test_json_folder_filter_skips_unfinished_files(spark):
    df = lines_df(spark, [GOOD], "a-1-250.json").unionByName(lines_df(spark, [GOOD], "a-1-250.json.tmp"))
    out = shards.scan_json_folder(df).collect()
    assert [r["shard"] for r in out] == ["a-1-250.json"]


def test_read_shard_folder_reads_real_files(spark, scratch):
    with open(os.path.join(scratch, "a-1-250.json"), "w") as fh:
        fh.write("\n".join([GOOD, NO_TAGS, "not json"]) + "\n")
    with open(os.path.join(scratch, "b-1-250.json.tmp"), "w") as fh:
        fh.write(GOOD + "\n")
    out = shards.read_shard_folder(spark, scratch).collect()
    assert len(out) == 3 and {r["shard"] for r in out} == {"a-1-250.json"}
    assert sum(r["title"] is None for r in out) == 1


def test_read_empty_folder_gives_typed_empty_table(spark, scratch):
    df = shards.read_shard_folder(spark, scratch)
    assert df.count() == 0 and df.columns == ["shard", "title", "content", "time", "category", "views", "num_answer", "votes", "solved"]


def test_inferred_scan_types_and_corrupt_column(spark):
    df = shards.scan_shards_inferred(lines_df(spark))
    types = dict(df.dtypes)
    assert types["solved"] == "boolean" and types["category"] == "array<string>" and types["views"] == "string"
    assert df.columns[-1] == "_corrupt_record" and "heartbeat" in df.columns
    bad = {r["line_id"]: r["_corrupt_record"] for r in df.where(F.col("_corrupt_record").isNotNull()).collect()}
    assert bad == {4: "not json", 7: "[1, 2]", 10: '{"title": "cut'}


def test_read_json_inferred_from_file(spark, scratch):
    path = os.path.join(scratch, "one.json")
    with open(path, "w") as fh:
        fh.write("\n".join([GOOD, NO_VIEWS, "not json"]) + "\n")
    df = shards.read_json_inferred(spark, path)
    assert df.columns == ["category", "content", "num_answer", "solved", "time", "title", "views", "votes", "_corrupt_record"]
    assert df.count() == 3


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plans_stay_in_the_jvm_and_parse_once(spark, sf001):
    from qalake.plans import batch
    from qalake.sources.tables import read_table
    from qalake.sources.topic import decode_messages

    shard_plan = physical_plan(batch.clean_shards(spark, sf001))
    assert "EvalPython" not in shard_plan and "MapInArrow" not in shard_plan
    # once for every line, and once more, inside a condition, for lines with numbers as values
    assert shard_plan.count("from_json(") == 2 and shard_plan.count("THEN from_json(") == 1
    topic_plan = physical_plan(clean.clean_stream_questions(decode_messages(read_table(spark, sf001, "topic_messages"))))
    assert "EvalPython" not in topic_plan
    assert topic_plan.count("from_json(") == 2 and topic_plan.count("THEN from_json(") == 1


def test_category_is_an_array_of_strings_or_null(spark):
    cases = {'["a", "b"]': ["a", "b"], '["a", null]': ["a", None], "[]": [], "[null]": [None], '["a", 1]': None,
             "[1]": None, '[["a"]]': None, '"a"': None, '{"a": 1}': None, "null": None}
    lines = spark.createDataFrame([(c, f'{{"title": "t", "category": {c}}}') for c in cases], "c string, line string")
    got = {r["c"]: (r["r"]["title"], r["r"]["category"]) for r in lines.select("c", shards.parse_record(F.col("line")).alias("r")).collect()}
    assert got == {c: ("t", tags) for c, tags in cases.items()}


def test_inference_keeps_keys_that_differ_in_case(spark):
    lines = [(1, '{"Link": "a", "link": 2, "LINK": {"x": [1]}},'), (2, '{"link": 3, "n": {"deep": {"er": 1}}}')]
    inferred = shards.scan_shards_inferred(spark.createDataFrame(lines, "line_id long, line string"))
    assert inferred.columns == ["line_id", "LINK", "Link", "link", "n"]
    assert sorted(tuple(r) for r in inferred.collect()) == [(1, '{"x":[1]}', "a", 2, None), (2, None, None, 3, '{"deep":{"er":1}}')]


# Made-up lines with what Spark's own reader changes or lets pass.
NUMBERS = '{"views": 1.50, "votes": 1e3, "num_answer": -0, "title": "a, \\"b\\": 1.50", "content": {"a": 1.50}, "time": 1E400, "solved": false}'
ODD_LINES = [NUMBERS, '{"title": "a"} garbage', '{"title": "a"},{"title": "b"}', '{"title": "a", "title": "b"}', '{"a": {"x": 1, "x": 2}, "title": "t"}', '{"title": 01}', "[1.5]"]


def test_scalars_keep_their_json_text(spark):
    row = shards.scan_shards_typed(lines_df(spark, [NUMBERS, NUMBERS + " x"])).orderBy("line_id").collect()
    assert [row[0][f] for f in ("views", "votes", "num_answer", "time", "solved")] == ["1.50", "1e3", "-0", "1E400", "false"]
    assert row[0]["title"] == 'a, "b": 1.50' and json.loads(row[0]["content"]) == {"a": 1.5}
    assert set(row[1][1:]) == {None}


def test_long_texts_with_many_escapes_keep_their_numbers(spark):
    line = json.dumps({"content": '"x' * 300_000, "views": 0}).replace('"views": 0', '"views": 2.50')
    assert shards.scan_shards_typed(lines_df(spark, [line])).first()["views"] == "2.50"


def test_inferred_scan_takes_just_one_object_a_line(spark):
    rows = {r["line_id"]: r for r in shards.scan_shards_inferred(lines_df(spark, ODD_LINES)).collect()}
    corrupt = {k for k, r in rows.items() if r["_corrupt_record"] is not None}
    assert corrupt == {2, 3, 6, 7} and all(rows[k]["_corrupt_record"] == ODD_LINES[k - 1] for k in corrupt)
    assert all(v is None for k in corrupt for f, v in rows[k].asDict().items() if f not in ("line_id", "_corrupt_record"))
    assert rows[4]["title"] == "b" and rows[5]["title"] == "t" and rows[5]["a"] == '{"x":1,"x":2}'


def test_inspected_shard_shows_its_first_lines(spark, scratch):
    from qalake.plans import batch

    long = '{"title": "%s", "views": 3}' % ("long " * 20)
    lines = lines_df(spark, [long, "broken"] + ['{"title": "t", "views": 1}'] * 30).unionByName(lines_df(spark, ['{"other": 1}'], "b-1-2.json"))
    lines.write.parquet(f"{scratch}/shard_lines.parquet")
    shown = batch.inspect_json_shard(spark, scratch)
    assert shown.columns == ["title", "views", "_corrupt_record"] and shown.count() == 20
    assert [tuple(r) for r in shown.limit(2).collect()] == [("long long long lo...", "3", "NULL"), ("NULL", "NULL", "broken")]
