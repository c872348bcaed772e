"""Manifest, expansion, pending lists and the merge of current page versions."""

import datetime as dt


from qalake.operators import crawl
from qalake.plans.crawl import read_manifest_csv

# A made-up manifest with a padded number, an empty status and a short row.
MANIFEST = """link,num_page,status,name
https://a.example.com/questions?tab=newest,3,done,owner1
https://b.example.com/questions?tab=newest, 4,,owner2
https://c.example.com/questions?tab=newest,2,
https://d.example.com/questions?tab=newest,0,done,owner3
https://e.example.com/questions?tab=newest,x1,done,owner3
https://f.example.com/questions?tab=newest
https://g.example.com/questions?tab=newest,-2,done,owner4
"""


def test_manifest_csv_and_expansion(spark, scratch):
    path = f"{scratch}/sites.csv"
    with open(path, "w") as fh:
        fh.write(MANIFEST)
    manifest = read_manifest_csv(spark, path)
    rows = {r["link"][8]: (r["num_page"], r["status"], r["name"]) for r in manifest.collect()}
    assert rows == {
        "a": (3, "done", "owner1"), "b": (4, None, "owner2"), "c": (2, None, None),
        "d": (0, "done", "owner3"), "e": (None, "done", "owner3"), "f": (None, None, None),
        "g": (-2, "done", "owner4"),
    }
    urls = sorted(r["url"] for r in crawl.expand_manifest(manifest).collect())
    assert len(urls) == 9 and urls[0] == "https://a.example.com/questions?tab=newest&page=1"


def test_pending_listing_urls(spark):
    expanded = spark.createDataFrame([("l", 1, "u1"), ("l", 2, "u2"), ("l", 3, "u3")], "link string, page int, url string")
    fetched = spark.createDataFrame([("u1", 200), ("u2", 429), ("u2", 503), ("zz", 200)], "url string, status int")
    assert [r["url"] for r in crawl.pending_listing_urls(expanded, fetched).orderBy("url").collect()] == ["u2", "u3"]


def test_merge_latest_is_order_independent_and_idempotent(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        ("https://q.example/questions/1", 1, t, "old", "2021", ["a"]),
        ("https://q.example/questions/1", 3, t + dt.timedelta(days=1), "new", "2021", ["a", "b"]),
        ("https://q.example/questions/1", 2, t + dt.timedelta(days=1), "tie-smaller-id", "2021", ["c"]),
        ("https://q.example/questions/2", 4, t, "only", "2022", []),
    ]
    schema = "url string, page_id bigint, fetched_at timestamp_ntz, title string, time string, category array<string>"
    batches = [spark.createDataFrame(rows[:2], schema), spark.createDataFrame(rows[2:], schema)]
    forward = crawl.merge_latest(crawl.merge_latest(None, batches[0]), batches[1])
    backward = crawl.merge_latest(crawl.merge_latest(None, batches[1]), batches[0])
    again = crawl.merge_latest(forward, batches[1])
    as_set = lambda df: sorted(tuple(r) for r in df.collect())
    assert as_set(forward) == as_set(backward) == as_set(again)
    assert {r["url"]: r["title"] for r in forward.collect()} == {
        "https://q.example/questions/1": "new", "https://q.example/questions/2": "only"
    }


def test_page_urls_range(spark):
    sites = spark.createDataFrame([("https://a.example.com/questions?tab=newest",)], "link string")
    urls = [r["url"] for r in crawl.page_urls(sites, 5501, 5503).orderBy("page").collect()]
    assert urls == [f"https://a.example.com/questions?tab=newest&page={p}" for p in (5501, 5502, 5503)]
    assert crawl.page_urls(sites, 2, 1).count() == 0


def test_shard_coverage_merges_overlaps_and_clips(spark):
    manifest = spark.createDataFrame(
        [("https://a.example.com/questions?tab=newest", 1200), ("https://b.example.com/questions?tab=newest", None)],
        "link string, num_page int",
    )
    names = spark.createDataFrame(
        [("a-1-250.json",), ("a-201-500.json",), ("a-1001-2000.json",), ("a-501-750.json.tmp",), ("b-1-250.json",), ("notes.txt",)],
        "shard string",
    )
    rows = {r["site"]: tuple(r)[2:] for r in crawl.shard_coverage(manifest, names).collect()}
    assert rows == {"a": (1200, 700, 500, 3, 1), "b": (0, 0, 0, 1, 0)}


def test_page_history_is_the_same_in_any_order(spark, scratch):
    import itertools

    from qalake.operators.crawl import page_fetches, page_versions

    day = lambda n: dt.datetime(2025, 1, n)
    url = "https://qa.example.com/questions/1/a"
    # title and body of each fetch; the third is a return to the first, the fourth changes nothing
    fetches = [(1, day(1), "A", "x"), (2, day(2), "B", None), (3, day(3), "A", "x"), (4, day(4), "A", "x"), (5, day(4), None, "x")]
    schema = "url string, page_id bigint, fetched_at timestamp_ntz, title string, time string, category array<string>, body_digest string"
    rows = [(url, i, at, title, "t", ["c", None], body) for i, at, title, body in fetches]
    expected = [(1, 1, day(1), day(2)), (2, 2, day(2), day(3)), (3, 3, day(3), day(4)), (4, 5, day(4), None)]
    for case, order in enumerate(itertools.islice(itertools.permutations(rows), 0, 120, 37)):
        log = f"{scratch}/{case}"
        for part in (order[:2], order[2:], order[1:3]):  # the last batch repeats earlier pages
            page_fetches(spark.createDataFrame(list(part), schema)).write.mode("append").parquet(log)
        got = page_versions(spark.read.parquet(log)).orderBy("version")
        assert [tuple(r) for r in got.select("version", "page_id", "valid_from", "valid_to").collect()] == expected


def test_current_page_versions_are_the_latest_pages(spark, sf001):
    from qalake.plans import crawl as jobs

    columns = ["url", "title", "time", "category"]
    current = jobs.question_page_versions(spark, sf001).where("valid_to is null").select(columns)
    latest = jobs.latest_question_pages(spark, sf001).select(columns)
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()
