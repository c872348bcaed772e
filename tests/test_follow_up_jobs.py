"""Jobs that follow the crawl (index, topic, schedule, sessions, tags) against brute-force versions."""

import datetime as dt
import itertools
import os
from collections import defaultdict

import pytest

from qalake.functions.urls import host_of
from qalake.operators import crawl, links, sync, tags
from qalake.plans import batch
from qalake.plans import crawl as crawl_plans
from qalake.sources import topic
from qalake.streaming import jobs

FIELDS = ["title", "content", "time", "category", "views", "num_answer", "votes", "solved"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def questions(spark, tables):
    return batch.clean_shards(spark, tables).collect()


def plain(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


def test_open_questions_by_tag(spark, tables, questions):
    copies = defaultdict(list)
    for q in questions:
        copies[q.title, q.time].append(q)
    by_tag = defaultdict(list)
    for rows in copies.values():
        if not any(r.solved for r in rows):
            views = max((r.views for r in rows if r.views is not None), default=None)
            entry = (views is None, -(views or 0), min(r.line_id for r in rows), rows[0].title, views)
            for tag in {t for r in rows for t in r.category} - {None}:
                by_tag[tag].append(entry)
    expected = [(tag, k + 1, line_id, title, views) for tag, rows in by_tag.items() for k, (_, _, line_id, title, views) in enumerate(sorted(rows)[:10])]
    assert plain(batch.open_questions_by_tag(spark, tables).collect()) == plain(expected)


def test_distinct_tags_of_all_ranges_of_months(spark, tables, questions):
    months = defaultdict(set)
    for q in questions:
        months[q.time[:7]] |= {*q.category} - {None}
    found = {(r.first_month, r.last_month): r.est for r in batch.distinct_tags_by_period(spark, tables).collect()}
    assert set(found) == set(itertools.combinations_with_replacement(sorted(months), 2))
    for (a, b), est in found.items():
        exact = len(set().union(*[t for m, t in months.items() if a <= m <= b]))
        assert abs(est - exact) <= 0.05 * exact


def test_month_summaries_take_in_later_shards(spark, scratch):
    def shards(folder, rows):
        line = '{"title": "t", "content": "c", "time": "%s-01", "category": ["%s"], "views": "1", "num_answer": "1", "votes": "1", "solved": false}'
        frame = spark.createDataFrame([(k, "a-1-2.json", k, line % row) for k, row in enumerate(rows)], "line_id long, shard string, line_no long, line string")
        frame.write.parquet(f"{scratch}/{folder}/shard_lines.parquet")
        return f"{scratch}/{folder}"

    store = f"{scratch}/store"
    batch.distinct_tags_by_period(spark, shards("one", [("2024-01", "a"), ("2024-02", "b")]), store)
    untouched = sorted(os.listdir(f"{store}/month=2024-01"))
    merged = batch.distinct_tags_by_period(spark, shards("two", [("2024-02", "c"), ("2024-02", "b"), ("2024-03", "a")]), store)
    found = {(r.first_month[-1], r.last_month[-1]): r.est for r in merged.collect()}
    assert found == {("1", "1"): 1, ("1", "2"): 3, ("1", "3"): 3, ("2", "2"): 2, ("2", "3"): 3, ("3", "3"): 1}
    assert sorted(os.listdir(f"{store}/month=2024-01")) == untouched


def test_synced_index_holds_every_question_once(spark, tables, questions, scratch):
    hits = {(r.index_name, r.hit_id): (r.source.title, r.source.time) if r.source else (None, None) for r in batch.index_hits(spark, tables).collect()}
    best = {}
    for (index, hit), question in hits.items():
        if None not in question:
            best.setdefault(question, []).append((index, hit))
    keep = {q: min(h for h in found if h[0] == max(found)[0]) for q, found in best.items()}
    expected = [("remove", f"{i}/{h}", *q) for (i, h), q in hits.items() if q in keep and keep[q] != (i, h)]
    first = defaultdict(list)
    for q in questions:
        first[q.title, q.time].append(q.line_id)
    expected += [("add", str(min(ids)), *q) for q, ids in first.items() if q not in keep]
    assert plain(batch.sync_search_index(spark, tables, f"{scratch}/index").collect()) == plain(expected)
    after = spark.read.parquet(f"{scratch}/index").select("index_name", "hit_id", "source.title", "source.time")
    assert sync.index_changes(batch.clean_shards(spark, tables), after).count() == 0


def test_lost_questions_are_published_once(spark, tables, scratch):
    lost = crawl_plans.republish_lost_questions(spark, tables, path=f"{scratch}/topic")
    messages = crawl_plans.read_table(spark, tables, "topic_messages")
    arrived = {(r.title, r.time) for r in topic.decode_messages(messages.where(~topic.malformed(messages))).collect()}
    crawled = crawl_plans.pages_to_questions(spark, tables).collect()
    assert plain(lost.collect()) == plain([r for r in crawled if (r.title, r.time) not in arrived])
    published = topic.decode_messages(spark.read.parquet(f"{scratch}/topic"), keep=())
    assert plain(published.collect()) == plain(lost.drop("url").collect())
    assert sync.lost_questions(lost, published).count() == 0


def test_only_messages_of_this_run_are_returned(spark, tables, scratch):
    runs = [crawl_plans.crawl_pages_to_topic(spark, tables, path=f"{scratch}/topic").select(*FIELDS) for _ in range(2)]
    records = plain(crawl_plans.pages_to_questions(spark, tables).drop("url").collect())
    assert plain(runs[0].collect()) == plain(runs[1].collect()) == records
    assert spark.read.parquet(f"{scratch}/topic").count() == 2 * len(records)


def test_recrawl_schedule(spark, tables):
    pages = crawl_plans.question_pages(spark, tables).select("url", "fetched_at", "page_id", "status")
    pages = pages.select(crawl_plans.canonical_url("url").alias("url"), "fetched_at", "page_id", "status").collect()
    changes = {r.url: r["count"] - 1 for r in crawl_plans.question_page_versions(spark, tables).groupBy("url").count().collect()}
    good, last = defaultdict(list), {}
    for p in pages:
        if p.status == 200:
            good[p.url].append(p.fetched_at)
        if p.status in (200, 404):
            last[p.url] = max(last.get(p.url, ()), (p.fetched_at, p.page_id, p.status))
    days = {url: (max(t) - min(t)).total_seconds() / 86400 for url, t in good.items()}
    mean = sum(days.values()) / sum(changes.values()) if sum(changes.values()) else None
    found = {r.url: r for r in crawl_plans.recrawl_schedule(spark, tables).collect()}
    assert set(found) == {url for url in good if last[url][2] == 200}
    for url, r in found.items():
        assert r.changes == changes[url] and r.days == pytest.approx(days[url])
        if mean is None:
            assert r.wait_days is None and r.due is None
        else:
            wait = (days[url] + mean) / (changes[url] + 1)
            assert r.wait_days == pytest.approx(wait)
            assert abs((r.due - max(good[url]) - dt.timedelta(days=wait)).total_seconds()) < 1


def test_pages_pair_in_any_order_of_arrival(spark, tables, scratch):
    cards = links.followed_cards(crawl_plans.cards(spark, tables)).orderBy("position").collect()
    once = {}
    for c in cards:
        once.setdefault((c.page_id, c.canonical), c)
    pages = crawl_plans.details(spark, tables).withColumn("canonical", crawl_plans.canonical_url("url")).collect()
    text = {True: "true", False: "false", None: None}
    expected = [
        (c.page_id, p.page_id, c.canonical, p.title, p.content, p.time, p.category, c.views, c.num_answer, c.votes, text[c.solved])
        for c in once.values() for p in pages
        if c.canonical == p.canonical and abs(c.fetched_at - p.fetched_at) <= dt.timedelta(days=7)
    ]
    assert plain(jobs.stream_pages_to_questions(spark, tables).collect()) == plain(expected)
    # the same pages in several files, of which each micro-batch reads one
    for table in ("listing_pages", "question_pages"):
        crawl_plans.read_table(spark, tables, table).select("page_id", "url", "fetched_at", "status", "html").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    arriving = [jobs.page_stream(spark, scratch, table, files_per_trigger=1) for table in ("listing_pages", "question_pages")]
    assert plain(jobs.run_pages_to_questions(*arriving, f"{scratch}/out").collect()) == plain(expected)
    assert plain(jobs.run_pages_to_questions(*arriving, f"{scratch}/out").collect()) == plain(expected)


def test_sessions_end_at_long_pauses(spark, tables, scratch):
    pages = crawl_plans.listing_pages(spark, tables).select("url", "fetched_at", "status").union(crawl_plans.question_pages(spark, tables).select("url", "fetched_at", "status"))
    by_host, expected = defaultdict(list), []
    for r in pages.select(host_of("url").alias("host"), "fetched_at", "status").collect():
        if r.host is not None:
            by_host[r.host].append((r.fetched_at, r.status))
    for host, fetches in by_host.items():
        fetches.sort()
        starts = [0] + [k for k in range(1, len(fetches)) if fetches[k][0] - fetches[k - 1][0] > dt.timedelta(hours=6)]
        for a, b in zip(starts, [*starts[1:], len(fetches)]):
            statuses = [s for _, s in fetches[a:b]]
            expected.append((host, fetches[a][0], fetches[b - 1][0], b - a, statuses.count(200), statuses.count(429)))
    assert plain(jobs.stream_crawl_sessions(spark, tables).collect()) == plain(expected)


def test_late_pages_join_sessions_and_silences_are_told_once(spark, scratch):
    at = lambda hour: dt.datetime(2024, 12, 1) + dt.timedelta(hours=hour)
    waves = [[("a", 0), ("a", 12), ("b", 12)], [("a", 6), ("b", 19)], [("b", 25), ("a", 25)]]
    for k, wave in enumerate(waves):
        rows = [(k, f"https://{host}/questions/1", at(hour), 200, "") for host, hour in wave]
        spark.createDataFrame(rows, jobs.PAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/question_pages.parquet")
        found = jobs.run_crawl_sessions(jobs.page_stream(spark, scratch, "question_pages"), f"{scratch}/out")
    assert plain(found.select("host", "started_at", "fetches").collect()) == plain([("a", at(0), 3), ("a", at(25), 1), ("b", at(12), 1), ("b", at(19), 2)])
    silences = spark.read.parquet(f"{scratch}/out/silences").select("host", "silent_since").collect()
    assert plain(silences) == plain([("a", at(12))])


def test_sketches_ignore_rows_without_a_month(spark):
    rows = [("2024-13-01", ["a"]), ("no", ["b"]), (None, ["c"]), ("2024-12", [None, "d", "D"])]
    sketches = tags.monthly_tag_sketches(spark.createDataFrame(rows, "time string, category array<string>"))
    assert [tuple(r) for r in tags.distinct_tags_of_ranges(sketches).collect()] == [("2024-12", "2024-12", 2.0)]


def test_schedule_without_any_edit_has_no_estimate(spark):
    rows = [("u", 1, dt.datetime(2024, 12, 1), "t", None, None, "d"), ("u", 2, dt.datetime(2024, 12, 3), "t", None, None, "d")]
    fetches = spark.createDataFrame(rows, "url string, page_id long, fetched_at timestamp_ntz, title string, time string, category array<string>, body_digest string")
    none = fetches.select("url", "fetched_at", "page_id").limit(0)
    assert [tuple(r) for r in crawl.recrawl_schedule(fetches, none).collect()] == [("u", 0, 2.0, None, None)]
