"""Whole-table jobs against brute-force Python versions of the same rules."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from qalake.plans import batch

FIELDS = ["title", "content", "time", "category", "views", "num_answer", "votes", "solved"]
TAG = re.compile("<[^>\n\r\x85\u2028\u2029]*>")
WS = re.compile("[\t-\r ]+")
SUFFIXED = re.compile(r"[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*[kmb]")
PLAIN = re.compile(r"[ ]*[+-]?[0-9]+[ ]*")


def reject_constant(name):
    raise ValueError(name)


def scalar_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def parse_line(line):
    text = line[:-1] if line.endswith(",") else line
    if re.fullmatch("[\t-\r ]*", text):
        return "blank"
    try:
        obj = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}
    rec = {f: scalar_text(obj.get(f)) for f in FIELDS if f != "category"}
    cat = obj.get("category")
    rec["category"] = cat if isinstance(cat, list) and all(x is None or isinstance(x, str) for x in cat) else None
    return rec


def count(s):
    if s is None:
        return None
    if SUFFIXED.fullmatch(s):
        value = float(s[:-1].strip(" ")) * {"k": 1e3, "m": 1e6, "b": 1e9}[s[-1]]
        if value != value or abs(value) == float("inf"):
            return None
        n = int(value)
    elif PLAIN.fullmatch(s):
        n = int(s.strip(" "))
    else:
        return 0
    return n if -(2**63) <= n < 2**63 else None


def brute_clean(path):
    table = pq.read_table(path, columns=["line_id", "shard", "line"]).to_pylist()
    out = {}
    for row in table:
        if not row["shard"].endswith(".json"):
            continue
        rec = parse_line(row["line"])
        if rec == "blank" or any(rec[f] is None for f in FIELDS) or not rec["category"]:
            continue
        out[row["line_id"]] = (
            rec["title"],
            WS.sub(" ", TAG.sub("", rec["content"])).strip(" "),
            rec["time"],
            tuple(rec["category"]),
            count(rec["views"]),
            count(rec["num_answer"]),
            count(rec["votes"]),
            {"true": True, "false": False}.get(rec["solved"]),
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_shard_questions_equals_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = brute_clean(os.path.join(tables, "shard_lines.parquet"))
    got = {
        r["line_id"]: (r["title"], r["content"], r["time"], tuple(r["category"]), r["views"], r["num_answer"], r["votes"], r["solved"])
        for r in batch.clean_shard_questions(spark, tables).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_scan_row_count_equals_non_blank_lines(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lines = pq.read_table(os.path.join(tables, "shard_lines.parquet"), columns=["line"]).column("line").to_pylist()
    non_blank = sum(parse_line(line) != "blank" for line in lines)
    assert batch.scan_shards_typed(spark, tables).count() == non_blank


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_scan_equals_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(tables, "shard_lines.parquet"), columns=["line_id", "line"]).to_pylist()
    objects, corrupt = {}, {}
    for row in table:
        text = row["line"][:-1] if row["line"].endswith(",") else row["line"]
        if re.fullmatch("[\t-\r ]*", text):
            continue
        try:
            obj = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            objects[row["line_id"]] = obj
        else:
            corrupt[row["line_id"]] = row["line"]
    keys = sorted({k for obj in objects.values() for k in obj})
    df = batch.scan_shards_inferred(spark, tables)
    assert df.columns == ["line_id", *keys] + (["_corrupt_record"] if corrupt else [])
    got = {r["line_id"]: r for r in df.collect()}
    assert set(got) == set(objects) | set(corrupt)
    for line_id, line in corrupt.items():
        assert got[line_id]["_corrupt_record"] == line
    for line_id, obj in objects.items():
        assert got[line_id]["solved"] == obj.get("solved")
        assert got[line_id]["category"] == obj.get("category")
        assert got[line_id]["title"] == obj.get("title")


# Regular expressions that read the page layout directly, as an independent check of the
# tree-based extraction on stored pages.
TITLE_RE = re.compile(r'<div id="question-header"[^>]*><h1[^>]*><a[^>]*>([^<]*)')
TIME_RE = re.compile(r'<div class="d-flex fw-wrap pb8 mb16 bb bc-black-200">\s*<div[^>]*>(?:(?!</div>).)*?<time[^>]*datetime="([^"]*)"', re.S)
TAGS_RE = re.compile(r'<div class="mt24 mb12">(.*?)</ul>', re.S)
A_RE = re.compile(r"<a[^>]*>(.*?)</a>", re.S)
BODY_RE = re.compile(r'(<div class="s-prose js-post-body"[^>]*>.*?</div>)\s*(?:<div class="mt24 mb12">|</div>)', re.S)
CARD_RE = re.compile(
    r'<div id="question-summary-[^"]*" class="[^"]*js-post-summary[^"]*"[^>]*>(.*?)'
    r'(?=<div id="question-summary-|</div>\s*</div>\s*</div>\s*<footer|$)',
    re.S,
)
ITEM_RE = re.compile(r'<div class="(s-post-summary--stats-item[^"]*)"><span class="s-post-summary--stats-item-number">([^<]*)</span>')
LINK_RE = re.compile(r'<div class="s-post-summary--content">\s*<h3[^>]*><a href="([^"]*)"')


def regex_details(page):
    import html as htmllib

    question = page[: page.find('id="answers"')] if 'id="answers"' in page else page
    title = TITLE_RE.search(page)
    time = TIME_RE.search(page)
    tags = TAGS_RE.search(page)
    body = BODY_RE.search(question)
    return (
        htmllib.unescape(title.group(1)) if title and title.group(1) else None,
        body.group(1) if body else None,
        time.group(1) if time else None,
        [htmllib.unescape(t) for t in A_RE.findall(tags.group(1))] if tags else [],
    )


def regex_cards(page):
    import html as htmllib

    out = []
    for m in CARD_RE.finditer(page):
        chunk = m.group(1)
        stats = chunk.split('<div class="s-post-summary--content">')[0] if "js-post-summary-stats" in chunk else ""
        items = [(c, v or None) for c, v in ITEM_RE.findall(stats)]  # an empty span has no text
        link = LINK_RE.search(chunk)
        votes = [v for c, v in items if "__emphasized" in c]
        out.append(
            (
                htmllib.unescape(link.group(1)) if link else None,
                items[2][1] if len(items) > 2 else None,
                items[1][1] if len(items) > 1 else None,
                votes[0] if votes else None,
                any("has-accepted-answer" in c for c, _ in items),
            )
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_extraction_equals_regex_reading(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    details = {r["page_id"]: (r["title"], r["content"], r["time"], r["category"]) for r in batch_details(spark, tables)}
    stored = pq.read_table(os.path.join(tables, "question_pages.parquet"), columns=["page_id", "status", "html"]).to_pylist()
    expected = {r["page_id"]: regex_details(r["html"]) for r in stored if r["status"] == 200}
    assert details == expected

    cards = {}
    for r in batch_cards(spark, tables):
        cards.setdefault(r["page_id"], []).append((r["position"], (r["href"], r["views"], r["num_answer"], r["votes"], r["solved"])))
    listing = pq.read_table(os.path.join(tables, "listing_pages.parquet"), columns=["page_id", "html"]).to_pylist()
    for r in listing:
        got = [c for _, c in sorted(cards.get(r["page_id"], []))]
        assert got == regex_cards(r["html"]), r["page_id"]


def batch_details(spark, tables):
    from qalake.plans import crawl

    return crawl.extract_question_details(spark, tables).collect()


def batch_cards(spark, tables):
    from qalake.plans import crawl

    return crawl.extract_listing_cards(spark, tables).collect()


def python_canonical(url):
    from urllib.parse import urlsplit

    parts = urlsplit(url)
    args = [a for a in parts.query.split("&")] if parts.query else []
    keyed = sorted((a.split("=", 1)[0], a.split("=", 1)[1] if "=" in a else "", a) for a in args)
    query = "&".join(a for _, _, a in keyed)
    return f"{parts.scheme.lower()}://{parts.netloc.lower()}{parts.path}" + (f"?{query}" if query else "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_to_questions_equals_brute_force(spark, data_root, folder):
    from urllib.parse import urlsplit

    from qalake.plans import crawl

    tables = os.path.join(data_root, folder)
    chosen_cards = {}
    for page in pq.read_table(os.path.join(tables, "listing_pages.parquet")).to_pylist():
        origin = "{0.scheme}://{0.netloc}".format(urlsplit(page["url"]))
        for position, card in enumerate(regex_cards(page["html"])):
            href = card[0]
            if href is None or not href.startswith("/questions"):
                continue
            key = python_canonical(origin + href)
            rank = (page["fetched_at"], page["page_id"], position)
            if key not in chosen_cards or rank < chosen_cards[key][0]:
                chosen_cards[key] = (rank, card)
    chosen_pages = {}
    for page in pq.read_table(os.path.join(tables, "question_pages.parquet")).to_pylist():
        if page["status"] != 200:
            continue
        key = python_canonical(page["url"])
        rank = (page["fetched_at"], page["page_id"])
        if key not in chosen_pages or rank < chosen_pages[key][0]:
            chosen_pages[key] = (rank, page["html"])
    expected = {}
    for key, (_, card) in chosen_cards.items():
        if key in chosen_pages:
            title, content, time, category = regex_details(chosen_pages[key][1])
            expected[key] = (title, content, time, tuple(category), card[1], card[2], card[3], "true" if card[4] else "false")
    got = {
        r["url"]: (r["title"], r["content"], r["time"], tuple(r["category"]), r["views"], r["num_answer"], r["votes"], r["solved"])
        for r in crawl.pages_to_questions(spark, tables).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_jobs_equal_brute_force(spark, data_root, folder):
    from urllib.parse import urlsplit

    from qalake.plans import crawl

    tables = os.path.join(data_root, folder)
    cards = {}
    for page in pq.read_table(os.path.join(tables, "listing_pages.parquet")).to_pylist():
        origin = "{0.scheme}://{0.netloc}".format(urlsplit(page["url"]))
        for position, card in enumerate(regex_cards(page["html"])):
            if card[0] is not None and card[0].startswith("/questions"):
                key = python_canonical(origin + card[0])
                rank = (page["fetched_at"], page["page_id"], position)
                cards[key] = min(cards.get(key, rank), rank)
    pages = pq.read_table(os.path.join(tables, "question_pages.parquet")).to_pylist()
    first, latest, done = {}, {}, set()
    for page in pages:
        key = python_canonical(page["url"])
        if page["status"] in (200, 404):
            done.add(key)
        if page["status"] == 200:
            rank = (page["fetched_at"], page["page_id"])
            first[key] = min(first.get(key, rank), rank)
            if key not in latest or rank > latest[key][0]:
                latest[key] = (rank, page["html"])

    got = {r["url"]: (r["page_id"], r["position"]) for r in crawl.dedupe_card_links(spark, tables).collect()}
    assert got == {k: (v[1], v[2]) for k, v in cards.items()}

    got = {r["url"]: (r["card_page_id"], r["card_position"], r["detail_page_id"]) for r in crawl.join_cards_details(spark, tables).collect()}
    assert got == {k: (v[1], v[2], first[k][1]) for k, v in cards.items() if k in first}

    got = {(r["url"], r["host"]) for r in crawl.pending_question_urls(spark, tables).collect()}
    assert got == {(k, urlsplit(k).hostname) for k in cards if k not in done}

    got = {r["url"]: (r["page_id"], r["title"], r["time"], tuple(r["category"])) for r in crawl.latest_question_pages(spark, tables).collect()}
    expected = {}
    for key, (rank, page) in latest.items():
        title, _, time, category = regex_details(page)
        expected[key] = (rank[1], title, time, tuple(category))
    assert got == expected

    questions = {r["url"]: r for r in crawl.pages_to_questions(spark, tables).collect()}
    sites = {}
    for url, r in questions.items():
        s = sites.setdefault(urlsplit(url).hostname, [0, 0, 0, None])
        s[0] += 1
        s[1] += r["solved"] == "true"
        s[2] += not r["category"]
        views = count(r["views"])
        if views is not None:
            s[3] = views + (s[3] or 0)
    got = {r["site"]: [r["questions"], r["solved"], r["untagged"], r["views"]] for r in crawl.site_question_counts(spark, tables).collect()}
    assert got == sites


def render(value, truncate=20):
    if value is None:
        text = "NULL"
    elif isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, (list, tuple)):
        text = "[" + ", ".join("null" if v is None else v for v in value) + "]"
    else:
        text = str(value)
    return text if len(text) <= truncate else text[: truncate - 3] + "..."


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_equals_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    clean = brute_clean(os.path.join(tables, "shard_lines.parquet"))
    first = sorted(clean)[:20]
    expected = [(i, *[render(v) for v in clean[i]]) for i in first]
    got = [tuple(r) for r in batch.preview_questions(spark, tables).orderBy("line_id").collect()]
    assert got == expected
    capped = [(r["line_id"], r["content"], r["label_tag"]) for r in batch.cap_training_rows(spark, tables, n=50).orderBy("line_id").collect()]
    assert capped == [(i, clean[i][1], clean[i][3][0]) for i in sorted(clean)[:50]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_quarantine_equals_brute_force(spark, data_root, folder):
    from qalake.streaming import jobs

    tables = os.path.join(data_root, folder)
    expected = set()
    for m in pq.read_table(os.path.join(tables, "topic_messages.parquet")).to_pylist():
        value = m["value"]
        raw = None if value is None else value.decode("utf-8", errors="replace")
        try:
            obj = json.loads(value.decode("utf-8"), parse_constant=reject_constant) if value is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not set(obj) & set(FIELDS):
            expected.add((m["partition"], m["offset"], raw))
    got = {(r["partition"], r["offset"], r["raw"]) for r in jobs.stream_quarantine_malformed(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shard_keys_equal_brute_force(spark, data_root, folder):
    from urllib.parse import parse_qs, urlsplit

    from qalake.plans import crawl

    tables = os.path.join(data_root, folder)
    listing = {}
    for page in pq.read_table(os.path.join(tables, "listing_pages.parquet")).to_pylist():
        origin = "{0.scheme}://{0.netloc}".format(urlsplit(page["url"]))
        for position, card in enumerate(regex_cards(page["html"])):
            if card[0] is not None and card[0].startswith("/questions"):
                key = python_canonical(origin + card[0])
                rank = (page["fetched_at"], page["page_id"], position)
                if key not in listing or rank < listing[key][0]:
                    listing[key] = (rank, page["url"])
    shards = {r["url"]: (r["site"], r["page_range"]) for r in crawl.crawl_pages_to_shards(spark, tables).collect()}
    for url, (site, page_range) in shards.items():
        page = int(parse_qs(urlsplit(listing[url][1]).query)["page"][0])
        start = 1000 * ((page - 1) // 1000) + 1
        assert (site, page_range) == (urlsplit(url).hostname.split(".")[0], f"{start}-{start + 999}")
