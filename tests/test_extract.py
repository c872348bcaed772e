"""Extraction from stored pages: cards, details, links and the whole extraction."""

import datetime as dt


from qalake.functions.urls import canonical_url, host_of, resolve_url
from qalake.operators import extract, links

# Made-up listing page for the tests: three cards, one without a link, one with an absolute link.
LISTING = """<html><body><div id="questions">
<div class="s-post-summary js-post-summary">
  <div class="s-post-summary--stats js-post-summary-stats">
    <div class="s-post-summary--stats-item s-post-summary--stats-item__emphasized"><span class="s-post-summary--stats-item-number">-2</span></div>
    <div class="s-post-summary--stats-item has-accepted-answer"><span class="s-post-summary--stats-item-number">3</span></div>
    <div class="s-post-summary--stats-item"><span class="s-post-summary--stats-item-number">1.2k</span></div>
  </div>
  <div class="s-post-summary--content"><h3><a href="/questions/1/disk?b=2&amp;a=1#answer-9">Disk &amp; full</a></h3></div>
</div>
<div class="s-post-summary js-post-summary">
  <div class="s-post-summary--content"><h3>no link here</h3></div>
</div>
<div class="s-post-summary js-post-summary">
  <div class="s-post-summary--stats js-post-summary-stats">
    <div class="s-post-summary--stats-item"><span class="s-post-summary--stats-item-number"> 5 </span></div>
    <div class="s-post-summary--stats-item"><span class="s-post-summary--stats-item-number">0</span></div>
    <div class="s-post-summary--stats-item"><span class="s-post-summary--stats-item-number">7</span></div>
  </div>
  <div class="s-post-summary--content"><h3><a href="https://other.example/questions/2">Elsewhere</a></h3></div>
</div>
</div></body></html>"""

# Made-up question page for the tests; the second time element and the answer must be ignored.
DETAIL = """<div id="content"><div><div class="inner-content clearfix">
  <div id="question-header"><h1><a href="/questions/1">Disk <b>full</b> &lt;now&gt;</a></h1></div>
  <div class="d-flex fw-wrap pb8 mb16 bb bc-black-200">
    <div><time datetime="2023-12-01T10:20:30">asked</time></div>
    <div><time datetime="2023-12-02T00:00:00">must be ignored</time></div>
  </div>
  <div id="question"><div class="post-layout"><div class="postcell post-layout--right">
    <div class="s-prose js-post-body"><p>No  space 1 < 2<br>left\r\n<p>unclosed</div>
    <div class="mt24 mb12"><div><div><ul><li><a>disk</a></li><li><a>c<i>++</i></a></li></ul></div></div></div>
  </div></div></div>
  <div id="answers"><div class="s-prose js-post-body"><p>must be ignored</p></div></div>
</div></div></div>"""

T0 = dt.datetime(2024, 12, 1, 0, 0, 0)


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string")


def test_cards_of_listing(spark):
    df = pages(spark, [(1, "https://qa.example.com/questions?tab=newest&page=1", T0, 200, LISTING), (2, "https://qa.example.com/questions?page=2", T0, 429, "Too many")])
    rows = sorted(extract.extract_listing_cards(df).collect(), key=lambda r: (r["page_id"], r["position"]))
    assert [(r["position"], r["href"], r["views"], r["num_answer"], r["votes"], r["solved"]) for r in rows] == [
        (0, "/questions/1/disk?b=2&a=1#answer-9", "1.2k", "3", "-2", True),
        (1, None, None, None, None, False),
        (2, "https://other.example/questions/2", "7", "0", None, False),
    ]


def test_details_of_question_page(spark):
    df = pages(spark, [(9, "https://qa.example.com/questions/1", T0, 200, DETAIL), (10, "https://qa.example.com/questions/3", T0, 404, "gone")])
    rows = extract.extract_question_details(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["title"] == "Disk " and r["time"] == "2023-12-01T10:20:30" and r["category"] == ["disk", "c", "++"]
    assert r["content"].startswith('<div class="s-prose js-post-body"><p>No  space 1 < 2<br>left\r\n<p>unclosed')
    assert "must be ignored" not in r["content"]


def test_details_of_page_without_parts(spark):
    df = pages(spark, [(11, "https://qa.example.com/questions/4", T0, 200, "<html><body><p>broken <div>")])
    r = extract.extract_question_details(df).collect()[0]
    assert (r["title"], r["content"], r["time"], r["category"]) == (None, None, None, [])


def test_url_helpers(spark):
    cases = [
        ("https://qa.example.com/questions?tab=newest&page=1", "/questions/1#x", "https://qa.example.com/questions/1#x"),
        ("https://qa.example.com/a/b?x=1", "c/d", "https://qa.example.com/a/c/d"),
        ("https://qa.example.com/a/b?x=1", "?y=2", "https://qa.example.com/a/b?y=2"),
        ("https://qa.example.com/a/b", "//cdn.example.com/z", "https://cdn.example.com/z"),
        ("https://qa.example.com/a/b", "HTTP://Other.example/Q", "HTTP://Other.example/Q"),
        ("https://qa.example.com/a/b#f", "", "https://qa.example.com/a/b"),
    ]
    df = spark.createDataFrame(cases, "base string, href string, expected string")
    for r in df.select(resolve_url("base", "href").alias("got"), "expected").collect():
        assert r["got"] == r["expected"]
    urls = spark.createDataFrame(
        [("HTTPS://QA.Example.com/questions/1?b=2&a=1#answer-3", "https://qa.example.com/questions/1?a=1&b=2"),
         ("https://qa.example.com/questions/1?a=1&b=2", "https://qa.example.com/questions/1?a=1&b=2"),
         ("https://qa.example.com/q?a=2&a=1", "https://qa.example.com/q?a=1&a=2"),
         ("https://qa.example.com/q?", "https://qa.example.com/q")],
        "url string, expected string",
    )
    for r in urls.select(canonical_url("url").alias("got"), "expected").collect():
        assert r["got"] == r["expected"]
    hosts = spark.createDataFrame([("https://u@QA.example.com:8080/x",), ("/relative",)], "url string")
    assert [r[0] for r in hosts.select(host_of("url")).collect()] == ["qa.example.com", None]


def test_host_filter_keeps_subdomains(spark):
    df = spark.createDataFrame(
        [("https://qa.example.com/l", "https://qa.example.com/q"), ("https://qa.example.com/l", "https://m.qa.example.com/q"),
         ("https://qa.example.com/l", "https://evilqa.example.com/q"), ("https://qa.example.com/l", "mailto:x")],
        "url string, link string",
    )
    assert [r["link"] for r in links.filter_allowed_host(df).collect()] == ["https://qa.example.com/q", "https://m.qa.example.com/q"]


def test_pages_to_questions_end_to_end(spark):
    listing_rows = [
        (1, "https://qa.example.com/questions?tab=newest&page=1", T0, 200, LISTING),
        # a later re-fetch of the same listing page with higher views: the earlier card wins
        (2, "https://qa.example.com/questions?tab=newest&page=1", T0 + dt.timedelta(days=1), 200, LISTING.replace("1.2k", "9.9k")),
    ]
    detail_rows = [
        (9, "https://qa.example.com/questions/1/disk?a=1&b=2", T0 + dt.timedelta(hours=1), 200, DETAIL),
        (8, "https://qa.example.com/questions/1/disk?b=2&a=1", T0 + dt.timedelta(hours=2), 200, DETAIL.replace("disk", "later")),
        (7, "https://qa.example.com/questions/1/disk?b=2&a=1", T0, 429, "rate limited"),
    ]
    cards = extract.extract_listing_cards(pages(spark, listing_rows))
    details = extract.extract_question_details(pages(spark, detail_rows))
    rows = links.pages_to_questions(cards, details).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["url"] == "https://qa.example.com/questions/1/disk?a=1&b=2"
    assert (r["views"], r["num_answer"], r["votes"], r["solved"]) == ("1.2k", "3", "-2", "true")
    assert r["category"] == ["disk", "c", "++"] and r["time"] == "2023-12-01T10:20:30"


def test_tree_builder_edge_cases():
    from qalake.functions.html import compile_selector, first_text, outer_html, parse_html, select

    page = (
        "<div id=a><!-- <p>not a tag</p> --><script>if (a < b && c > d) { x('</div>') }</script>"
        "<p class='x y'>one<p>two</span></div>"
        "<div\xa0class=\"s-prose\xa0js-post-body\"><b>no class</b></div>"
        "<div title=it's\nclass=\"s-prose\tjs-post-body\"><b>kept</b></div>"
        "<a href=\"/q?a=1&amp;b=2\" HREF=dup>t</a><img src=x><p>1 < 2 &lt; 3"
    )
    root = parse_html(page)
    a = select(root, compile_selector("#a"))[0]
    assert [e.tag for e in a.elements()] == ["script", "p", "p"]
    assert a.elements()[0].texts() == ["if (a < b && c > d) { x('</div>') }"]
    assert first_text(select(root, compile_selector("p.x"))[0]) == "one"
    body = select(root, compile_selector("div.s-prose.js-post-body"))
    assert [outer_html(page, e) for e in body] == ["<div title=it's\nclass=\"s-prose\tjs-post-body\"><b>kept</b></div>"]
    link = select(root, compile_selector("a"))[0]
    assert link.attrs["href"] == "/q?a=1&b=2"
    assert select(root, compile_selector("p"))[-1].texts() == ["1 < 2 < 3"]


def test_markup_left_open_is_read_once():
    import time

    from qalake.functions.html import parse_html

    started = time.perf_counter()
    for piece in ("<a title=\"x y ", "<a title='", "<!x ", "</x ", "<a b ", "<a b='' c="):
        parse_html(piece * 50_000)
    assert time.perf_counter() - started < 20  # reading on from every '<' would take minutes


def test_large_pages_are_handled_a_few_at_a_time():
    import pyarrow as pa

    page = "<p>" + "x" * (1 << 20)
    pages = [{"page_id": k, "url": "u", "fetched_at": dt.datetime(2024, 1, 1), "html": page} for k in range(12)]
    batches = list(extract._details_batches([pa.RecordBatch.from_pylist(pages)]))
    assert [k for b in batches for k in b.column("page_id").to_pylist()] == list(range(12))
    assert max(b.num_rows for b in batches) <= 4


def test_only_elements_with_the_name_have_their_attributes_read():
    from qalake.functions.html import compile_selector, parse_html, select

    # Made-up page: one of its two matches writes the name with an entity.
    page = "<i class=x title=y>" * 50 + "<div id=box><b class='a b'>1</b><b class='&#97; b'>2</b><b class=b>3</b></div>"
    root = parse_html(page)
    assert [b.texts() for b in select(root, compile_selector("#box > b.a"))] == [["1"], ["2"]]
    assert not [e for e in root.descendants() if e.tag == "i" and e._attrs is not None]


def test_selectors_on_elements_within_their_own_kind():
    from qalake.functions.html import compile_selector, parse_html, select

    root = parse_html("<div id=1><div id=2><p id=3></p></div><p id=4></p></div><p id=5></p>")
    ids = lambda selector, context=root: [e.attrs["id"] for e in select(context, compile_selector(selector))]
    assert ids("div p") == ["3", "4"]  # each once, though 3 lies in two of them
    assert ids("div > p") == ["3", "4"]  # in the page's order, not by parent
    assert ids("div > p", root.elements()[0]) == ["3"]
    assert ids("ul p") == []


def test_parsed_pages_are_freed_without_the_garbage_collector():
    import gc

    from qalake.functions.html import compile_selector, parse_html, select_first

    gc.collect()
    gc.disable()
    try:
        assert select_first(parse_html(LISTING), compile_selector("#questions")).texts()
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_ends_of_elements_on_damaged_pages():
    from qalake.functions.html import outer_html, parse_html

    # Made-up damage: stray end tags, elements left open, and a script without an end.
    page = "a</i><p>b<p>c<div><b>d</div>e</b></p>f<br>&lt;<ul><li>g<li>h</ul><em>i<script>&lt;</em>"
    root = parse_html(page)
    assert [outer_html(page, e) for e in root.descendants()] == [
        "<p>b", "<p>c<div><b>d</div>e</b></p>", "<div><b>d</div>", "<b>d", "<br>",
        "<ul><li>g<li>h</ul>", "<li>g", "<li>h", "<em>i<script>&lt;</em>", "<script>&lt;</em>",
    ]
    assert root.texts() == ["a", "b", "c", "d", "e", "f", "<", "g", "h", "i", "&lt;</em>"]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_host_check_works_out_a_link_only_a_few_times(spark):
    cards = extract.extract_listing_cards(pages(spark, [(1, "https://qa.example.com/questions", T0, 200, LISTING)]))
    assert plan_of(links.followed_cards(cards)).count("RLIKE(href") <= 4  # one is the link itself


def test_null_checks_do_not_work_out_canonical_urls(spark):
    urls = spark.range(3).selectExpr("nullif(concat('https://qa.example.com/q?b=', id), 'https://qa.example.com/q?b=1') as url").cache()
    known = urls.where(canonical_url("url").isNotNull())
    assert "regexp_extract" not in plan_of(known)
    assert known.count() == 2


def test_hosts_of_odd_links(spark):
    site = "https://qa.example.com/l"
    cases = [
        (site, None, False), (None, "https://qa.example.com/q", False), (None, None, False), ("", "", False), ("/l", "/q", False),
        ("https:///l", "https:///q", False), (site, "https://:80/q", False), (site, "https:///q", False), (site, ".qa.example.com", False),
        (site, "HTTPS://u@QA.Example.com:8080/q", True), (site, "//qa.example.com", True), (site, "https://.qa.example.com/q", True),
        (site, "https://example.com/q", False), ("https://:80/l", "https://x./q", False), (site, "https://qa.example.com/q#a\nb", False),
    ]
    df = spark.createDataFrame([(*c, k) for k, c in enumerate(cases)], "url string, link string, kept boolean, k int")
    assert {r["k"] for r in links.filter_allowed_host(df).collect()} == {k for k, c in enumerate(cases) if c[2]}
