"""Extraction of question cards and question details from stored pages.

Pages are parsed where they are stored: each Arrow batch of (page_id, url,
html) is turned into extracted rows on the executor, so raw HTML never crosses
a shuffle.  Only the small extracted fields move on to the joins.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.session import ship_package
from qalake.functions.html import compile_selector, first_text, outer_html, parse_html, select, select_first

# Where each field sits on a listing page (one card per question).
CARD = compile_selector(".js-post-summary")
CARD_LINK = compile_selector("div.s-post-summary--content > h3 > a")
# The stats block of a card, and each counter's place relative to that block.
CARD_STATS = compile_selector(".js-post-summary-stats")
STATS_VIEWS = compile_selector("> :nth-child(3) > span.s-post-summary--stats-item-number")
STATS_ANSWERS = compile_selector("> :nth-child(2) > span.s-post-summary--stats-item-number")
STATS_VOTES = compile_selector("> .s-post-summary--stats-item__emphasized > span.s-post-summary--stats-item-number")
STATS_ACCEPTED = compile_selector("> .has-accepted-answer")

# Where each field sits on a question page.
TITLE = compile_selector("#question-header > h1 > a")
ASKED = compile_selector("div.inner-content > div.d-flex.fw-wrap.pb8.mb16.bb.bc-black-200 > div:nth-child(1) > time")
BODY = compile_selector("#question div.postcell > div.s-prose.js-post-body")
TAG_LINKS = compile_selector("#question div.postcell > div.mt24.mb12 > div > div > ul > li > a")

# Page columns carried next to the extracted fields.
PASS_THROUGH = "page_id bigint, url string, fetched_at timestamp_ntz"
CARD_FIELDS = "position int, href string, views string, num_answer string, votes string, solved boolean"
DETAIL_FIELDS = "title string, content string, time string, category array<string>"

_CARD_ARROW = [
    ("position", pa.int32()),
    ("href", pa.string()),
    ("views", pa.string()),
    ("num_answer", pa.string()),
    ("votes", pa.string()),
    ("solved", pa.bool_()),
]
_DETAIL_ARROW = [
    ("title", pa.string()),
    ("content", pa.string()),
    ("time", pa.string()),
    ("category", pa.list_(pa.string())),
]
_CARRIED = ("page_id", "url", "fetched_at")


def cards_of_page(html: str):
    """(href, views, num_answer, votes, solved) of each card, in page order."""
    root = parse_html(html)
    for card in select(root, CARD):
        link = select_first(card, CARD_LINK)
        stats = select(card, CARD_STATS)

        def first_in_stats(steps):
            found = [el for block in stats for el in select(block, steps)]
            return first_text(min(found, key=lambda e: e.start)) if found else None

        yield (
            link.attrs.get("href") if link is not None else None,
            first_in_stats(STATS_VIEWS),
            first_in_stats(STATS_ANSWERS),
            first_in_stats(STATS_VOTES),
            any(select(block, STATS_ACCEPTED) for block in stats),
        )


def text_digest(body):
    """SHA-256 of an element's text nodes, joined; None without an element."""
    return hashlib.sha256("".join(body.texts()).encode("utf-8", "surrogatepass")).hexdigest() if body is not None else None


def details_of_page(html: str, digest: bool = False):
    """(title, content, time, category, body digest) of a question page."""
    root = parse_html(html)
    body = select_first(root, BODY)
    asked = select_first(root, ASKED)
    tags = [t for a in select(root, TAG_LINKS) for t in a.texts()]
    return (
        first_text(select_first(root, TITLE)),
        outer_html(html, body),
        asked.attrs.get("datetime") if asked is not None else None,
        tags,
        text_digest(body) if digest else None,
    )


# Text of the pages handled per output batch, so a large input batch never builds all its rows at once.
BYTES_PER_SLICE = 4 << 20


def _slices(batches):
    for batch in batches:
        pages = max(1, BYTES_PER_SLICE * batch.num_rows // max(1, batch.column("html").nbytes))
        for offset in range(0, batch.num_rows, pages):
            yield batch.slice(offset, pages)


def _cards_batches(batches):
    for batch in _slices(batches):
        rows, values = [], {name: [] for name, _ in _CARD_ARROW}
        for i, html in enumerate(batch.column("html")):
            for position, card in enumerate(cards_of_page(html.as_py() or "")):
                rows.append(i)
                values["position"].append(position)
                for name, value in zip(("href", "views", "num_answer", "votes", "solved"), card):
                    values[name].append(value)
        index = pa.array(rows, pa.int64())
        arrays = [batch.column(c).take(index) for c in _CARRIED]
        arrays += [pa.array(values[name], t) for name, t in _CARD_ARROW]
        yield pa.RecordBatch.from_arrays(arrays, names=list(_CARRIED) + [n for n, _ in _CARD_ARROW])


def _details_batches(batches, digest=False):
    fields = _DETAIL_ARROW + [("body_digest", pa.string())] * digest
    for batch in _slices(batches):
        values = {name: [] for name, _ in fields}
        for html in batch.column("html"):
            for (name, _), value in zip(fields, details_of_page(html.as_py() or "", digest)):
                values[name].append(value)
        arrays = [batch.column(c) for c in _CARRIED]
        arrays += [pa.array(values[name], t) for name, t in fields]
        yield pa.RecordBatch.from_arrays(arrays, names=list(_CARRIED) + [n for n, _ in fields])


def extract_listing_cards(pages: DataFrame) -> DataFrame:
    """One row per question card: the page's page_id, url and fetched_at, then
    position (from 0 per page), href, the three counters as displayed and solved.

    Error pages have no cards, so no status filter is needed.
    """
    ship_package(pages.sparkSession)
    return pages.select(*_CARRIED, "html").mapInArrow(_cards_batches, f"{PASS_THROUGH}, {CARD_FIELDS}")


def extract_question_details(pages: DataFrame, body_digest: bool = False) -> DataFrame:
    """page_id, url, fetched_at, title, body HTML, asked time and tags of each
    good question page (status 200), re-fetches included; on request also
    `body_digest`, a digest of the body's text."""
    good = pages.where(F.col("status") == 200).select(*_CARRIED, "html")
    ship_package(pages.sparkSession)
    fields = f"{PASS_THROUGH}, {DETAIL_FIELDS}" + ", body_digest string" * body_digest
    return good.mapInArrow(partial(_details_batches, digest=body_digest), fields)
