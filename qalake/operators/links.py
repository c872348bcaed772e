"""From question cards to question records: follow, de-duplicate and join links.

The crawler follows each card's link once per run, only when it is a
site-relative question link on the crawled host, and pairs the card's counters
with the fields of the question page.  Here that control flow becomes a plan:
filter → resolve → host check → one card per canonical link → one page per
canonical link → inner join.  Both sides are reduced to one row per key with a
partially aggregated `min(struct(...))` before the join, so a hot site or a
much re-fetched page never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.functions.urls import canonical_url, host_of, resolve_url
from qalake.sources.index import solved_text

QUESTION_PREFIX = "/questions"


def resolve_card_links(cards: DataFrame) -> DataFrame:
    """Cards with a link, plus `link`: the href made absolute against the page url."""
    return cards.where(F.col("href").isNotNull()).withColumn("link", resolve_url("url", "href"))


def filter_question_links(cards: DataFrame, prefix: str = QUESTION_PREFIX) -> DataFrame:
    """Cards whose href starts with the site-relative question prefix (case-sensitive)."""
    return cards.where(F.col("href").startswith(prefix))


def filter_allowed_host(links: DataFrame) -> DataFrame:
    """Links whose host is the listing page's host or one of its subdomains.

    Each host stands in the condition once: Spark puts the whole expression of `link` in its place.
    """
    site, target = host_of("url"), host_of("link")
    return links.where(F.concat(F.lit("."), target).endswith(F.concat(F.lit("."), site)))


def followed_cards(cards: DataFrame) -> DataFrame:
    """Cards the crawler follows, with `canonical`: the canonical form of the link."""
    followed = filter_allowed_host(resolve_card_links(filter_question_links(cards)))
    return followed.withColumn("canonical", canonical_url("link"))


def dedupe_card_links(cards: DataFrame) -> DataFrame:
    """One card per canonical link: the one on the earliest fetched page, then the
    smallest page_id, then the smallest position.

    Returns `canonical` and `card`, a struct with the chosen card's page
    (fetched_at, page_id, url), position and counters.
    """
    card = F.struct(
        "fetched_at",
        "page_id",
        "position",
        F.col("url").alias("page_url"),
        "views",
        "num_answer",
        "votes",
        "solved",
    )
    return followed_cards(cards).groupBy("canonical").agg(F.min(card).alias("card"))


def once_per_page(cards: DataFrame) -> DataFrame:
    """Followed cards less those whose link stands higher up on the same listing page.

    Cards come straight from `extract_listing_cards`, which keeps a page's cards together and in
    order, so this needs no grouping and works on streams.
    """

    def first_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, seen = None, set()
        for batch in batches:
            new = []
            for page_id, link in zip(batch.column("page_id").to_pylist(), batch.column("canonical").to_pylist()):
                if page_id != page:
                    page, seen = page_id, set()
                new.append(link not in seen)
                seen.add(link)
            yield batch.filter(pa.array(new, pa.bool_()))

    return cards.mapInArrow(first_ones, cards.schema)


DETAIL_FIELDS = ("title", "content", "time", "category")


def first_detail_pages(details: DataFrame, fields: tuple[str, ...] = DETAIL_FIELDS) -> DataFrame:
    """One question page per canonical url: the earliest fetch, then the smallest page_id.

    `fields` names what `detail` carries besides; with none, the pages need not be parsed.
    """
    page = F.struct("fetched_at", "page_id", *fields)
    return (
        details.withColumn("canonical", canonical_url("url"))
        .groupBy("canonical")
        .agg(F.min(page).alias("detail"))
    )


def join_cards_details(cards: DataFrame, details: DataFrame, fields: tuple[str, ...] = DETAIL_FIELDS) -> DataFrame:
    """Pairs of chosen card and chosen question page per canonical link (inner join)."""
    return dedupe_card_links(cards).join(first_detail_pages(details, fields), "canonical", "inner")


def questions_from_pairs(pairs: DataFrame) -> DataFrame:
    """url, the eight raw fields, and the chosen card's listing page url."""
    return pairs.select(
        F.col("canonical").alias("url"),
        F.col("detail.title").alias("title"),
        F.col("detail.content").alias("content"),
        F.col("detail.time").alias("time"),
        F.col("detail.category").alias("category"),
        F.col("card.views").alias("views"),
        F.col("card.num_answer").alias("num_answer"),
        F.col("card.votes").alias("votes"),
        solved_text(F.col("card.solved")).alias("solved"),
        F.col("card.page_url").alias("listing_url"),
    )


def pages_to_questions(cards: DataFrame, details: DataFrame) -> DataFrame:
    """The whole extraction, from extracted cards and details to raw question records."""
    return questions_from_pairs(join_cards_details(cards, details))
