"""Batch jobs over the stored crawl: manifest, page extraction, follow-up lists,
health reports, and the crawler's two outputs (shards and topic)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.text import parse_count
from qalake.functions.urls import canonical_url, host_of, query_arg
from qalake.operators import crawl, extract, links, sync
from qalake.schemas import MANIFEST, QUESTION_FIELDS
from qalake.session import new_run_dir, stored
from qalake.sources import topic
from qalake.sources.tables import finished_outputs, read_table

# Listing pages per shard: the file crawler writes one shard per 1,000 listing pages.
PAGES_PER_SHARD = 1000


def listing_pages(spark, tables_dir):
    return read_table(spark, tables_dir, "listing_pages")


def question_pages(spark, tables_dir):
    return read_table(spark, tables_dir, "question_pages")


# --- the manifest -------------------------------------------------------------------------


def scan_site_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept site list with typed page counts."""
    return crawl.clean_manifest(read_table(spark, tables_dir, "qa_sites"))


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """The site list as the CSV file it is kept in (header link,num_page,status,name)."""
    raw = spark.read.schema(MANIFEST).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return crawl.clean_manifest(raw)


def expand_site_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing-page urls the crawler must fetch."""
    return crawl.expand_manifest(scan_site_manifest(spark, tables_dir))


def pending_listing_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest listing pages not yet fetched successfully."""
    return crawl.pending_listing_urls(expand_site_manifest(spark, tables_dir), listing_pages(spark, tables_dir))


def site_crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site of the manifest: listing pages planned, fetched, pending, and good question pages."""
    return crawl.site_progress(
        scan_site_manifest(spark, tables_dir), listing_pages(spark, tables_dir), question_pages(spark, tables_dir)
    )


def shard_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: listing pages planned by the manifest, covered by finished shard files, and missing."""
    names = read_table(spark, tables_dir, "shard_lines").select("shard").distinct()
    return crawl.shard_coverage(scan_site_manifest(spark, tables_dir), names)


# --- extraction -----------------------------------------------------------------------------


def cards(spark, tables_dir):
    return extract.extract_listing_cards(listing_pages(spark, tables_dir))


def details(spark, tables_dir):
    return extract.extract_question_details(question_pages(spark, tables_dir))


def extract_listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per question card of every stored listing page."""
    return cards(spark, tables_dir).select("page_id", "position", "href", "views", "num_answer", "votes", "solved")


def extract_question_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, body, time and tags of every good question page."""
    return details(spark, tables_dir).select("page_id", "url", "title", "content", "time", "category")


def resolve_card_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card links made absolute against their listing page."""
    return links.resolve_card_links(cards(spark, tables_dir)).select("page_id", "position", F.col("link").alias("url"))


def filter_question_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose link is a site-relative question link."""
    return links.filter_question_links(cards(spark, tables_dir)).select("page_id", "position", "href")


def filter_allowed_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved card links that stay on the site's host or its subdomains."""
    resolved = links.resolve_card_links(cards(spark, tables_dir))
    return links.filter_allowed_host(resolved).select("page_id", "position", F.col("link").alias("url"))


def dedupe_card_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chosen card per canonical question link."""
    return links.dedupe_card_links(cards(spark, tables_dir)).select(
        F.col("canonical").alias("url"), "card.page_id", "card.position"
    )


def join_cards_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each followed link paired with its first good question page, whose HTML is not read."""
    good = question_pages(spark, tables_dir).where(F.col("status") == 200).select("page_id", "url", "fetched_at")
    return links.join_cards_details(cards(spark, tables_dir), good, fields=()).select(
        F.col("canonical").alias("url"),
        F.col("card.page_id").alias("card_page_id"),
        F.col("card.position").alias("card_position"),
        F.col("detail.page_id").alias("detail_page_id"),
    )


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.pages_to_questions(cards(spark, tables_dir), details(spark, tables_dir))


def question_page_versions(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The edit history of all question pages, from the stored log of fetches and the new pages.

    Fetches are appended to the log, each with a digest in place of its body, and the history is
    read from the whole log, so late pages find their place and repeated ones change nothing.
    """
    log = log_dir or new_run_dir(spark, "question_fetches")
    fetches = crawl.page_fetches(extract.extract_question_details(question_pages(spark, tables_dir), body_digest=True))
    fetches.write.mode("append").parquet(log)
    return crawl.page_versions(spark.read.schema(fetches.schema).parquet(log))


def recrawl_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When to fetch each question page again; pages found deleted at last are left out."""
    pages = question_pages(spark, tables_dir)
    fetches = stored(crawl.page_fetches(extract.extract_question_details(pages, body_digest=True)), "fetches")
    deleted = pages.where(F.col("status") == 404).select(canonical_url("url").alias("url"), "fetched_at", "page_id")
    return crawl.recrawl_schedule(fetches, deleted)


def republish_lost_questions(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    topic_name: str = "question_feed",
    path: str | None = None,
) -> DataFrame:
    """Publish the crawled questions that never reached the topic, and return them.

    The crawler doesn't repeat a failed publish.  Malformed messages count for no question.
    """
    messages = read_table(spark, tables_dir, "topic_messages")
    arrived = topic.decode_messages(messages.where(~topic.malformed(messages)), keep=())
    lost = stored(sync.lost_questions(questions(spark, tables_dir), arrived), "lost_questions")
    topic.publish_messages(topic.encode_messages(lost), fmt, options or {}, path=path or new_run_dir(spark, "republished"), topic=topic_name)
    return lost


def pages_to_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole extraction: stored pages to raw question records."""
    return questions(spark, tables_dir).select("url", *QUESTION_FIELDS)


def pending_question_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followed question links whose page has not been fetched yet."""
    chosen = links.dedupe_card_links(cards(spark, tables_dir))
    return crawl.pending_question_urls(chosen, question_pages(spark, tables_dir))


def site_question_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted questions per site: total, solved, untagged and summed views."""
    q = questions(spark, tables_dir)
    return q.groupBy(host_of("url").alias("site")).agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.when(F.col("solved") == "true", 1)).alias("solved"),
        F.count(F.when(F.coalesce(F.size("category") == 0, F.lit(True)), 1)).alias("untagged"),
        F.sum(parse_count(F.col("views"))).alias("views"),
    )


def crawl_fetch_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches per host, page kind and HTTP status."""
    return crawl.fetch_status_report(listing_pages(spark, tables_dir), question_pages(spark, tables_dir))


#: Merges between two complete tables of current page versions; those between store only what changed.
FOLD_EVERY = 20


def latest_question_pages(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Upsert all good question pages into a table of current versions.

    The target is a folder of merges.  Each adds the pages that are new or newer than the stored
    ones, every `FOLD_EVERY`-th the whole table; readers take the last whole table and what came
    after it.  They never see half a merge, an interrupted one doesn't stand in the way of the
    next, and merging a batch again changes nothing.
    """
    root = target_dir or new_run_dir(spark, "question_versions")
    batch = crawl.latest_versions(details(spark, tables_dir))

    def current(merges: list[str]) -> DataFrame:
        last = max((k for k, path in enumerate(merges) if path.endswith("-whole")), default=0)
        return spark.read.schema(batch.schema).parquet(*merges[last:])

    merges = finished_outputs(spark, f"{root}/v*")
    name = f"{root}/v{len(merges):09d}-{uuid.uuid4().hex}"
    if len(merges) % FOLD_EVERY == 0:
        crawl.merge_latest(current(merges) if merges else None, batch).write.parquet(f"{name}-whole")
    else:
        crawl.newer_versions(current(merges), batch).write.parquet(name)
    table = crawl.merge_latest(None, current(finished_outputs(spark, f"{root}/v*")))
    return table.select("url", "page_id", "fetched_at", "title", "time", "category")


# --- the crawler's outputs -------------------------------------------------------------------


def shard_key(df: DataFrame) -> DataFrame:
    """site (first label of the host) and page_range ('S-E', 1,000 listing pages per shard)."""
    page = query_arg("listing_url", "page").try_cast("int")
    start = F.floor((page - 1) / PAGES_PER_SHARD) * PAGES_PER_SHARD + 1
    return df.withColumns(
        {
            "site": F.substring_index(host_of("url"), ".", 1),
            "page_range": F.concat(start.cast("string"), F.lit("-"), (start + PAGES_PER_SHARD - 1).cast("string")),
        }
    )


def write_shards(records: DataFrame, root: str) -> None:
    """Append records as valid JSON lines under root/site=…/page_range=…; earlier shards stay."""
    typed = records.select(
        "site", "page_range", F.col("url").alias("link"), topic.typed_record(records).alias("r")
    ).select("site", "page_range", "link", "r.*")
    # rebalance keeps each shard's rows together while adaptive execution splits a hot shard
    typed.hint("rebalance", "site", "page_range").write.mode("append").partitionBy("site", "page_range").option(
        "ignoreNullFields", "false"
    ).json(root)


def crawl_pages_to_shards(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The file crawler's output: extracted records appended to shards by site and page range."""
    root = root or new_run_dir(spark, "shards")
    write_shards(shard_key(questions(spark, tables_dir)), root)
    schema = (
        "link string, views string, num_answer string, votes string, solved boolean, title string, "
        "content string, time string, category array<string>, site string, page_range string"
    )
    back = spark.read.schema(schema).json(root)
    return back.select(
        "site",
        "page_range",
        F.col("link").alias("url"),
        *[F.col(f) for f in QUESTION_FIELDS if f != "solved"],
        F.col("solved").cast("string").alias("solved"),
    ).select("site", "page_range", "url", *QUESTION_FIELDS)


def crawl_pages_to_topic(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    topic_name: str = "question_feed",
    path: str | None = None,
) -> DataFrame:
    """The streaming crawler's output: each extracted record published as one keyless message.

    Brokers and topic are parameters.  Without a broker, the messages are
    appended to a folder in the topic's column layout.  Returns what this run published, decoded.
    """
    path, run = path or new_run_dir(spark, "topic"), uuid.uuid4().hex
    messages = topic.encode_messages(questions(spark, tables_dir))
    topic.publish_messages(messages, fmt, options or {}, path=path, topic=topic_name, run=run)
    published = topic.published_messages(spark, fmt, options or {}, run, path=path, topic=topic_name)
    return topic.decode_messages(published, keep=()).select(*QUESTION_FIELDS)
