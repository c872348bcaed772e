"""Crawl bookkeeping: the site manifest, what is left to fetch, crawl health, and
the table of current question-page versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.functions.urls import canonical_url, host_of


def clean_manifest(raw: DataFrame) -> DataFrame:
    """Typed manifest rows from the hand-kept site list.

    num_page is trimmed of spaces and read as an int when it is a plain decimal
    integer, else null; empty status and name become null.
    """
    pages = F.trim(F.col("num_page"))
    return raw.select(
        "link",
        F.when(pages.rlike("^[+-]?[0-9]+$"), pages.try_cast("int")).alias("num_page"),
        F.when(F.col("status") != "", F.col("status")).alias("status"),
        F.when(F.col("name") != "", F.col("name")).alias("name"),
    )


def expand_manifest(manifest: DataFrame) -> DataFrame:
    """One row per listing page to fetch: link, page (1..num_page) and url.

    Sites with a null or non-positive page count give nothing; the filter runs
    first because `sequence(1, 0)` would count down.
    """
    return (
        manifest.where(F.col("num_page") >= 1)
        .select("link", F.explode(F.sequence(F.lit(1), F.col("num_page"))).alias("page"))
        .select("link", "page", F.concat("link", F.lit("&page="), F.col("page").cast("string")).alias("url"))
    )


def page_urls(sites: DataFrame, start: int, end: int, link_col: str = "link") -> DataFrame:
    """Listing urls `{link}&page={p}` for every site and every p from start to end, both included.

    An empty range (end < start) gives nothing instead of counting down.
    """
    if end < start:
        return sites.sparkSession.createDataFrame([], "link string, page int, url string")
    pages = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("page")
    return sites.select(F.col(link_col).alias("link"), pages).select(
        "link", "page", F.concat("link", F.lit("&page="), F.col("page").cast("string")).alias("url")
    )


def pending_listing_urls(expanded: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Manifest urls with no successful (status 200) fetch yet."""
    done = listing_pages.where(F.col("status") == 200).select("url").distinct()
    return expanded.join(done, "url", "left_anti").select("link", "page", "url")


def pending_question_urls(chosen_links: DataFrame, question_pages: DataFrame) -> DataFrame:
    """Followed canonical links whose page was never fetched with 200 or 404."""
    done = question_pages.where(F.col("status").isin(200, 404)).select(canonical_url("url").alias("canonical")).distinct()
    return chosen_links.select("canonical").join(done, "canonical", "left_anti").select(
        F.col("canonical").alias("url"), host_of("canonical").alias("host")
    )


def fetch_status_report(listing_pages: DataFrame, question_pages: DataFrame) -> DataFrame:
    """Fetches per (host, page kind, HTTP status): count, distinct urls, first and last fetch."""
    fetches = listing_pages.select("url", "status", "fetched_at", F.lit("listing").alias("kind")).unionByName(
        question_pages.select("url", "status", "fetched_at", F.lit("question").alias("kind"))
    )
    return (
        fetches.withColumn("host", host_of("url"))
        .groupBy("host", "kind", "status")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_distinct("url").alias("pages"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def latest_versions(details: DataFrame) -> DataFrame:
    """One row per canonical url: the fetch with the latest fetched_at, then the larger page_id."""
    version = F.struct("fetched_at", "page_id", "title", "time", "category")
    keyed = details.select(canonical_url("url").alias("url"), version.alias("v"))
    return keyed.groupBy("url").agg(F.max("v").alias("v")).select(
        "url", "v.page_id", "v.fetched_at", "v.title", "v.time", "v.category"
    )


def merge_latest(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert current versions: new keys are inserted, a newer fetch replaces an older one.

    `updates` has the shape of `latest_versions`.  The merge is a max over
    (fetched_at, page_id) per key, so it is order-independent and idempotent:
    merging the same batch twice changes nothing.
    """
    rows = updates if target is None else target.unionByName(updates)
    version = F.struct("fetched_at", "page_id", "title", "time", "category")
    return rows.groupBy("url").agg(F.max(version).alias("v")).select(
        "url", "v.page_id", "v.fetched_at", "v.title", "v.time", "v.category"
    )


def newer_versions(target: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows of `updates` with new keys or a newer fetch than `target` has; both shaped like `latest_versions`."""
    known = target.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("known"))
    newer = F.col("known").isNull() | (F.struct("fetched_at", "page_id") > F.col("known"))
    return updates.join(known, "url", "left").where(newer).drop("known")


def page_fetches(details: DataFrame) -> DataFrame:
    """What the edit history needs of each fetch of a question page, under its canonical url."""
    return details.select(
        canonical_url("url").alias("url"), "page_id", "fetched_at", "title", "time", "category", "body_digest"
    )


def page_versions(fetches: DataFrame) -> DataFrame:
    """Each version of a question page with the time it was valid.

    A fetch opens a version when its title, time, tags or body text differ from those of the fetch
    before it (by fetched_at, then page_id), or when there is none before it.  Repeated rows count once.
    """
    by_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    shown = F.struct("title", "time", "category", "body_digest")
    opening = (
        fetches.distinct()
        .withColumn("opens", F.coalesce(~shown.eqNullSafe(F.lag(shown).over(by_time)), F.lit(True)))
        .where("opens")
    )
    return opening.select(
        "url",
        F.row_number().over(by_time).alias("version"),
        "page_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
        "title",
        "time",
        "category",
    )


def recrawl_schedule(fetches: DataFrame, deleted: DataFrame) -> DataFrame:
    """When to fetch each question page again, from how often fetched pages turned out to be edited.

    `fetches` are good fetches as of `page_fetches`, `deleted` the urls and times (`fetched_at`,
    `page_id`) of pages found deleted.  A page waits the longer the fewer edits its fetches showed in
    the longer time; the mean time until an edit over all pages stands in for one more edit, so pages
    fetched once wait just that long.  Without any edit at all there is no estimate.
    """
    versions = page_versions(fetches).groupBy("url").agg((F.count("*") - 1).alias("changes"))
    seconds = lambda a: F.unix_micros(F.col(a).cast("timestamp")) / 1e6
    seen = fetches.groupBy("url").agg(F.min("fetched_at").alias("first"), F.max(F.struct("fetched_at", "page_id")).alias("last"))
    pages = seen.join(versions, "url").withColumn("last_at", F.col("last.fetched_at")).withColumn("days", (seconds("last_at") - seconds("first")) / 86400)
    total = pages.agg(F.sum("days").alias("days"), F.sum("changes").alias("changes")).first()
    mean = F.lit(total["days"] / total["changes"] if total["changes"] else None).cast("double")
    gone = deleted.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("gone"))
    waiting = pages.join(gone, "url", "left").where(F.col("gone").isNull() | (F.col("gone") < F.col("last")))
    wait = (F.col("days") + mean) / (F.col("changes") + 1)
    due = F.expr("last_at + make_dt_interval(0, 0, 0, cast(wait_days * 86400 as decimal(18, 6)))")
    return waiting.withColumn("wait_days", wait).select("url", "changes", "days", "wait_days", due.alias("due"))


#: A pause in a site's fetches that ends a crawl session, in hours.
PAUSE_HOURS = 6


def fetches_by_hour(pages: DataFrame) -> DataFrame:
    """Per host and hour: first and last fetch, and how many were made, good (200) and rate-limited (429).

    Fetches of one hour belong to one session, so these few rows stand for all of them.
    """
    hosted = pages.select(host_of("url").alias("host"), "fetched_at", "status").where(F.col("host").isNotNull())
    return hosted.groupBy("host", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("fetches"),
        F.count_if(F.col("status") == 200).alias("good"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
    ).drop("hour")


def crawl_sessions(hours: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Each host's crawl sessions from rows of `fetches_by_hour`, in any order and cut in any way."""
    counts = ["fetches", "good", "rate_limited"]
    whole = hours.groupBy("host", F.date_trunc("hour", "started_at").alias("hour")).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in counts]
    )
    by_time = Window.partitionBy("host").orderBy("started_at")
    pause = F.col("started_at") - F.lag("ended_at").over(by_time) > F.expr(f"make_dt_interval(0, {pause_hours})")
    numbered = whole.withColumn("starts", F.coalesce(pause, F.lit(True)).cast("int")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("host", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in counts]
    ).drop("session")


def site_progress(manifest: DataFrame, listing_pages: DataFrame, question_pages: DataFrame) -> DataFrame:
    """Per manifest site: listing pages planned, fetched with 200, still pending, and good question pages.

    Every input is reduced to distinct urls (partial aggregation) before it is
    joined, so a site or url fetched many times is counted once and never
    lands whole in one task.
    """
    planned = expand_manifest(manifest)
    done = listing_pages.where(F.col("status") == 200).select("url").distinct().withColumn("done", F.lit(1))
    listing = (
        planned.join(done, "url", "left")
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("planned_pages"), F.count("done").alias("fetched_pages"))
    )
    questions = (
        question_pages.where(F.col("status") == 200)
        .select(host_of("url").alias("host"), canonical_url("url").alias("page"))
        .distinct()
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("question_pages"))
    )
    sites = manifest.select("link", host_of("link").alias("host"), "status")
    return (
        sites.join(listing, "link", "left")
        .join(questions, "host", "left")
        .select(
            "link",
            "host",
            "status",
            F.coalesce("planned_pages", F.lit(0)).alias("planned_pages"),
            F.coalesce("fetched_pages", F.lit(0)).alias("fetched_pages"),
            (F.coalesce("planned_pages", F.lit(0)) - F.coalesce("fetched_pages", F.lit(0))).alias("pending_pages"),
            F.coalesce("question_pages", F.lit(0)).alias("question_pages"),
        )
    )


# Shard file names: SITE-START-END.json, or .json.tmp while still being written.
SHARD_NAME = "^(.+)-([0-9]+)-([0-9]+)[.]json([.]tmp)?$"


def shard_coverage(manifest: DataFrame, shard_names: DataFrame) -> DataFrame:
    """Per manifest site: listing pages planned, covered by finished shard files, and missing.

    `shard_names` holds one row per shard file (`shard`).  Covered pages are the
    distinct pages of finished shards' ranges that fall inside 1..num_page; the
    work grows with the number of files and planned pages, not with lines.
    """
    named = shard_names.where(F.col("shard").rlike(SHARD_NAME)).select(
        F.regexp_extract("shard", SHARD_NAME, 1).alias("site"),
        F.regexp_extract("shard", SHARD_NAME, 2).cast("int").alias("start"),
        F.regexp_extract("shard", SHARD_NAME, 3).cast("int").alias("end"),
        (F.regexp_extract("shard", SHARD_NAME, 4) == "").alias("finished"),
    )
    sites = manifest.select("link", F.substring_index(host_of("link"), ".", 1).alias("site"), "num_page")
    files = named.groupBy("site").agg(
        F.count(F.when(F.col("finished"), 1)).alias("finished_shards"),
        F.count(F.when(~F.col("finished"), 1)).alias("unfinished_shards"),
    )
    bounded = named.where("finished").join(sites.select("site", "num_page"), "site").select(
        "site", F.greatest(F.col("start"), F.lit(1)).alias("lo"), F.least(F.col("end"), F.coalesce(F.col("num_page"), F.lit(0))).alias("hi")
    )
    covered = (
        bounded.where(F.col("hi") >= F.col("lo"))
        .select("site", F.explode(F.sequence("lo", "hi")).alias("page"))
        .distinct()
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("covered_pages"))
    )
    planned = F.greatest(F.coalesce(F.col("num_page"), F.lit(0)), F.lit(0))
    return (
        sites.join(files, "site", "left")
        .join(covered, "site", "left")
        .select(
            "link",
            "site",
            planned.alias("planned_pages"),
            F.coalesce("covered_pages", F.lit(0)).cast("bigint").alias("covered_pages"),
            (planned - F.coalesce("covered_pages", F.lit(0))).cast("bigint").alias("missing_pages"),
            F.coalesce("finished_shards", F.lit(0)).cast("bigint").alias("finished_shards"),
            F.coalesce("unfinished_shards", F.lit(0)).cast("bigint").alias("unfinished_shards"),
        )
    )
