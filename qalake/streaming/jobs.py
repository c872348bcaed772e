"""Streaming jobs on the question topic.

The topic is read with any source that yields the Kafka columns (key, value,
topic, partition, offset, timestamp, timestampType): the Kafka connector on a
cluster, or a folder of such records for replays.  Every job is a Structured
Streaming query with a checkpoint.  It runs to the end of the available input,
or, with `every` (a trigger interval such as "1 minute"), until it is stopped;
the returned DataFrame reads back what the sink committed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalake.functions.urls import canonical_url
from qalake.operators import classify, crawl, extract, links, similar
from qalake.operators.clean import clean_questions, clean_stream_questions, complete, tagged
from qalake.schemas import QUESTION_FIELDS
from qalake.session import new_run_dir, ship_package
from qalake.sources.growing import GrowingShards
from qalake.sources.shards import parse_record_lines
from qalake.sources.tables import finished_outputs, is_directory, table_stream_location
from qalake.sources.topic import decode_messages, decode_value, malformed, read_topic_stream
from qalake.streaming import sinks

CLEAN_MESSAGE = (
    "partition int, offset bigint, title string, content string, time string, category array<string>, "
    "views bigint, num_answer bigint, votes bigint, solved boolean"
)
RAW_MESSAGE = (
    "partition int, offset bigint, title string, content string, time string, category array<string>, "
    "views string, num_answer string, votes string, solved string"
)
CLEAN_LINE = (
    "line_id bigint, title string, content string, time string, category array<string>, "
    "views bigint, num_answer bigint, votes bigint, solved boolean"
)

NUMBERED_LINE = CLEAN_LINE.replace("line_id bigint", "shard string, line_no bigint")


@dataclass
class TopicSource:
    """Where the topic comes from: a format, its options and an optional path.

    With `table` set, `path` is a folder of stored tables and the stream
    replays that table, whichever way it is laid out.
    """

    fmt: str
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    table: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.table is None:
            return read_topic_stream(spark, self.fmt, self.options, self.path)
        path, extra = table_stream_location(spark, self.path, self.table)
        return read_topic_stream(spark, self.fmt, {**self.options, **extra}, path)


def kafka_source(
    servers: str, topic: str, starting_offsets: str = "earliest", messages_per_batch: int = 1_000_000, **extra: str
) -> TopicSource:
    """The live topic through the Kafka connector, from the earliest offset by default.

    A backlog is read as several micro-batches of at most `messages_per_batch` messages.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(messages_per_batch),
        **extra,
    }
    return TopicSource("kafka", opts)


#: Bytes of stored files that one micro-batch reads at most; a single larger file is a batch of its own.
BATCH_BYTES = 1 << 30
#: The same for jobs that write each micro-batch as one file, which takes one task.
ONE_FILE_BYTES = 64 << 20


def _file_limit(files_per_trigger: int | None, batch_bytes: int) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(files_per_trigger)} if files_per_trigger else {"maxBytesPerTrigger": str(batch_bytes)}


def table_source(tables_dir: str, table: str = "topic_messages", files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> TopicSource:
    """A stored copy of the topic (Parquet with the Kafka columns) replayed as a stream.

    A long backlog gives several micro-batches of so many files or, by default, of at most `batch_bytes`.
    """
    return TopicSource("parquet", _file_limit(files_per_trigger, batch_bytes), tables_dir, table)


def folder_source(folder: str, files_per_trigger: int | None = 1, batch_bytes: int = BATCH_BYTES) -> TopicSource:
    """A folder of Parquet files with the Kafka columns, one micro-batch per file by default."""
    return TopicSource("parquet", _file_limit(files_per_trigger, batch_bytes), folder)


# Spark's JSON writer would cut timestamps to milliseconds.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

#: Micro-batches between two stored tag dictionaries.
FOLD_EVERY = 50

# --- transformations (shared by stream and batch) -------------------------------------------


def decode(messages: DataFrame) -> DataFrame:
    return decode_messages(messages)


def stream_clean(messages: DataFrame) -> DataFrame:
    """Decode and clean each message; no row is dropped."""
    return clean_stream_questions(decode_messages(messages))


def message_key(messages: DataFrame) -> F.Column:
    """Resend key: a digest of the value bytes; each null value is its own key."""
    return F.when(
        F.col("value").isNull(),
        F.concat(F.lit("null/"), F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string")),
    ).otherwise(F.sha2(F.col("value"), 256))


# --- jobs ------------------------------------------------------------------------------------


def run_decode(spark: SparkSession, source: TopicSource, root: str, every: str | None = None) -> DataFrame:
    sinks.run_to_end(sinks.start_json(decode(source.read(spark)), root, processing_time=every))
    return sinks.read_json_output(spark, root, RAW_MESSAGE)


def run_clean(spark: SparkSession, source: TopicSource, root: str, files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    stream = stream_clean(source.read(spark))
    sinks.run_to_end(sinks.start_json(stream, root, files_per_batch=files_per_batch, processing_time=every))
    return sinks.read_json_output(spark, root, CLEAN_MESSAGE)


def run_dedupe(spark: SparkSession, source: TopicSource, root: str, every: str | None = None) -> DataFrame:
    """Clean the stream keeping one message per distinct value: the earliest by timestamp, partition and offset.

    Each micro-batch appends its own earliest messages, cleaned, as JSON; readers take the earliest
    per value over all batches.  A late resend with an earlier timestamp therefore still wins, and
    no state is kept between batches.
    """

    def write_earliest(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("timestamp", "partition", "offset", "value")).alias("w")
        rows = batch.withColumn("k", message_key(batch)).groupBy("k").agg(first).select("k", "w.*")
        cleaned = clean_stream_questions(decode_messages(rows, keep=("k", "timestamp", "partition", "offset")))
        cleaned.write.mode("overwrite").option("timestampNTZFormat", MICROSECONDS).json(f"{root}/data/batch={batch_id}")

    sinks.run_to_end(sinks.start_batches(source.read(spark), root, write_earliest, processing_time=every))
    return current_winners(spark, root)


def current_winners(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated table: per value, the earliest message over all batches."""
    written = spark.read.schema(f"k string, timestamp timestamp_ntz, {CLEAN_MESSAGE}").json(f"{root}/data")
    best = F.min(F.struct("timestamp", "partition", "offset", *QUESTION_FIELDS)).alias("b")
    return written.groupBy("k").agg(best).select("b.partition", "b.offset", *[F.col(f"b.{f}") for f in QUESTION_FIELDS])


def run_hourly_arrivals(spark: SparkSession, source: TopicSource, root: str, every: str | None = None) -> DataFrame:
    """Messages per hour of their timestamps, with malformed and complete ones.

    Each micro-batch writes its own counts under its batch id and readers add them up, so messages
    count in their hour however late they come, and a repeated batch counts once.
    """

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.window("timestamp", "1 hour")["start"].alias("hour"),
            malformed(batch).alias("malformed"),
            F.inline(F.array(decode_value(F.col("value")))),
        )
        counts = rows.groupBy("hour").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("malformed").alias("malformed"),
            F.count_if(~F.col("malformed") & complete() & tagged()).alias("complete"),
        )
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    sinks.run_to_end(sinks.start_batches(source.read(spark), root, write_counts, processing_time=every))
    counts = spark.read.schema("hour timestamp_ntz, messages bigint, malformed bigint, complete bigint").parquet(f"{root}/counts")
    return counts.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("messages", "malformed", "complete")])


def question_documents(messages: DataFrame) -> DataFrame:
    """One index document per question of complete, tagged messages: its latest message, cleaned.

    `doc_id` is a digest of title and asked time, which make a question; `version` is the message's
    time in microseconds.
    """
    raw = decode_messages(messages, keep=("timestamp", "partition", "offset")).where(complete() & tagged())
    doc_id = F.sha2(F.to_json(F.struct("title", "time")), 256).alias("doc_id")
    latest = F.max(F.struct("timestamp", "partition", "offset", *QUESTION_FIELDS)).alias("d")
    documents = clean_stream_questions(raw.groupBy(doc_id).agg(latest).select("doc_id", "d.*"))
    return documents.withColumn("version", F.unix_micros(F.col("timestamp").cast("timestamp")))


def run_search_index(
    spark: SparkSession,
    source: TopicSource,
    root: str,
    fmt: str | None = None,
    options: dict[str, str] | None = None,
    index: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load the clean question stream into a search index, one current document per question.

    With `fmt` (a search connector on the classpath), documents go to `index` under their `doc_id`;
    `options` carry its address and credentials and must map the id to `doc_id` and the external
    version to `version`, so an older message never replaces a newer one.  Without it, the index is a
    folder of document versions under ROOT, of which readers take the latest.
    """

    def write_documents(batch: DataFrame, batch_id: int) -> None:
        documents = question_documents(batch)
        if fmt:
            documents.write.format(fmt).options(**(options or {})).mode("append").save(index)
        else:
            documents.write.mode("overwrite").parquet(f"{root}/index/batch={batch_id}")

    sinks.run_to_end(sinks.start_batches(source.read(spark), root, write_documents, processing_time=every))
    fields = ["partition", "offset", *QUESTION_FIELDS]
    if fmt:
        return spark.read.format(fmt).options(**(options or {})).load(index).select("doc_id", *fields)
    versions = spark.read.schema(f"doc_id string, timestamp timestamp_ntz, {CLEAN_MESSAGE}").parquet(f"{root}/index")
    latest = F.max(F.struct("timestamp", *fields)).alias("d")
    return versions.groupBy("doc_id").agg(latest).select("doc_id", *[f"d.{f}" for f in fields])


def run_quarantine(spark: SparkSession, source: TopicSource, root: str, every: str | None = None) -> DataFrame:
    """Clean good messages into ROOT/clean and set malformed ones aside in ROOT/quarantine.

    Both outputs are written per micro-batch under its batch id, behind one
    checkpoint, so a replayed batch rewrites its own folders and nothing twice.
    """
    stream = source.read(spark)
    messages = stream.withColumn("bad", malformed(stream))

    def write_both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(~F.col("bad"))
            clean_stream_questions(decode_messages(good)).write.mode("overwrite").json(f"{root}/clean/batch={batch_id}")
            bad = batch.where(F.col("bad")).select(
                "partition", "offset", "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("raw")
            )
            bad.write.mode("overwrite").option("timestampNTZFormat", MICROSECONDS).json(f"{root}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    sinks.run_to_end(sinks.start_batches(messages, root, write_both, processing_time=every))
    return spark.read.schema("partition int, offset bigint, timestamp timestamp_ntz, raw string").json(
        f"{root}/quarantine"
    ).select("partition", "offset", "timestamp", "raw")


def run_tag_dictionary(spark: SparkSession, source: TopicSource, root: str, every: str | None = None) -> DataFrame:
    """A running dictionary of tags, with how often each was seen.

    A streaming aggregation per tag (combined in each task before the
    shuffle, so a tag on a third of all messages costs one row per task)
    keeps the counts in its state store; each micro-batch writes the tags it
    changed under its batch id, and every `FOLD_EVERY` batches the whole
    dictionary, so that readers need only the updates since then.
    """
    counts = decode(source.read(spark)).select(F.explode("category").alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("seen")
    )

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")
        if (batch_id + 1) % FOLD_EVERY == 0:
            tag_counts(spark, root, batch_id).write.mode("overwrite").parquet(f"{root}/dictionary/batch={batch_id}")

    sinks.run_to_end(sinks.start_batches(counts, root, write_changed, processing_time=every, output_mode="update"))
    return tag_counts(spark, root).select("category")


def tag_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The tag dictionary: each tag seen so far with its latest count.

    Reads the last stored dictionary, of those written before batch `before`, and the updates after it.
    """
    stored = {int(path.rpartition("=")[2]): path for path in finished_outputs(spark, f"{root}/dictionary/batch=*")}
    last = max((batch for batch in stored if before is None or batch < before), default=-1)
    counts = spark.read.schema("category string, seen bigint, batch int").parquet(f"{root}/updates").where(F.col("batch") > last).drop("batch")
    if last >= 0:
        counts = counts.union(spark.read.schema("category string, seen bigint").parquet(stored[last]))
    return counts.groupBy("category").agg(F.max("seen").alias("seen"))


def run_score(spark: SparkSession, source: TopicSource, root: str, model_path: str) -> DataFrame:
    """Predict the first tag of each arriving question with a stored model (loaded once)."""
    model = classify.load(model_path)
    rows = stream_clean(source.read(spark)).where(F.col("content").isNotNull()).select("partition", "offset", "content")
    scored = classify.predict(model, rows).select("partition", "offset", "predicted_tag")
    sinks.run_to_end(sinks.start_json(scored, root))
    return sinks.read_json_output(spark, root, "partition int, offset bigint, predicted_tag string")


def run_suggest_solved(spark: SparkSession, source: TopicSource, root: str, index: str, every: str | None = None) -> DataFrame:
    """Offer each arriving question the indexed ones with the most similar titles."""

    def write_suggestions(batch: DataFrame, batch_id: int) -> None:
        found = similar.similar_questions(stream_clean(batch).select("partition", "offset", "title"), index)
        found.write.mode("overwrite").json(f"{root}/data/batch={batch_id}")

    sinks.run_to_end(sinks.start_batches(source.read(spark), root, write_suggestions, processing_time=every))
    columns = "partition int, offset bigint, rank int, line_id bigint, score double"
    return spark.read.schema(columns).json(f"{root}/data").drop("batch")


def run_resumable_clean(spark: SparkSession, source: TopicSource, root: str, stop_after: int = 1) -> DataFrame:
    """Run the clean stream, stop it after `stop_after` committed batches, restart it to the end."""
    first = sinks.start_json(stream_clean(source.read(spark)), root, processing_time="0 seconds")
    sinks.stop_after_batches(first, stop_after)
    sinks.run_to_end(sinks.start_json(stream_clean(source.read(spark)), root))
    return sinks.read_json_output(spark, root, CLEAN_MESSAGE)


# --- pages as the crawler fetches them ----------------------------------------------------------

PAGES = "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string"
#: A card and a question page belong together if they were fetched within so many days.
PAIR_DAYS = 7
#: Pages that are read after one fetched so many days later may be left out.
LATE_DAYS = 90


def page_stream(spark: SparkSession, tables_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stored listing or question pages as they arrive."""
    path, found = table_stream_location(spark, tables_dir, table)
    return spark.readStream.schema(PAGES).options(**_file_limit(files_per_trigger, BATCH_BYTES), **found).parquet(path)


def run_pages_to_questions(listing: DataFrame, question: DataFrame, root: str, every: str | None = None) -> DataFrame:
    """Pair question cards with question pages as both arrive, whichever comes first.

    A join of two streams: each side's rows wait in its state until the watermark has passed the last
    time at which a partner may have been fetched, and are then forgotten.
    """
    arrival = lambda rows, name: rows.withColumn(name, F.col("fetched_at").cast("timestamp")).withWatermark(name, f"{LATE_DAYS} days")
    cards = links.once_per_page(links.followed_cards(extract.extract_listing_cards(listing)))
    cards = arrival(cards, "card_at").select("card_at", F.col("page_id").alias("card_page_id"), F.col("canonical").alias("url"), "views", "num_answer", "votes", links.solved_text(F.col("solved")).alias("solved"))
    details = arrival(extract.extract_question_details(question), "detail_at")
    details = details.select("detail_at", F.col("page_id").alias("detail_page_id"), canonical_url("url").alias("detail_url"), "title", "content", "time", "category")
    near = F.expr(f"detail_at >= card_at - interval {PAIR_DAYS} days and detail_at <= card_at + interval {PAIR_DAYS} days")
    pairs = cards.join(details, (F.col("url") == F.col("detail_url")) & near)
    columns = ["card_page_id", "detail_page_id", "url", *QUESTION_FIELDS]
    sinks.run_to_end(sinks.start_json(pairs.select(columns), root, processing_time=every))
    kinds = {"card_page_id": "bigint", "detail_page_id": "bigint", "category": "array<string>"}
    return sinks.read_json_output(listing.sparkSession, root, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))


def run_crawl_sessions(pages: DataFrame, root: str, every: str | None = None) -> DataFrame:
    """Each site's crawl sessions, and in ROOT/silences each silence that outlasts a session's longest pause.

    Micro-batches write a row per host and hour; sessions are joined from those when they are read, so
    late pages lengthen or join them as if they had come in time.  A silence is measured against the
    newest fetch of any site and reported once, while it lasts.
    """
    hours = "host string, started_at timestamp_ntz, ended_at timestamp_ntz, fetches bigint, good bigint, rate_limited bigint"
    silences = "host string, silent_since timestamp_ntz, batch bigint"

    def write_hours(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        crawl.fetches_by_hour(batch).write.mode("overwrite").parquet(f"{root}/hours/batch={batch_id}")
        last = spark.read.schema(hours).parquet(f"{root}/hours").groupBy("host").agg(F.max("ended_at").alias("silent_since"))
        newest = last.agg(F.max("silent_since").alias("newest"))
        silent = last.join(F.broadcast(newest), F.col("newest") - F.col("silent_since") > F.expr(f"make_dt_interval(0, {crawl.PAUSE_HOURS})")).drop("newest")
        if batch_id:
            told = spark.read.schema(silences).parquet(f"{root}/silences").where(F.col("batch") < batch_id)
            silent = silent.join(told, ["host", "silent_since"], "left_anti")
        silent.write.mode("overwrite").parquet(f"{root}/silences/batch={batch_id}")

    sinks.run_to_end(sinks.start_batches(pages.select("url", "fetched_at", "status"), root, write_hours, processing_time=every))
    return crawl.crawl_sessions(pages.sparkSession.read.schema(hours).parquet(f"{root}/hours"))


# --- shard files arriving in a landing folder --------------------------------------------------

LANDING_SCHEMA = "line_id bigint, line_no bigint, line string, shard string"


def shard_landing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of shard files as they land: one folder per shard (`shard=NAME`) of JSON-lines
    parts holding line_id, line_no and the stored line."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("basePath", landing)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.json(landing)


def run_shard_ingest(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Clean finished `.json` shards as they land, each file once even across restarts."""
    lines = shard_landing_stream(spark, landing).where(F.col("shard").endswith(".json"))
    cleaned = clean_questions(parse_record_lines(lines, ["line_id"]))
    sinks.run_to_end(sinks.start_json(cleaned, root))
    return sinks.read_json_output(spark, root, CLEAN_LINE)


def run_growing_shards(spark: SparkSession, folder: str, root: str, every: str | None = None) -> DataFrame:
    """Clean the shard files of a folder while the crawler appends to them, each line once.

    The checkpoint holds how far each file was read.  Each micro-batch also writes how many lines
    every file had by then, from which the next one numbers its lines on.
    """
    ship_package(spark)
    spark.dataSource.register(GrowingShards)
    seen = "shard string, lines bigint"

    def write_lines(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(seen).parquet(f"{root}/lines/batch={batch_id - 1}") if batch_id else spark.createDataFrame([], seen)
        batch.persist()
        try:
            blocks = batch.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
            counted = earlier.union(blocks.select("shard", "n")).groupBy("shard").agg(F.sum("lines").alias("lines"))
            counted.write.mode("overwrite").parquet(f"{root}/lines/batch={batch_id}")
            above = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n") + F.coalesce("lines", F.lit(0))
            places = blocks.join(earlier, "shard", "left").select("shard", "block", above.alias("above"))
            lines = batch.join(places, ["shard", "block"]).withColumn("line_no", F.col("above") + F.col("at"))
            cleaned = clean_questions(parse_record_lines(lines, ["shard", "line_no"]))
            cleaned.write.mode("overwrite").json(f"{root}/data/batch={batch_id}")
        finally:
            batch.unpersist()

    lines = spark.readStream.format(GrowingShards.name()).load(folder)
    sinks.run_to_end(sinks.start_batches(lines, root, write_lines, processing_time=every))
    if not is_directory(spark, f"{root}/data"):  # no file had a line yet
        return spark.createDataFrame([], NUMBERED_LINE)
    return spark.read.schema(NUMBERED_LINE).json(f"{root}/data").select("shard", "line_no", *QUESTION_FIELDS)


# --- entry points over the stored topic ------------------------------------------------------


def decode_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every message of the stored topic as a stream, from the earliest offset."""
    return run_decode(spark, table_source(tables_dir), new_run_dir(spark, "decoded_topic"))


def stream_clean_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming clean job over the stored topic; returns what the output holds."""
    return run_clean(spark, table_source(tables_dir), new_run_dir(spark, "stream_clean"))


def stream_clean_to_object_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The streaming clean job with one file per micro-batch under a file-system URI."""
    sinks.apply_env_credentials(spark)
    source = table_source(tables_dir, batch_bytes=ONE_FILE_BYTES)
    return run_clean(spark, source, root or new_run_dir(spark, "object_store"), files_per_batch=1)


def stream_dedupe_resent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming clean job with resent messages dropped."""
    return run_dedupe(spark, table_source(tables_dir), new_run_dir(spark, "stream_dedupe"))


def stream_hourly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the stored topic per hour, to notice a stalled or broken crawler."""
    return run_hourly_arrivals(spark, table_source(tables_dir), new_run_dir(spark, "stream_arrivals"))


def stream_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic's complete questions as documents of a search index kept in a folder."""
    return run_search_index(spark, table_source(tables_dir), new_run_dir(spark, "stream_index"))


def stream_pages_to_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question records while the crawl runs, from the stored listing and question pages read as two streams."""
    pages = [page_stream(spark, tables_dir, table) for table in ("listing_pages", "question_pages")]
    return run_pages_to_questions(*pages, new_run_dir(spark, "stream_pairs"))


def stream_crawl_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each site's crawl runs began and ended and how much they fetched."""
    pages = page_stream(spark, tables_dir, "listing_pages").union(page_stream(spark, tables_dir, "question_pages"))
    return run_crawl_sessions(pages, new_run_dir(spark, "stream_sessions"))


def stream_quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming clean job with malformed messages set aside; returns the quarantine."""
    return run_quarantine(spark, table_source(tables_dir), new_run_dir(spark, "stream_quarantine"))


def stream_tag_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running tag dictionary of the stored topic."""
    return run_tag_dictionary(spark, table_source(tables_dir), new_run_dir(spark, "stream_tags"))


def stream_score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the stored topic with the classifier trained on the shard files."""
    from qalake.plans.classifier import model_dir

    return run_score(spark, table_source(tables_dir), new_run_dir(spark, "stream_scores"), model_dir(spark, tables_dir))


def suggest_solved_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each question on the stored topic, the five solved shard questions with the most similar titles."""
    from qalake.plans.batch import clean_shards

    index = new_run_dir(spark, "title_index")
    similar.index_titles(clean_shards(spark, tables_dir).where("solved"), index)
    return run_suggest_solved(spark, table_source(tables_dir), new_run_dir(spark, "stream_suggestions"), index)
