"""Batch jobs over the shard files and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.functions.render import render_cell
from qalake.functions.tags import first_tag
from qalake.functions.text import parse_count, strip_html_batch, strip_html_stream
from qalake.operators import clean, sync, tags, validate
from qalake.operators.rows import limit_rows, preview_rows
from qalake.operators.tag_groups import group_tags
from qalake.schemas import CLEAN, QUESTION_FIELDS
from qalake.session import new_run_dir, stored
from qalake.sources import shards
from qalake.sources.index import hit_records
from qalake.sources.tables import is_directory, read_table
from qalake.sources.topic import decode_messages

CLEAN_WITH_LINE = "line_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN.fields)

# The shard file a quick look inspects: the page range the file crawler writes by default.
INSPECTED_SHARD_SUFFIX = "-5501-6500.json"


def shard_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_lines")


def index_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_hits")


# --- reading shards ------------------------------------------------------------------------


def scan_shards_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored shard line as line_id plus the eight raw fields (fixed schema)."""
    return shards.scan_shards_typed(shard_lines(spark, tables_dir))


def scan_shards_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored shard line with a schema inferred from the data."""
    return shards.scan_shards_inferred(shard_lines(spark, tables_dir))


def scan_json_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the finished `.json` shards only, with their shard name."""
    return shards.scan_json_folder(shard_lines(spark, tables_dir))


def inspect_json_shard(spark: SparkSession, tables_dir: str, suffix: str = INSPECTED_SHARD_SUFFIX, n: int = 20, truncate: int = 20) -> DataFrame:
    """Quick look at one shard: inferred schema, n lines, long cells shortened."""
    lines = shard_lines(spark, tables_dir).where(F.col("shard").endswith(suffix))
    inferred = shards.scan_shards_inferred(lines)
    picked = inferred.orderBy("line_id").limit(n)
    return picked.select(*[render_cell(F.col(c), truncate).alias(c) for c in inferred.columns if c != "line_id"])


# --- the batch cleaning job ----------------------------------------------------------------


def clean_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean questions of the `.json` shards (the plan, not yet written)."""
    return clean.clean_questions(scan_json_folder(spark, tables_dir)).drop("shard")


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace `path` with JSON lines of `df`; one part file on request.

    `repartition(1)` (not `coalesce(1)`) keeps the upstream work parallel and
    moves only the final rows into the single writer.
    """
    (df.repartition(1) if single_file else df).write.mode("overwrite").json(path)


def clean_shard_questions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch job: clean the shard questions and write them as JSON lines."""
    path = out_dir or new_run_dir(spark, "clean_questions")
    write_json(clean_shards(spark, tables_dir), path)
    return spark.read.schema(CLEAN_WITH_LINE).json(path)


def shard_tag_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct tags of clean shard questions, written as one JSON-lines file."""
    path = out_dir or new_run_dir(spark, "tag_dictionary")
    write_json(tags.distinct_tags(clean_shards(spark, tables_dir)), path, single_file=True)
    return spark.read.schema("category string").json(path)


def count_clean_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean shard questions, repeats included."""
    return tags.count_rows(clean_shards(spark, tables_dir))


def count_distinct_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct tags of clean shard questions (a null tag counts once)."""
    return tags.count_rows(tags.distinct_tags(clean_shards(spark, tables_dir)))


def tag_question_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: clean questions holding it and questions where it comes first."""
    return tags.tag_question_counts(clean_shards(spark, tables_dir))


def tag_co_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tag, the tags used with it on the same clean question, most frequent first."""
    return tags.companion_tags(clean_shards(spark, tables_dir))


def tag_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of related tags, to browse them by subject: those often used on the same clean questions."""
    lists = stored(clean_shards(spark, tables_dir).select("category"), "tag_lists")
    used = tags.distinct_tags(lists).where("category is not null").toDF("tag")
    return group_tags(used, stored(tags.companion_tags(lists).select("tag", "companion", "questions"), "tag_pairs"))


def tag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean questions per tag and month of the asked time."""
    return tags.tag_trends(clean_shards(spark, tables_dir))


def open_questions_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tag the ten most viewed questions without an accepted answer, to show experts where help is needed."""
    return tags.open_questions(clean_shards(spark, tables_dir))


def distinct_tags_by_period(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """How many different tags were in use in any range of months, answered from small stored summaries.

    The shards are merged into the summaries in `store`; only those of months that they hold change.
    """
    store = store or new_run_dir(spark, "tag_months")
    sketches = tags.monthly_tag_sketches(clean_shards(spark, tables_dir))
    schema = "sketch binary, month string"
    if is_directory(spark, store):
        sketches = stored(sketches, "new_tag_months")
        older = spark.read.schema(schema).parquet(store).join(sketches.select("month"), "month", "left_semi")
        sketches = stored(sketches.unionByName(older).groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch")), "merged_tag_months")
    writer = sketches.select("sketch", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(store)
    return tags.distinct_tags_of_ranges(spark.read.schema(schema).parquet(store))


def approx_distinct_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of the number of distinct tags."""
    return tags.approx_distinct_tags(clean_shards(spark, tables_dir))


def approx_top_tags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most used tags over clean questions."""
    return tags.top_tags(clean_shards(spark, tables_dir), k)


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of views of clean questions."""
    return tags.view_quantiles(clean_shards(spark, tables_dir))


def cap_training_rows(spark: SparkSession, tables_dir: str, n: int = 20000) -> DataFrame:
    """The classifier's capped input: the n clean questions with the smallest line_id."""
    rows = clean_shards(spark, tables_dir).select("line_id", "content", first_tag("category").alias("label_tag"))
    return limit_rows(rows, n, ["line_id"])


def preview_questions(spark: SparkSession, tables_dir: str, n: int = 20, truncate: int = 20) -> DataFrame:
    """The first n clean questions by line_id, every value rendered as short text."""
    rows = clean_shards(spark, tables_dir).select("line_id", *QUESTION_FIELDS)
    return preview_rows(rows, n, truncate, ["line_id"], keep=["line_id"])


# --- validation ------------------------------------------------------------------------------


def quarantine_bad_shard_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part shard lines into question records and others.

    Records of finished shards go on to cleaning and are written to OUT/clean; the other lines are
    written to OUT/quarantine with the reason, and returned.
    """
    path = out_dir or new_run_dir(spark, "quarantine")
    lines = shard_lines(spark, tables_dir)
    records = shards.scan_json_folder(validate.good_lines(lines)).drop("shard")
    write_json(clean.clean_questions(records), f"{path}/clean")
    write_json(validate.bad_lines(lines), f"{path}/quarantine")
    schema = "line_id bigint, shard string, line_no bigint, reason string, line string"
    return spark.read.schema(schema).json(f"{path}/quarantine")


def shard_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard file: lines, bad, repeated, complete and extra_keys."""
    return validate.shard_report(shard_lines(spark, tables_dir))


# --- the search index --------------------------------------------------------------------------


def hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_records(index_hits(spark, tables_dir))


def clean_indexed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch cleaning and completeness filter applied to index records."""
    return clean.clean_questions(hits(spark, tables_dir))


def drop_incomplete_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index hits with no missing field: index_name, hit_id."""
    return clean.drop_incomplete(hits(spark, tables_dir)).select("index_name", "hit_id")


def filter_tagged_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index hits with at least one tag: index_name, hit_id."""
    return clean.filter_tagged(hits(spark, tables_dir)).select("index_name", "hit_id")


def strip_html_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index bodies as text under the batch rules."""
    return index_hits(spark, tables_dir).select("index_name", "hit_id", strip_html_batch(F.col("source.content")).alias("text"))


def strip_html_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index bodies as text under the streaming rules."""
    return index_hits(spark, tables_dir).select("index_name", "hit_id", strip_html_stream(F.col("source.content")).alias("text"))


def parse_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three display counters of each index record as integers."""
    src = F.col("source")
    return index_hits(spark, tables_dir).select(
        "index_name", "hit_id", *[parse_count(src[c]).alias(c) for c in clean.COUNTERS]
    )


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag position of each index record."""
    return tags.explode_tags(hits(spark, tables_dir), ["index_name", "hit_id"])


def first_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first tag of each index record."""
    return index_hits(spark, tables_dir).select("index_name", "hit_id", first_tag(F.col("source.category")).alias("first_tag"))


# --- combining sources -------------------------------------------------------------------------


def _origin(df: DataFrame, origin: str, origin_id) -> DataFrame:
    return df.select(F.lit(origin).alias("origin"), origin_id.alias("origin_id"), *QUESTION_FIELDS)


def shard_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _origin(scan_json_folder(spark, tables_dir), "shard", F.col("line_id").cast("string"))


def index_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _origin(hits(spark, tables_dir), "index", F.concat_ws("/", "index_name", "hit_id"))


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode_messages(read_table(spark, tables_dir, "topic_messages"))
    return _origin(decoded, "topic", F.concat_ws("/", F.col("partition").cast("string"), F.col("offset").cast("string")))


def union_question_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of the shard files and the search index in one bag, labeled by origin."""
    return clean.union_all([shard_source(spark, tables_dir), index_source(spark, tables_dir)])


def all_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records of shards, index and topic, labeled by origin (the plan, not written)."""
    raw = clean.union_all(
        [shard_source(spark, tables_dir), index_source(spark, tables_dir), topic_source(spark, tables_dir)]
    )
    return clean.clean_questions(raw)


def duplicate_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions crawled more than once across shards, index and topic, with copies per origin."""
    return clean.duplicate_questions(all_clean_records(spark, tables_dir))


def clean_all_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean question table from shards, index and topic, written as Parquet by origin."""
    path = out_dir or new_run_dir(spark, "clean_all_sources")
    # three origins: each task writes at most three files, so no shuffle is spent on clustering
    records = all_clean_records(spark, tables_dir)
    records.write.mode("overwrite").partitionBy("origin").parquet(path)
    out = spark.read.schema(records.schema).parquet(path)
    return out.select("origin", "origin_id", *QUESTION_FIELDS)


# --- topic messages and index export ----------------------------------------------------------


def encode_question_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each index record encoded as a keyless topic message (UTF-8 JSON value)."""
    from qalake.sources.topic import encode_messages

    return encode_messages(hits(spark, tables_dir), keep=("index_name", "hit_id"))


def sync_search_index(
    spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None, index_name: str | None = None
) -> DataFrame:
    """Bring the search index in line with the shard files; returns the changes.

    The index after the changes is written to `out`, a folder or, with a connector's format, the
    address that its options belong to.  New questions go to `index_name`, by default the last index.
    """
    hits, questions = index_hits(spark, tables_dir), clean_shards(spark, tables_dir)
    flat = hits.select("index_name", "hit_id", "source.title", "source.time")
    changes = stored(sync.index_changes(questions, flat), "index_changes")
    index_name = index_name or hits.agg(F.max("index_name")).first()[0] or "qa-questions"
    changed = sync.changed_index(hits, questions, changes, index_name)
    changed.write.format(fmt).options(**(options or {})).mode("append").save(out or new_run_dir(spark, "synced_index"))
    return changes


EXPORT_SCHEMA = (
    "_index string, _id string, _source struct<views: string, num_answer: string, votes: string, "
    "solved: boolean, title: string, content: string, time: string, category: array<string>>"
)


def export_hits(hits_df: DataFrame, path: str) -> None:
    """Write hits as JSON lines {_index, _id, _source}, nulls written out, replacing `path`.

    The hits DataFrame is read in parallel slices by its source (one task per
    split of the stored index, or per shard with a search-index connector).
    """
    from qalake.sources.topic import typed_record

    records = hit_records(hits_df)
    out = records.select(
        F.col("index_name").alias("_index"), F.col("hit_id").alias("_id"), typed_record(records).alias("_source")
    )
    out.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def export_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump every index hit as one JSON line with its envelope; returns the lines read back."""
    path = out_dir or new_run_dir(spark, "index_export")
    export_hits(index_hits(spark, tables_dir), path)
    back = spark.read.schema(EXPORT_SCHEMA).json(path)
    src = F.col("_source")
    return back.select(
        F.col("_index").alias("index_name"),
        F.col("_id").alias("hit_id"),
        *[(src[f].cast("string") if f == "solved" else src[f]).alias(f) for f in QUESTION_FIELDS],
    )
