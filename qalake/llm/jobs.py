"""Each corpus operator applied to whole stored tables with its production parameters.

Jobs take (spark, tables_dir), read `<table>.parquet` datasets from that folder and return a narrow
table of results; digests stand in for texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm import bpe, copies, inner_products, kneser_ney, language, near_copies, packing, quality, ranked_search, secrets, warc
from qalake.session import stored
from qalake.sources.tables import read_table


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    encoded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), decoded=True)
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), max_tokens=2048, end_id=0)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_sequences(narrow, capacity=2048)


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the row that stays of all equal ones, white space aside."""
    return copies.find_copies(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is good enough to train on.

    Very short and very repetitive documents fail at once; a decision list learned from `labels`
    judges the others.
    """
    statistics = quality.text_statistics(read_table(spark, tables_dir, "documents"))
    statistics = statistics.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    statistics = stored(statistics, "statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = quality.learn_rules(statistics.where("not base_failed").join(labels, "doc_id"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & quality.verdict(rules)).alias("kept"),
        quality.fired_rule(rules).alias("rule"),
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, all spans, and a digest of those found by shape alone."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shaped = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(secrets.listed(shaped).cast("binary"), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all stored web pages to archives and list the records read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    records = warc.read_archives(warc.write_archives(pages), payloads=False)
    as_id = lambda name: F.when(F.col(name) != "", F.col(name)).cast(kind).alias(name)
    return records.select(as_id("page_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to"), "verified")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with machines trained on four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model of word triples in six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = kneser_ney.train(docs.where(~held_out), order=3)
    return kneser_ney.score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its group of near copies: shingles of four words, similarity of 0.8 or more."""
    return near_copies.find_near_copies(read_table(spark, tables_dir, "documents"), words=4, threshold=0.8)


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item the ten documents that rank highest for its text, such as those that hold it."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the largest inner products, in steps of 1/1024."""
    vectors = inner_products.scaled_to_integers(read_table(spark, tables_dir, "embeddings"), scale=1024)
    return inner_products.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)
