"""Jobs against their plain-SQL statements, evaluated by DuckDB on the stored tables."""

import os

import duckdb
import pytest

from qalake.plans import batch, classifier, crawl, oracles
from qalake.streaming import jobs as streaming

CASES = {
    "parse_counters": (batch.parse_counters, oracles.PARSE_COUNTERS_SQL),
    "strip_html_batch": (batch.strip_html_batch_job, oracles.STRIP_HTML_BATCH_SQL),
    "strip_html_stream": (batch.strip_html_stream_job, oracles.STRIP_HTML_STREAM_SQL),
    "first_tag": (batch.first_tags, oracles.FIRST_TAG_SQL),
    "explode_tags": (batch.explode_tags, oracles.EXPLODE_TAGS_SQL),
    "drop_incomplete": (batch.drop_incomplete_questions, oracles.DROP_INCOMPLETE_SQL),
    "filter_tagged": (batch.filter_tagged_questions, oracles.FILTER_TAGGED_SQL),
    "clean_indexed": (batch.clean_indexed_questions, oracles.CLEAN_INDEXED_SQL),
    "site_manifest": (crawl.scan_site_manifest, oracles.SITE_MANIFEST_SQL),
    "expand_manifest": (crawl.expand_site_manifest, oracles.EXPAND_MANIFEST_SQL),
    "pending_listing": (crawl.pending_listing_urls, oracles.PENDING_LISTING_SQL),
    "fetch_status": (crawl.crawl_fetch_status_report, oracles.FETCH_STATUS_SQL),
    "scan_typed": (batch.scan_shards_typed, oracles.SCAN_TYPED_SQL),
    "scan_json_folder": (batch.scan_json_folder, oracles.SCAN_JSON_FOLDER_SQL),
    "clean_shards": (batch.clean_shard_questions, oracles.CLEAN_SHARDS_SQL),
    "count_clean": (batch.count_clean_questions, oracles.COUNT_CLEAN_SQL),
    "tag_dictionary": (batch.shard_tag_dictionary, oracles.TAG_DICTIONARY_SQL),
    "count_tags": (batch.count_distinct_tags, oracles.COUNT_TAGS_SQL),
    "tag_counts": (batch.tag_question_counts, oracles.TAG_COUNTS_SQL),
    "cap_training": (batch.cap_training_rows, oracles.CAP_TRAINING_SQL),
    "decode_topic": (streaming.decode_topic_messages, oracles.DECODE_TOPIC_SQL),
    "stream_clean": (streaming.stream_clean_questions, oracles.STREAM_CLEAN_SQL),
    "stream_object_store": (streaming.stream_clean_to_object_store, oracles.STREAM_CLEAN_SQL),
    "stream_tags": (streaming.stream_tag_dictionary, oracles.STREAM_TAGS_SQL),
    "stream_dedupe": (streaming.stream_dedupe_resent, oracles.STREAM_DEDUPE_SQL),
    "export_index": (batch.export_search_index, oracles.EXPORT_INDEX_SQL),
    "union_sources": (batch.union_question_sources, oracles.UNION_SOURCES_SQL),
    "clean_all": (batch.clean_all_sources, oracles.CLEAN_ALL_SQL),
    "first_tags_index": (classifier.index_first_tags, oracles.INDEX_FIRST_TAGS_SQL),
    "quarantine": (batch.quarantine_bad_shard_lines, oracles.QUARANTINE_SQL),
    "shard_report": (batch.shard_validation_report, oracles.SHARD_REPORT_SQL),
    "site_progress": (crawl.site_crawl_progress, oracles.SITE_PROGRESS_SQL),
    "tokenize": (classifier.tokenize_content, oracles.TOKENIZE_SQL),
    "duplicates": (batch.duplicate_questions, oracles.DUPLICATE_QUESTIONS_SQL),
    "shard_coverage": (crawl.shard_coverage, oracles.SHARD_COVERAGE_SQL),
    "tag_co_usage": (batch.tag_co_usage, oracles.TAG_CO_USAGE_SQL),
    "stream_index": (lambda spark, tables: streaming.stream_search_index(spark, tables).drop("doc_id"), oracles.STREAM_INDEX_SQL),
    "tag_trends": (batch.tag_trends, oracles.TAG_TRENDS_SQL),
}
TABLES = ["index_hits", "qa_sites", "listing_pages", "question_pages", "shard_lines", "topic_messages"]


def normalize(rows):
    def cell(v):
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    job, sql = CASES[name]
    assert normalize(job(spark, tables).collect()) == normalize(con.execute(sql).fetchall())
