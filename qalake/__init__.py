"""qalake: Spark jobs for crawled question-and-answer site data.

The package turns stored crawl output (listing and question pages, JSON shard
files, topic messages, search-index dumps) into clean question tables, tag
dictionaries and a first-tag classifier.  Every job is a DataFrame plan, so it
runs unchanged from a laptop to a large cluster.
"""

__all__ = ["schemas"]
