"""Readers and writers: stored tables, JSON shard files, the site manifest, the
message topic and the search index."""
