"""Column expressions: each takes and returns a Column and stays inside the JVM."""

from qalake.functions.text import (
    collapse_ascii_whitespace,
    html_to_text,
    parse_count,
    solved_flag,
    strip_html_batch,
    strip_html_stream,
    strip_tags,
)
from qalake.functions.tags import first_tag
from qalake.functions.urls import canonical_url, host_of, resolve_url

__all__ = [
    "canonical_url",
    "collapse_ascii_whitespace",
    "first_tag",
    "host_of",
    "html_to_text",
    "parse_count",
    "resolve_url",
    "solved_flag",
    "strip_html_batch",
    "strip_html_stream",
    "strip_tags",
]
