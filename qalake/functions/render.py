"""Rendering values as short text for previews."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_cell(c: Column, truncate: int = 20) -> Column:
    """A value as display text: arrays as '[a, b]', null as NULL.

    Text longer than `truncate` characters keeps its first `truncate - 3`
    characters followed by '...'; `truncate = 0` keeps values whole.
    """
    text = F.coalesce(c.cast("string"), F.lit("NULL"))
    if truncate <= 0:
        return text
    short = F.substring(text, 1, truncate) if truncate < 4 else F.concat(F.substring(text, 1, truncate - 3), F.lit("..."))
    return F.when(F.length(text) > truncate, short).otherwise(text)
