"""Tag-list expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_tag(c) -> Column:
    """First element of a tag array; null for a null or empty array.

    `get` is used instead of `c[0]` because indexing past the end raises under
    ANSI mode.
    """
    arr = F.col(c) if isinstance(c, str) else c
    return F.get(arr, 0)
