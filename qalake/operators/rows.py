"""Row caps and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.functions.render import render_cell


def limit_rows(df: DataFrame, n: int = 20000, order_by: list[str] | None = None) -> DataFrame:
    """At most n rows; with `order_by`, the first n in that order (a bounded top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview_rows(df: DataFrame, n: int = 20, truncate: int = 20, order_by: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """The first n rows with every column (except `keep`) rendered as short text."""
    keep = keep or []
    picked = limit_rows(df, n, order_by)
    return picked.select(*keep, *[render_cell(F.col(c), truncate).alias(c) for c in df.columns if c not in keep])
