"""Tag dictionaries and tag statistics over question records.

Tags are compared exactly (case, white space and Unicode form matter).  Every
aggregation here is a partial (map-side) aggregation followed by one shuffle on
the tag, so a tag that sits on a third of all questions costs one row per map
task, not one task holding a third of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Precision of the distinct-count sketch: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14
# Accuracy of the quantile summary: relative rank error about 1/10,000.
QUANTILE_ACCURACY = 10000


def explode_tags(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per element of each tag list: keys, pos (0-based) and tag."""
    return df.select(*keys, F.posexplode("category").alias("pos", "tag"))


def distinct_tags(df: DataFrame) -> DataFrame:
    """The set of tags at every position of every list; a null element is one value."""
    return df.select(F.explode("category").alias("category")).distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """One row: n, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def tag_question_counts(df: DataFrame) -> DataFrame:
    """Per non-null tag: questions holding it (once per row) and rows where it comes first.

    `array_distinct` keeps first occurrences in order, so position 0 after it is
    the list's first element.
    """
    per_row = df.select(F.posexplode(F.array_distinct("category")).alias("pos", "tag")).where(F.col("tag").isNotNull())
    return per_row.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.when(F.col("pos") == 0, 1)).alias("first"),
    )


def companion_tags(df: DataFrame) -> DataFrame:
    """Per tag and companion: rows holding both, and the companion's rank for that tag.

    Pairs are formed inside each row and counted in each task before the shuffle.  A tag's ranking
    holds one row per companion, so its size follows the number of tags, not of questions.
    """
    held = df.select(F.filter(F.array_distinct("category"), lambda t: t.isNotNull()).alias("tags"))
    pairs = held.select("tags", F.explode("tags").alias("tag")).select(
        "tag", F.explode(F.array_remove("tags", F.col("tag"))).alias("companion")
    )
    order = Window.partitionBy("tag").orderBy(F.desc("questions"), "companion")
    counts = pairs.groupBy("tag", "companion").agg(F.count(F.lit(1)).alias("questions"))
    return counts.withColumn("rank", F.row_number().over(order))


def approx_distinct_tags(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-null tags, from a fixed-size HLL sketch."""
    tags = df.select(F.explode("category").alias("tag"))
    return tags.agg(F.hll_sketch_estimate(F.hll_sketch_agg("tag", lg_k)).cast("double").alias("est"))


def top_tags(df: DataFrame, k: int = 20) -> DataFrame:
    """The k tags held by most questions, with their counts.

    Counts are partial-aggregated per task and merged per tag; the top k are
    then picked with a bounded top-k, never a global sort of all tags.
    """
    counts = tag_question_counts(df)
    return counts.orderBy(F.col("questions").desc(), F.col("tag")).limit(k).select(
        "tag", F.col("questions").cast("double").alias("est")
    )


def view_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of non-null views, each an input value."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return df.where(F.col("views").isNotNull()).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def tag_trends(df: DataFrame) -> DataFrame:
    """Questions per non-null tag and month of the asked time ('YYYY-MM').

    A tag counts once per question; questions whose time does not start with a
    year and month are left out.  Partial aggregation per task keeps a hot tag
    or month from landing in one task.
    """
    month = F.regexp_extract("time", "^([0-9]{4}-[0-9]{2})", 1)
    rows = df.where(F.col("time").rlike("^[0-9]{4}-[0-9]{2}")).select(
        month.alias("month"), F.explode(F.array_distinct("category")).alias("tag")
    )
    return rows.where(F.col("tag").isNotNull()).groupBy("tag", "month").agg(F.count(F.lit(1)).alias("questions"))


def open_questions(df: DataFrame, per_tag: int = 10) -> DataFrame:
    """Per tag, the `per_tag` most viewed questions of which no copy has an accepted answer.

    Rows with equal title and time are one question: its smallest `line_id`, largest view count and
    the tags of all its rows.  Equal views rank by `line_id`, null views last.
    """
    tagged = df.select("line_id", "title", "time", "views", "solved", F.explode_outer("category").alias("tag"))
    questions = tagged.groupBy("title", "time").agg(
        F.min("line_id").alias("line_id"),
        F.max("views").alias("views"),
        F.coalesce(F.bool_or("solved"), F.lit(False)).alias("solved"),
        F.collect_set("tag").alias("tags"),  # no longer than the tag dictionary, without nulls
    )
    order = Window.partitionBy("tag").orderBy(F.desc_nulls_last("views"), "line_id")
    ranked = questions.where("not solved").select("line_id", "title", "views", F.explode("tags").alias("tag"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tag).select("tag", "rank", "line_id", "title", "views")


MONTH = "^([0-9]{4}-(0[1-9]|1[0-2]))"


def monthly_tag_sketches(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per month of the asked time a sketch of its distinct tags, of some KB however many questions it has."""
    rows = df.where(F.col("time").rlike(MONTH)).select(F.regexp_extract("time", MONTH, 1).alias("month"), F.explode("category").alias("tag"))
    return rows.where(F.col("tag").isNotNull()).groupBy("month").agg(F.hll_sketch_agg("tag", lg_k).alias("sketch"))


def distinct_tags_of_ranges(sketches: DataFrame) -> DataFrame:
    """For every pair of months, how many different tags were in use from the first to the last.

    Reads a row per month only; each range adds one month to the range before it.
    """
    months = sketches.select(F.col("month").alias("last_month"), "sketch")
    # as many rows as there are pairs of months
    ranges = sketches.select(F.col("month").alias("first_month")).join(months, F.col("first_month") <= F.col("last_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("first_month", "last_month", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("est"))
