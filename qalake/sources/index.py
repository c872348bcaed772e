"""Question records of the search index.

A hit carries an index name, a document id and the record as a struct whose
`solved` is a boolean.  `hit_records` flattens hits into the raw record shape
shared with shard lines, so all cleaning code applies to them unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.schemas import QUESTION_FIELDS


def solved_text(c) -> F.Column:
    """Boolean solved written as 'true'/'false'; null stays null."""
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c, F.lit("true")).otherwise(F.lit("false"))


def hit_records(hits: DataFrame) -> DataFrame:
    """index_name, hit_id and the eight raw fields of each hit (all null for a null source)."""
    src = F.col("source")
    fields = [
        (solved_text(src["solved"]) if f == "solved" else src[f]).alias(f) for f in QUESTION_FIELDS
    ]
    return hits.select("index_name", "hit_id", *fields)
