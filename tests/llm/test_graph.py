"""Totals of keys whose rows are spread over many tasks."""

from pyspark.sql import functions as F

from qalake.llm.graph import add_least


def test_rows_of_a_frequent_key_share_its_least_value(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, F.lit("often")).otherwise(F.col("id").cast("string")).alias("key"))
    found = add_least(rows, "key", F.col("id"), F.col("id"))
    assert found.columns == ["key", "id", "least", "group_size"]
    for row in found.collect():
        assert (row["least"], row["group_size"]) == ((1, 4000) if row["key"] == "often" else (row["id"], 1))
