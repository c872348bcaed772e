"""Schemas shared by the batch and streaming jobs."""

from pyspark.sql import types as T

# The eight fields of a question record, in the order the crawler emits them.
QUESTION_FIELDS = ["title", "content", "time", "category", "views", "num_answer", "votes", "solved"]

# A record as stored: every field is text except the tag list.
RAW = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("category", T.ArrayType(T.StringType())),
        T.StructField("views", T.StringType()),
        T.StructField("num_answer", T.StringType()),
        T.StructField("votes", T.StringType()),
        T.StructField("solved", T.StringType()),
    ]
)
RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW.fields)

# A record after cleaning: counters are integers and solved is a boolean.
CLEAN = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("category", T.ArrayType(T.StringType())),
        T.StructField("views", T.LongType()),
        T.StructField("num_answer", T.LongType()),
        T.StructField("votes", T.LongType()),
        T.StructField("solved", T.BooleanType()),
    ]
)

# A record as sent on the topic or dumped from the index: solved is a JSON boolean.
TYPED_SOLVED = T.StructType(
    [f if f.name != "solved" else T.StructField("solved", T.BooleanType()) for f in RAW.fields]
)

# Columns of the message topic, as the Kafka source delivers them.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The hand-kept site manifest.
MANIFEST = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("num_page", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

