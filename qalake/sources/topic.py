"""The question topic: decoding and encoding messages.

A message value is the UTF-8 JSON of one record.  Decoding keeps every message:
a null value or one that is not a JSON object gives eight null fields, so a
single bad message never stops a stream.  The source and sink formats are
parameters; with the Kafka connector on the classpath, `format="kafka"` and the
broker options read or publish a live topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.schemas import QUESTION_FIELDS, TOPIC
from qalake.sources.shards import object_keys, parse_record


def decode_value(value: Column) -> Column:
    """Binary message value → struct of the eight raw fields."""
    return parse_record(value.cast("string"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """partition, offset and the eight raw fields of each message; key and timestamps dropped."""
    return messages.select(*keep, F.inline(F.array(decode_value(F.col("value")))))


def malformed(messages: DataFrame) -> Column:
    """A message that is not a question record: null, not UTF-8 JSON, not an object, or no record key."""
    text = F.col("value").cast("string")
    known = F.array(*[F.lit(f) for f in QUESTION_FIELDS])
    return (
        F.col("value").isNull()
        | ~F.is_valid_utf8(text)
        | ~F.coalesce(F.arrays_overlap(object_keys(text), known), F.lit(False))
    )


def typed_record(df: DataFrame) -> Column:
    """The eight fields as a struct with solved as a boolean, in message key order."""
    solved = F.when(F.col("solved") == "true", F.lit(True)).when(F.col("solved") == "false", F.lit(False))
    order = ["views", "num_answer", "votes", "solved", "title", "content", "time", "category"]
    return F.struct(*[(solved if f == "solved" else F.col(f)).alias(f) for f in order])


def encode_messages(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw records → keyless messages: UTF-8 JSON with nulls written out, solved a boolean."""
    value = F.to_json(typed_record(df), {"ignoreNullFields": "false"})
    return df.select(*keep, F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def read_topic_stream(spark: SparkSession, fmt: str, options: dict[str, str], path: str | None = None) -> DataFrame:
    """Subscribe to the question topic as a stream.

    With `fmt="kafka"`, options carry `kafka.bootstrap.servers`, `subscribe`
    and `startingOffsets` (use "earliest" to read what is already there).  Any
    file format holding the Kafka columns works the same way for replays.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(TOPIC)
    return reader.load(path) if path else reader.load()


#: Header that names the run which published a message.
RUN_HEADER = "run"


def publish_messages(messages: DataFrame, fmt: str, options: dict[str, str], path: str | None = None, topic: str | None = None, run: str | None = None) -> None:
    """Publish messages (key, value) to a topic; delivery is at least once.

    With `fmt="kafka"`, options carry the brokers and `topic`.  A file format
    appends the Kafka columns to `path` instead.  `run` goes with each message as a header, by which
    `published_messages` finds them again; consumers that don't ask for headers never see it.
    """
    out = messages.select("key", "value")
    if topic is not None:
        out = out.withColumn("topic", F.lit(topic))
    if run is not None:
        out = out.withColumn("headers", F.array(F.struct(F.lit(RUN_HEADER).alias("key"), F.lit(run).cast("binary").alias("value"))))
    writer = out.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def published_messages(spark: SparkSession, fmt: str, options: dict[str, str], run: str, path: str | None = None, topic: str | None = None) -> DataFrame:
    """The messages that one run published, wherever else the topic or folder holds older ones."""
    if fmt == "kafka":
        messages = spark.read.format(fmt).options(**options).option("subscribe", topic).option("includeHeaders", "true").load()
    else:
        messages = spark.read.format(fmt).schema("key binary, value binary, headers array<struct<key: string, value: binary>>").options(**options).load(path)
    own = F.exists("headers", lambda h: (h["key"] == RUN_HEADER) & (h["value"] == F.lit(run).cast("binary")))
    return messages.where(own)
