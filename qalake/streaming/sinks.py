"""Starting, stopping and reading back file-sink streams.

Each job writes under a root folder: rows in ROOT/data (or named sub-folders),
progress in ROOT/checkpoint.  A restarted query on the same root resumes from
its checkpoint, and the file sink's commit log keeps half-written micro-batches
invisible, so the output holds every input row exactly once.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Object-store credentials come from these standard environment variables and
# go straight into the Hadoop configuration; they are never written to files.
CREDENTIAL_ENV = {
    "fs.s3a.access.key": "AWS_ACCESS_KEY_ID",
    "fs.s3a.secret.key": "AWS_SECRET_ACCESS_KEY",
    "fs.s3a.session.token": "AWS_SESSION_TOKEN",
    "fs.s3a.endpoint": "AWS_ENDPOINT_URL",
}


def apply_env_credentials(spark: SparkSession) -> list[str]:
    """Copy object-store credentials from the environment into the Hadoop settings.

    Returns the names of the settings that were set (never their values).
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    applied = []
    for key, env in CREDENTIAL_ENV.items():
        value = os.environ.get(env)
        if value:
            conf.set(key, value)
            applied.append(key)
    return applied


def start_json(
    df: DataFrame,
    root: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream as JSON files to ROOT/data with progress in ROOT/checkpoint.

    `files_per_batch` repartitions each micro-batch to that many writers, so a
    batch that holds rows writes exactly that many files.
    """
    out = df.repartition(files_per_batch) if files_per_batch else df
    writer = (
        out.writeStream.format("json")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/data")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def start_batches(
    df: DataFrame, root: str, write: Callable[[DataFrame, int], None], *, processing_time: str | None = None, output_mode: str = "append"
) -> StreamingQuery:
    """Hand each micro-batch and its id to `write`, with progress in ROOT/checkpoint.

    A batch may be handed over again after a failure, so `write` must replace what it wrote under that id.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has consumed its input, or is stopped if it keeps running; raises its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 300.0) -> int:
    """Stop a running query once at least `batches` micro-batches with rows committed."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches:
            query.stop()
            return len(done)
        if not query.isActive:
            break
        time.sleep(0.2)
    query.stop()
    return len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])


def read_json_output(spark: SparkSession, root: str, schema: str, folder: str = "data") -> DataFrame:
    """The committed rows of a file-sink stream (read through its commit log)."""
    return spark.read.schema(schema).json(f"{root}/{folder}")
