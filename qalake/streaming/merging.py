"""Merging the many small files of a JSON stream into few large ones while the stream goes on.

The stream's folder (ROOT/data) and its checkpoint stay as they are.  Each run adds a folder under
ROOT/merged with the merged lines (`rows`) and, written last, the names of the files they came from
(`replaced`).  Readers take every file that no finished run replaced, so they find each row exactly
once, whatever moment they start at and wherever a run was stopped.  Only one run may go on at a time.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from qalake.sources.tables import finished_outputs

MERGED_BYTES = 128 << 20
#: Merged files of at least this share of the wanted size are never merged again.
FULL = 1 / 1.1


def _name(path: str) -> str:
    """A file's own name; Spark gives each file a different one."""
    return path.rpartition("/")[2]


def _runs(spark: SparkSession, root: str) -> list[str]:
    return [path.rpartition("/")[0] for path in finished_outputs(spark, f"{root}/merged/*/replaced")]


def _replaced(spark: SparkSession, runs: list[str]) -> set[str]:
    if not runs:
        return set()
    rows = spark.read.schema("name string").parquet(*[f"{run}/replaced" for run in runs])
    return {row["name"] for row in rows.toLocalIterator()}


def _all_files(spark: SparkSession, root: str, runs: list[str]) -> tuple[list[str], list[str]]:
    """Files of the stream's finished micro-batches, and those of finished runs."""
    written = spark.read.text(f"{root}/data").inputFiles()
    merged = spark.read.text([f"{run}/rows" for run in runs]).inputFiles() if runs else []
    return [unquote(path) for path in written], [unquote(path) for path in merged]


def current_files(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """The files that hold the stream's rows now: those of the stream itself and merged ones.

    The stream must have finished a micro-batch.  Names of files pass through the driver, as in any read.
    """
    runs = _runs(spark, root)
    gone = _replaced(spark, runs)
    streamed, merged = _all_files(spark, root, runs)
    return [path for path in streamed if _name(path) not in gone], [path for path in merged if _name(path) not in gone]


def replaced_files(spark: SparkSession, root: str) -> list[str]:
    """Files whose rows now lie in merged ones, for the store's own clean-up; nothing here deletes them.

    Readers who started before the last run may still need them.
    """
    runs = _runs(spark, root)
    gone = _replaced(spark, runs)
    return [path for paths in _all_files(spark, root, runs) for path in paths if _name(path) in gone]


def merge_files(spark: SparkSession, root: str, file_bytes: int = MERGED_BYTES) -> bool:
    """Merge the files that are smaller than `file_bytes`; returns whether there was anything new to merge.

    Lines are copied as they are.  The last merged file, if still small, is merged again with new ones.
    """
    streamed, merged = current_files(spark, root)
    sizes = spark.read.format("binaryFile").load([*streamed, *merged]).select("path", "length")
    small = sizes.where(sizes["length"] < FULL * file_bytes).collect()
    names = [_name(file["path"]) for file in small]
    if len(names) < 2 or not {_name(path) for path in streamed} & set(names):
        return False
    run = f"{root}/merged/{uuid.uuid4().hex}"
    files = max(1, sum(file["length"] for file in small) // file_bytes)
    lines = spark.read.option("lineSep", "\n").text([file["path"] for file in small])
    lines.repartition(files).write.option("lineSep", "\n").text(f"{run}/rows")
    spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())})).write.parquet(f"{run}/replaced")
    return True


def read_merged(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows the stream has written so far, each once, from merged and from newer files."""
    streamed, merged = current_files(spark, root)
    files = [*streamed, *merged]
    return spark.read.schema(schema).json(files) if files else spark.createDataFrame([], schema)
